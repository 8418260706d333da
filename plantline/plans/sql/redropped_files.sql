, typed AS (
  SELECT 'production' AS target, file_id, dropped_at, production_date AS d, sku, category AS label,
         qty_produced AS q, qty_defective AS x
  FROM production_lines WHERE reason IS NULL
  UNION ALL
  SELECT 'delivery', file_id, dropped_at, delivery_date, sku, store_id, qty_delivered, 0
  FROM delivery_lines WHERE reason IS NULL
), file_lines AS (
  SELECT target, file_id, dropped_at, d, sku, label, q, x, count(*) AS copies
  FROM typed GROUP BY ALL
), sizes AS (
  SELECT file_id, count(*) AS lines FROM file_lines GROUP BY file_id
), pairs AS (
  SELECT a.file_id, a.target, b.file_id AS original_file_id, b.dropped_at, count(*) AS shared_lines,
         sum(CASE a.target WHEN 'delivery' THEN a.q * a.copies ELSE 0 END) AS doubled_units
  FROM file_lines a JOIN file_lines b USING (target, d, sku, label, q, x)
  WHERE (b.dropped_at, b.file_id) < (a.dropped_at, a.file_id)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id
    ORDER BY shared_lines DESC, dropped_at, original_file_id) AS pick
  FROM pairs
)
SELECT file_id, target, original_file_id, lines, shared_lines, doubled_units::BIGINT AS doubled_units
FROM ranked JOIN sizes USING (file_id)
WHERE pick = 1 AND 2 * shared_lines > lines

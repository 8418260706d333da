, names AS (
  SELECT 'sku' AS kind, sku AS name FROM production_lines WHERE reason IS NULL
  UNION ALL SELECT 'sku', sku FROM delivery_lines WHERE reason IS NULL
  UNION ALL SELECT 'store', store_id FROM delivery_lines WHERE reason IS NULL
), counted AS (
  SELECT kind, name, count(*) AS lines,
         CASE kind WHEN 'sku' THEN lower(trim(name))
              ELSE regexp_replace(lower(trim(name)), '(^|[^0-9])0+([0-9])', '\1\2', 'g') END AS same
  FROM names GROUP BY ALL
)
SELECT kind, name, first(name) OVER (PARTITION BY kind, same ORDER BY lines DESC, name) AS standard, lines
FROM counted

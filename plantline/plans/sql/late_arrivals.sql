, per_file AS (
  SELECT file_id, max(dropped_at) AS dropped_at, max(production_date) AS latest FROM production GROUP BY file_id
), prior AS (
  SELECT file_id, max(latest) OVER (ORDER BY dropped_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM per_file
)
SELECT p.sku, p.production_date, p.file_id, p.dropped_at, q.latest_before,
       (q.latest_before - p.production_date)::INTEGER AS days_behind
FROM production p JOIN prior q USING (file_id)
WHERE q.latest_before - p.production_date >= 7

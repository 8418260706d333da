, bounds AS (
  SELECT greatest(max(production_date) - INTERVAL 7 DAY, min(production_date))::DATE AS lo,
         max(production_date) AS hi FROM production
), days AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM bounds
)
SELECT s.sku, days.d AS missing_date
FROM (SELECT DISTINCT sku FROM production) s, days
WHERE dayofweek(days.d) <> 0
  AND NOT EXISTS (SELECT 1 FROM production p WHERE p.sku = s.sku AND p.production_date = days.d)

, bounds AS (
  SELECT max(production_date) AS d,
         greatest(max(production_date) - INTERVAL 7 DAY, min(production_date))::DATE AS lo
  FROM production
), picked AS (
  SELECT 'day' AS view, p.* FROM production p, bounds b WHERE p.production_date = b.d
  UNION ALL
  SELECT 'period', p.* FROM production p, bounds b WHERE p.production_date BETWEEN b.lo AND b.d
  UNION ALL
  SELECT 'cumulative', p.* FROM production p, bounds b WHERE p.production_date <= b.d
), totals AS (
  SELECT view, sku, sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective
  FROM picked GROUP BY view, sku
), rated AS (
  SELECT *, CASE WHEN qty_produced <> 0 THEN qty_defective::DOUBLE / qty_produced::DOUBLE * 100 END AS defect_rate FROM totals
)
SELECT view, sku, qty_produced, qty_defective, defect_rate,
       row_number() OVER (PARTITION BY view ORDER BY defect_rate DESC NULLS LAST, sku)::INTEGER AS reject_rank,
       row_number() OVER (PARTITION BY view ORDER BY qty_produced, sku)::INTEGER AS volume_rank,
       row_number() OVER (PARTITION BY view ORDER BY defect_rate ASC NULLS LAST, sku)::INTEGER AS rate_rank
FROM rated

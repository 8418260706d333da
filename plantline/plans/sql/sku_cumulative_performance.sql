, totals AS (
  SELECT sku, sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective
  FROM production WHERE production_date <= (SELECT max(production_date) FROM production) GROUP BY sku
), rated AS (
  SELECT *, CASE WHEN qty_produced <> 0 THEN qty_defective::DOUBLE / qty_produced::DOUBLE * 100 END AS defect_rate FROM totals
)
SELECT sku, qty_produced, qty_defective, defect_rate,
       row_number() OVER (ORDER BY defect_rate DESC NULLS LAST, sku)::INTEGER AS reject_rank,
       row_number() OVER (ORDER BY qty_produced, sku)::INTEGER AS volume_rank,
       row_number() OVER (ORDER BY defect_rate ASC NULLS LAST, sku)::INTEGER AS rate_rank,
       row_number() OVER (ORDER BY qty_defective, sku)::INTEGER AS defective_rank
FROM rated

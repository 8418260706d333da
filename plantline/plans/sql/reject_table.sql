, totals AS (
  SELECT sku, CASE WHEN sum(qty_produced) <> 0
                   THEN sum(qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 END AS defect_rate
  FROM production WHERE production_date = (SELECT max(production_date) FROM production) GROUP BY sku
)
SELECT sku AS sku_name, defect_rate, printf('%.1f', defect_rate) || '%' AS defect_rate_label,
       row_number() OVER (ORDER BY defect_rate DESC NULLS LAST, sku)::INTEGER AS rank
FROM totals

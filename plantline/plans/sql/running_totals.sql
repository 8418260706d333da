SELECT sku, production_date, cum_produced, cum_defective,
       CASE WHEN cum_produced <> 0 THEN cum_defective::DOUBLE / cum_produced::DOUBLE * 100 END AS cum_defect_rate
FROM (
  SELECT sku, production_date,
         sum(qty_produced) OVER (PARTITION BY sku ORDER BY production_date)::BIGINT AS cum_produced,
         sum(qty_defective) OVER (PARTITION BY sku ORDER BY production_date)::BIGINT AS cum_defective
  FROM production
)

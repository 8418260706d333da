SELECT sku, production_date, defect_pct,
       row_number() OVER (PARTITION BY sku ORDER BY production_date)::INTEGER AS seq
FROM rates

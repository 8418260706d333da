SELECT production_date, sku, qty_produced, defect_pct AS defect_rate,
       row_number() OVER (PARTITION BY production_date ORDER BY defect_pct DESC NULLS LAST, sku COLLATE C)::INTEGER AS rank,
       count(*) OVER (PARTITION BY production_date) AS day_skus
FROM rates

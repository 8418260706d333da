SELECT sku, replace(sku, 'SKU_', '') AS sku_label, qty_produced, format('{:,}', qty_produced) AS produced_label,
       defect_pct AS defect_rate, printf('%.1f', defect_pct) || '%' AS rate_label,
       row_number() OVER (ORDER BY defect_pct DESC NULLS LAST, sku COLLATE C)::INTEGER AS rank
FROM rates WHERE production_date = (SELECT max(production_date) FROM production)

SELECT production_date, sku, qty_produced, qty_defective, qty_produced - qty_defective AS qty_good, defect_pct
FROM rates

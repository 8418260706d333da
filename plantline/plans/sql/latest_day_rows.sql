SELECT production_date, sku, category, qty_produced, qty_defective
FROM production WHERE production_date = (SELECT max(production_date) FROM production)

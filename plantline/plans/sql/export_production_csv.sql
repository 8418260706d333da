SELECT production_date, sku, category, qty_produced, qty_defective FROM production

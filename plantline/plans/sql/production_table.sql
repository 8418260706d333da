SELECT production_date, sku, category, qty_produced, qty_defective, file_id, line_no
FROM production

SELECT file_id, line_no, reason, production_date, sku, category, qty_produced, qty_defective
FROM production_lines

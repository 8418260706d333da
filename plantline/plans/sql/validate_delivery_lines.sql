SELECT file_id, line_no, reason, delivery_date, sku, store_id, qty_delivered
FROM delivery_lines

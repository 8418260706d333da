SELECT delivery_date, sku, store_id, qty_delivered, file_id, line_no FROM deliveries

SELECT delivery_date, sku, store_id, qty_delivered FROM deliveries

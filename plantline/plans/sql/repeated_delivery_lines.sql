SELECT delivery_date, sku, store_id, qty_delivered, count(*) AS copies, count(DISTINCT file_id) AS files
FROM deliveries GROUP BY delivery_date, sku, store_id, qty_delivered HAVING count(*) > 1

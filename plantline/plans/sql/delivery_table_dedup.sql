SELECT delivery_date, sku, store_id, qty_delivered, file_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_date, sku, store_id
                               ORDER BY dropped_at, file_id, line_no) AS pick
  FROM delivery_lines WHERE reason IS NULL
) WHERE pick = 1

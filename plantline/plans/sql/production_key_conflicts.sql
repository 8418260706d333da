, acc AS (SELECT * FROM production_lines WHERE reason IS NULL)
SELECT production_date, sku, count(*) AS copies,
       count(DISTINCT (category, qty_produced, qty_defective)) AS versions,
       arg_min(qty_produced, (dropped_at, file_id, line_no)) AS kept_produced,
       arg_min(qty_defective, (dropped_at, file_id, line_no)) AS kept_defective,
       arg_max(qty_produced, (dropped_at, file_id, line_no)) AS last_produced,
       arg_max(qty_defective, (dropped_at, file_id, line_no)) AS last_defective
FROM acc GROUP BY production_date, sku
HAVING count(DISTINCT (category, qty_produced, qty_defective)) > 1

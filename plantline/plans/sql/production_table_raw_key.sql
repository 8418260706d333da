SELECT date_text, production_date, sku, category, qty_produced, qty_defective, file_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY date_text, sku ORDER BY dropped_at, file_id, line_no) AS pick
  FROM production_lines WHERE reason IS NULL
) WHERE pick = 1

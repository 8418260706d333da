SELECT sku, row_number() OVER (ORDER BY sku COLLATE C)::INTEGER AS position, count(*) AS rows_held
FROM production GROUP BY sku

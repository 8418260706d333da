, listed AS (
  SELECT sku, row_number() OVER (ORDER BY sku) AS position FROM (SELECT DISTINCT sku FROM production)
), totals AS (
  SELECT sku, sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective
  FROM production JOIN listed USING (sku)
  WHERE position % 2 = 1 AND production_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
  GROUP BY sku
)
SELECT sku, 'Jul 01 to Jun 30, 2024' AS period_label, qty_produced, qty_defective,
       CASE WHEN qty_produced <> 0 THEN qty_defective::DOUBLE / qty_produced::DOUBLE * 100 END AS defect_rate
FROM totals

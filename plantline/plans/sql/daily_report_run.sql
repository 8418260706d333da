, latest AS (SELECT * FROM rates WHERE production_date = (SELECT max(production_date) FROM production)),
summary AS (
  SELECT format('{:,}', sum(qty_produced - qty_defective)::BIGINT) AS good_label,
         printf('%.1f', CASE WHEN sum(qty_produced) <> 0
              THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END) || '%' AS yield_label
  FROM latest
)
SELECT strftime(l.production_date, '%Y-%m-%d') AS report_date, s.good_label, s.yield_label,
       replace(l.sku, 'SKU_', '') AS sku_label, format('{:,}', l.qty_produced) AS produced_label,
       l.defect_pct AS defect_rate, printf('%.1f', l.defect_pct) || '%' AS rate_label,
       row_number() OVER (ORDER BY l.defect_pct DESC NULLS LAST, l.sku)::INTEGER AS rank
FROM latest l, summary s

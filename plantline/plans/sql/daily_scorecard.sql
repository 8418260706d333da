SELECT production_date AS day, strftime(production_date, '%B %d, %Y') AS date_label,
       sum(qty_produced)::BIGINT AS qty_produced, sum(qty_produced - qty_defective)::BIGINT AS qty_good,
       CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END AS yield_pct,
       CASE WHEN sum(qty_produced - qty_defective) >= 1000
            THEN printf('%.1f', sum(qty_produced - qty_defective)::DOUBLE / 1000.0) || 'k'
            ELSE sum(qty_produced - qty_defective)::BIGINT::VARCHAR END AS good_label,
       printf('%.1f', CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END) || '%' AS yield_label
FROM production WHERE production_date = (SELECT max(production_date) FROM production)
GROUP BY production_date

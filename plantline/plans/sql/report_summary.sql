SELECT production_date AS report_date, strftime(production_date, '%Y-%m-%d') AS date_label,
       sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective,
       sum(qty_produced - qty_defective)::BIGINT AS qty_good,
       format('{:,}', sum(qty_produced - qty_defective)::BIGINT) AS good_label,
       CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END AS yield_pct,
       printf('%.1f', CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END) || '%' AS yield_label
FROM production WHERE production_date = (SELECT max(production_date) FROM production)
GROUP BY production_date

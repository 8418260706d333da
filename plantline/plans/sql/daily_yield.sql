SELECT production_date, sum(qty_produced)::BIGINT AS qty_produced, sum(qty_defective)::BIGINT AS qty_defective,
       sum(qty_produced - qty_defective)::BIGINT AS qty_good,
       CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0.0 END AS yield_pct
FROM production GROUP BY production_date

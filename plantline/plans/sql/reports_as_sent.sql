, loads AS (
  SELECT file_id, dropped_at, row_number() OVER (ORDER BY dropped_at, file_id) AS load
  FROM files WHERE target = 'production'
), loaded AS (
  SELECT p.*, l.load FROM production p JOIN loads l USING (file_id)
), sent AS (
  SELECT l.load, l.dropped_at, max(p.production_date) AS report_date
  FROM loads l JOIN loaded p ON p.load <= l.load GROUP BY ALL
), firsts AS (
  SELECT report_date, count(*) AS reports_sent, min(load) AS load, min(dropped_at) AS first_sent_at
  FROM sent GROUP BY 1
), figures AS (
  SELECT f.report_date, f.reports_sent, f.first_sent_at,
         sum(p.qty_produced - p.qty_defective) FILTER (p.load <= f.load) AS good_then,
         sum(p.qty_produced) FILTER (p.load <= f.load) AS made_then,
         sum(p.qty_produced - p.qty_defective) AS good_now, sum(p.qty_produced) AS made_now
  FROM firsts f JOIN loaded p ON p.production_date = f.report_date GROUP BY ALL
)
SELECT report_date, reports_sent, first_sent_at, good_then::BIGINT AS first_qty_good,
       CASE WHEN made_then > 0 THEN good_then::DOUBLE / made_then * 100 ELSE 0 END AS first_yield_pct,
       good_now::BIGINT AS final_qty_good,
       CASE WHEN made_now > 0 THEN good_now::DOUBLE / made_now * 100 ELSE 0 END AS final_yield_pct
FROM figures

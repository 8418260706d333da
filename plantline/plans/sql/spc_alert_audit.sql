, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, loads AS (
  SELECT DISTINCT sku, file_id, dropped_at FROM production
), checks AS (
  SELECT l.sku, l.file_id, l.dropped_at, count(*) AS n_obs, avg(r.defect_pct) AS m, stddev_samp(r.defect_pct) AS s,
         max(p.production_date) AS alert_date, arg_max_null(r.defect_pct, p.production_date) AS latest
  FROM loads l
  JOIN production p ON p.sku = l.sku AND (p.dropped_at, p.file_id) <= (l.dropped_at, l.file_id)
  JOIN rates r ON r.sku = p.sku AND r.production_date = p.production_date
  GROUP BY ALL
), sent AS (
  SELECT sku, alert_date, min(dropped_at) AS first_sent_at
  FROM checks WHERE n_obs >= 10 AND s > 0 AND latest > m + 3 * s GROUP BY ALL
), due AS (
  SELECT sku, production_date AS alert_date FROM running
  WHERE n_obs >= 10 AND s > 0 AND defect_pct > m + 3 * s
)
SELECT coalesce(d.sku, x.sku) AS sku, coalesce(d.alert_date, x.alert_date) AS alert_date,
       CASE WHEN x.sku IS NULL THEN 'missed' WHEN d.sku IS NULL THEN 'withdrawn' ELSE 'sent' END AS status,
       x.first_sent_at
FROM due d FULL OUTER JOIN sent x ON x.sku = d.sku AND x.alert_date = d.alert_date

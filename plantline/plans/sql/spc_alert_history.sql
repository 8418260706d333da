, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), alerts AS (
  SELECT sku, production_date, defect_pct, m + 3 * s AS ucl FROM running
  WHERE n_obs >= 10 AND s > 0 AND defect_pct IS NOT NULL AND defect_pct > m + 3 * s
)
SELECT sku, production_date AS alert_date, defect_pct, ucl,
       (row_number() OVER (PARTITION BY sku ORDER BY production_date) - 1)::BIGINT AS prior_alerts
FROM alerts

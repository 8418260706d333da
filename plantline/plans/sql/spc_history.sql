, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sku, production_date, defect_pct, n_obs,
       CASE WHEN n_obs >= 10 THEN m END AS mean_defect_pct,
       CASE WHEN n_obs >= 10 THEN s END AS sigma,
       CASE WHEN n_obs >= 10 THEN m + 3 * s END AS ucl,
       coalesce(n_obs >= 10 AND s > 0 AND defect_pct IS NOT NULL AND defect_pct > m + 3 * s, false) AS is_breached
FROM running

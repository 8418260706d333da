, status AS (
  SELECT sku, count(*) AS n_obs, avg(defect_pct) AS mean_defect_pct, stddev_samp(defect_pct) AS sigma,
         avg(defect_pct) + 3 * stddev_samp(defect_pct) AS ucl, max(production_date) AS latest_date,
         arg_max(defect_pct, production_date) AS latest_defect_pct
  FROM rates GROUP BY sku HAVING count(*) >= 10
)
SELECT *, coalesce(sigma > 0 AND latest_defect_pct IS NOT NULL AND latest_defect_pct > ucl, false) AS is_breached
FROM status

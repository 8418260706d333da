SELECT sku, count(*) AS n_obs, count(defect_pct) AS n_rates, avg(defect_pct) AS mean_defect_pct,
       stddev_samp(defect_pct) AS sigma, avg(defect_pct) + 3 * stddev_samp(defect_pct) AS ucl
FROM rates GROUP BY sku

, status AS (
  SELECT sku, avg(defect_pct) + 3 * stddev_samp(defect_pct) AS ucl, stddev_samp(defect_pct) AS sigma,
         max(production_date) AS latest_date, arg_max(defect_pct, production_date) AS latest_defect_pct
  FROM rates GROUP BY sku HAVING count(*) >= 10
)
SELECT sku, latest_date AS alert_date, latest_defect_pct AS defect_pct, ucl,
       'URGENT: SPC Control Limit Breached - ' || sku AS subject
FROM status WHERE sigma > 0 AND latest_defect_pct IS NOT NULL AND latest_defect_pct > ucl

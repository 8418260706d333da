, status AS (
  SELECT sku, avg(defect_pct) AS mean_defect_pct, avg(defect_pct) + 3 * stddev_samp(defect_pct) AS ucl
  FROM rates GROUP BY sku HAVING count(*) >= 10
)
SELECT r.sku, r.production_date, r.defect_pct, s.mean_defect_pct, s.ucl
FROM rates r JOIN status s USING (sku)

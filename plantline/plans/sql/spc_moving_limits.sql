, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, today AS (
  SELECT sku, avg(defect_pct) AS m, stddev_samp(defect_pct) AS s FROM rates GROUP BY sku HAVING count(*) >= 10
)
SELECT r.sku, r.production_date, r.defect_pct,
       CASE WHEN r.n_obs >= 10 THEN r.m END AS mean_then,
       CASE WHEN r.n_obs >= 10 THEN r.m + 3 * r.s END AS ucl_then,
       t.m AS mean_now, t.m + 3 * t.s AS ucl_now
FROM running r JOIN today t USING (sku)

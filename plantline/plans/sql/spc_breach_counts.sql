, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), flagged AS (
  SELECT *, coalesce(n_obs >= 10 AND s > 0 AND defect_pct IS NOT NULL AND defect_pct > m + 3 * s, false) AS hit
  FROM running
), per_sku AS (
  SELECT sku, count(*) FILTER (WHERE hit) AS breach_days, count(*) FILTER (WHERE n_obs >= 10) AS checked_days,
         min(production_date) FILTER (WHERE hit) AS first_breach, max(production_date) FILTER (WHERE hit) AS last_breach
  FROM flagged GROUP BY sku HAVING count(*) FILTER (WHERE hit) > 0
)
SELECT *, row_number() OVER (ORDER BY breach_days DESC, sku)::INTEGER AS rank FROM per_sku

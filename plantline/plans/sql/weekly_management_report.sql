, running AS (
  SELECT sku, production_date, defect_pct,
         count(*) OVER w AS n_obs, avg(defect_pct) OVER w AS m, stddev_samp(defect_pct) OVER w AS s
  FROM rates
  WINDOW w AS (PARTITION BY sku ORDER BY production_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, breaches AS (
  SELECT date_trunc('week', production_date)::DATE AS week_start, count(*) AS n
  FROM running WHERE n_obs >= 10 AND s > 0 AND defect_pct > m + 3 * s GROUP BY 1
), delivered AS (
  SELECT date_trunc('week', delivery_date)::DATE AS week_start, sum(qty_delivered) AS n FROM deliveries GROUP BY 1
), per_sku AS (
  SELECT date_trunc('week', production_date)::DATE AS week_start, sku,
         sum(qty_defective)::DOUBLE / nullif(sum(qty_produced), 0) * 100 AS rate
  FROM production GROUP BY 1, 2
), worst AS (
  SELECT week_start, sku, rate FROM per_sku WHERE rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY rate DESC, sku) = 1
), weeks AS (
  SELECT date_trunc('week', production_date)::DATE AS week_start, sum(qty_produced)::BIGINT AS made,
         sum(qty_produced - qty_defective)::BIGINT AS good
  FROM production GROUP BY 1
)
SELECT w.week_start,
       strftime(w.week_start, '%b %d') || ' to ' || strftime(w.week_start + 6, '%b %d, %Y') AS period_label,
       w.made AS qty_produced, w.good AS qty_good,
       CASE WHEN w.made > 0 THEN w.good::DOUBLE / w.made * 100 ELSE 0 END AS yield_pct,
       coalesce(d.n, 0)::BIGINT AS qty_delivered, coalesce(b.n, 0) AS breaches,
       x.sku AS worst_sku, x.rate AS worst_rate
FROM weeks w LEFT JOIN delivered d USING (week_start) LEFT JOIN breaches b USING (week_start)
LEFT JOIN worst x USING (week_start)

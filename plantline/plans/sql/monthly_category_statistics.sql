SELECT date_trunc('month', production_date)::DATE AS month_start, lower(trim(category)) AS category,
       count(*) AS sku_days, sum(qty_produced)::BIGINT AS qty_produced,
       sum(qty_produced - qty_defective)::BIGINT AS qty_good,
       CASE WHEN sum(qty_produced) > 0
            THEN sum(qty_produced - qty_defective)::DOUBLE / sum(qty_produced)::DOUBLE * 100 ELSE 0 END AS yield_pct,
       avg(defect_pct) AS mean_rate, median(defect_pct) AS median_rate, stddev_samp(defect_pct) AS sd_rate,
       min(defect_pct) AS min_rate, max(defect_pct) AS max_rate
FROM production JOIN (SELECT sku, production_date, defect_pct FROM rates) USING (sku, production_date)
GROUP BY ALL

, good AS (
  SELECT production_date AS date, sku, qty_produced - qty_defective AS qty_good FROM production
), delivered AS (
  SELECT delivery_date AS date, sku, sum(qty_delivered)::BIGINT AS qty_delivered FROM deliveries GROUP BY 1, 2
)
SELECT coalesce(g.date, d.date) AS date, coalesce(g.sku, d.sku) AS sku,
       coalesce(g.qty_good, 0) AS qty_good, coalesce(d.qty_delivered, 0) AS qty_delivered,
       coalesce(d.qty_delivered, 0) - coalesce(g.qty_good, 0) AS difference,
       CASE WHEN g.sku IS NULL THEN 'no_production'
            WHEN coalesce(d.qty_delivered, 0) - g.qty_good = 0 THEN 'balanced'
            WHEN coalesce(d.qty_delivered, 0) - g.qty_good < 0 THEN 'under_delivered'
            ELSE 'over_delivered' END AS status
FROM good g FULL OUTER JOIN delivered d ON g.date = d.date AND g.sku = d.sku

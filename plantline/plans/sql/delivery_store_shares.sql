, pairs AS (
  SELECT delivery_date, sku, sum(qty_delivered) AS units FROM deliveries GROUP BY ALL
), surplus AS (
  SELECT d.delivery_date, d.sku, d.units,
         greatest(d.units - greatest(coalesce(p.qty_produced - p.qty_defective, 0), 0), 0) AS surplus
  FROM pairs d LEFT JOIN production p ON p.production_date = d.delivery_date AND p.sku = d.sku
), stores AS (
  SELECT l.delivery_date, l.store_id, sum(l.qty_delivered) AS units,
         sum(CASE WHEN s.surplus > 0 THEN s.surplus * l.qty_delivered::DOUBLE / s.units ELSE 0 END) AS surplus_units
  FROM deliveries l JOIN surplus s USING (delivery_date, sku) GROUP BY ALL
)
SELECT delivery_date, store_id, units::BIGINT AS qty_delivered,
       units::DOUBLE / nullif(sum(units) OVER (PARTITION BY delivery_date), 0) * 100 AS share_pct,
       surplus_units
FROM stores

-- Inventory with total moving-average demand (DuckDB).
SELECT i.row_id, i.sku, i.current_stock, i.minimum_stock, CAST(coalesce(3 * f.value, 0) AS BIGINT) AS total_demand
FROM inventory AS i LEFT JOIN forecast_ma AS f ON f.sku = i.sku

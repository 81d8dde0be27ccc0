-- Stockout risk rows per inventory row from the three-month moving-average demand (DuckDB).
SELECT sku, product, current_stock, minimum_stock, safety_stock, total_demand, projected_stock,
       CASE WHEN safety_stock <= projected_stock AND projected_stock < current_stock * 1.2 THEN 'Low'
            WHEN minimum_stock <= projected_stock AND projected_stock < safety_stock THEN 'Medium'
            WHEN projected_stock < minimum_stock THEN 'High'
            ELSE 'None' END AS risk,
       CASE WHEN total_demand > 0 THEN current_stock / (total_demand / 90.0) ELSE 999.0 END AS days_until_stockout
FROM (
    SELECT i.sku, i.product, i.current_stock, i.minimum_stock, i.minimum_stock * 1.5 AS safety_stock,
           CAST(coalesce(3 * f.value, 0) AS BIGINT) AS total_demand,
           i.current_stock - CAST(coalesce(3 * f.value, 0) AS BIGINT) AS projected_stock
    FROM inventory AS i LEFT JOIN forecast_ma AS f ON f.sku = i.sku
) AS scored

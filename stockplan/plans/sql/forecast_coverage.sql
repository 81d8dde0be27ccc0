-- Stock coverage of the moving-average forecast (DuckDB).
SELECT sku, product, current_stock, minimum_stock, total_forecast,
       CASE WHEN total_forecast <> 0 THEN current_stock / total_forecast END AS coverage_ratio,
       CASE WHEN current_stock = 0 THEN 'Out of Stock' WHEN current_stock < total_forecast THEN 'Insufficient'
            ELSE 'OK' END AS status
FROM (SELECT i.sku, i.product, i.current_stock, i.minimum_stock, CAST(coalesce(3 * f.value, 0) AS BIGINT) AS total_forecast
      FROM inventory AS i LEFT JOIN forecast_ma AS f ON f.sku = i.sku) AS c

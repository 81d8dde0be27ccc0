-- Ten insufficient products with the lowest coverage (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, sku, product, current_stock, total_forecast, coverage_ratio
FROM (SELECT *, row_number() OVER (ORDER BY coverage_ratio NULLS LAST, sku) AS rank
      FROM (SELECT i.sku, i.product, i.current_stock, CAST(coalesce(3 * f.value, 0) AS BIGINT) AS total_forecast,
                   CASE WHEN coalesce(3 * f.value, 0) <> 0 THEN i.current_stock / (3 * f.value) END AS coverage_ratio
            FROM inventory AS i LEFT JOIN forecast_ma AS f ON f.sku = i.sku) AS c
      WHERE current_stock <> 0 AND current_stock < total_forecast) AS r
WHERE rank <= 10

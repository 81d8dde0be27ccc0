-- Low-rotation SKUs: at most 3 units from 2024-07-01 on, with the first printed name (DuckDB).
SELECT sku, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       arg_min(product_name, row_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
       'Low' AS rotation_status, 'Last 3 months' AS analysis_period
FROM sales
WHERE sku IS NOT NULL AND sale_ts >= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY sku
HAVING sum(units_sold) <= 3

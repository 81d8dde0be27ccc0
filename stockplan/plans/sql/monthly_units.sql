-- Units per SKU and month of the cleaned history before the planning date (DuckDB).
SELECT sku, CAST(last_day(sale_ts) AS DATE) AS month_end, CAST(sum(units_sold) AS BIGINT) AS units
FROM sales
WHERE sku IS NOT NULL AND sale_ts IS NOT NULL AND sale_ts < TIMESTAMP '2024-10-01 00:00:00'
GROUP BY ALL

-- Cleaned sales lines between 2023-11-01 00:00:00 and 2024-02-29 23:59:59 inclusive (DuckDB).
SELECT row_id, sku, units_sold, sale_ts, invoice_id, total
FROM sales
WHERE sale_ts BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'

-- Units, value and last sale time per SKU (DuckDB).
SELECT sku, CAST(sum(units_sold) AS BIGINT) AS total_units, sum(total) AS total_value, max(sale_ts) AS last_sale_ts
FROM sales WHERE sku IS NOT NULL GROUP BY sku

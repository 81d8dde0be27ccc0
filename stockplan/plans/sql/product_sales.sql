-- Sales per SKU and printed name (DuckDB).
SELECT sku, product_name, CAST(sum(units_sold) AS BIGINT) AS units, sum(total) AS revenue,
       count(DISTINCT invoice_id) AS invoices,
       CASE WHEN sum(units_sold) <> 0 THEN CAST(sum(total) AS DOUBLE) / sum(units_sold) END AS revenue_per_unit
FROM sales WHERE sku IS NOT NULL AND product_name IS NOT NULL GROUP BY sku, product_name

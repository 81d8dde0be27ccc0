-- Sales per customer id and name (DuckDB).
SELECT customer_id, customer_name, sum(total) AS revenue, count(DISTINCT invoice_id) AS invoices,
       CASE WHEN count(DISTINCT invoice_id) <> 0 THEN CAST(sum(total) AS DOUBLE) / count(DISTINCT invoice_id) END
           AS revenue_per_invoice,
       CAST(sum(units_sold) AS BIGINT) AS units
FROM sales WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL GROUP BY customer_id, customer_name

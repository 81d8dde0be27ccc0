-- Headline sales figures (DuckDB).
SELECT count(DISTINCT invoice_id) AS invoices, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units,
       coalesce(sum(total), 0) AS revenue,
       CASE WHEN count(DISTINCT invoice_id) > 0 THEN CAST(coalesce(sum(total), 0) AS DOUBLE) / count(DISTINCT invoice_id)
            ELSE 0.0 END AS revenue_per_invoice,
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM sales

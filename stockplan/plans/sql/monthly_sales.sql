-- Units, revenue and invoices per calendar month (DuckDB).
SELECT year, month, strftime(make_date(year, month, 1), '%B %Y') AS period,
       CAST(sum(units_sold) AS BIGINT) AS units, sum(total) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM sales WHERE sale_ts IS NOT NULL GROUP BY year, month

-- Monthly trend table with month name and year-month label (DuckDB).
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
       strftime(make_date(year, month, 1), '%Y-%m') AS label,
       CAST(sum(units_sold) AS BIGINT) AS units, sum(total) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM sales WHERE sale_ts IS NOT NULL GROUP BY year, month

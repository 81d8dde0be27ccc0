-- Sales of the 1, 3 and 12 months up to each month with sales; each invoice counts once in a period.
SELECT CAST(months AS INTEGER) AS months, period_end, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM (SELECT DISTINCT last_day(sale_ts) AS period_end FROM sales WHERE sale_ts IS NOT NULL) AS ends
CROSS JOIN (VALUES (1), (3), (12)) AS lengths(months)
JOIN sales ON sale_ts < period_end + 1 AND sale_ts >= date_trunc('month', period_end) - to_months(CAST(months - 1 AS INTEGER))
GROUP BY months, period_end

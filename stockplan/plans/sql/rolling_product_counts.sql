-- Different products sold in the 30, 90 and 365 days up to each day with sales.
SELECT day, CAST(days AS INTEGER) AS days, count(DISTINCT sku) AS products
FROM (SELECT DISTINCT CAST(sale_ts AS DATE) AS day FROM sales WHERE sale_ts IS NOT NULL) AS ends
CROSS JOIN (VALUES (30), (90), (365)) AS lengths(days)
JOIN sales ON sale_ts >= day - (days - 1) AND sale_ts < day + 1
GROUP BY day, days

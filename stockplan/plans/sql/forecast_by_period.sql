-- Product-by-month matrix of forecast units, zero in empty cells (DuckDB).
SELECT s.sku, p.period_end, strftime(p.period_end, '%B %Y') AS forecast_period,
       CAST(coalesce(sum(f.forecast_units), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT sku FROM forecast_rows) AS s
CROSS JOIN (SELECT DISTINCT CAST(last_day(forecast_date) AS DATE) AS period_end FROM forecast_rows) AS p
LEFT JOIN forecast_rows AS f ON f.sku = s.sku AND CAST(last_day(f.forecast_date) AS DATE) = p.period_end
GROUP BY s.sku, p.period_end

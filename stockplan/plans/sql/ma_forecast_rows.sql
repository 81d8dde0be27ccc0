-- Moving-average forecast rows: three month-end steps after each SKU's last month (DuckDB).
SELECT f.sku, CAST(s.step AS INTEGER) AS step,
       CAST(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))) AS DATE) AS forecast_date,
       CAST(f.value AS BIGINT) AS forecast_units,
       strftime(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))), '%B %Y') AS forecast_period,
       'Moving Average' AS model
FROM forecast_ma AS f CROSS JOIN range(1, 4) AS s(step)

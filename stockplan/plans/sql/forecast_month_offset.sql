-- Moving-average forecast dated by adding whole months to the last month end (DuckDB).
SELECT f.sku, CAST(s.step AS INTEGER) AS step,
       CAST(f.max_month + to_months(CAST(s.step AS INTEGER)) AS DATE) AS forecast_date,
       CAST(f.value AS BIGINT) AS forecast_units,
       strftime(f.max_month + to_months(CAST(s.step AS INTEGER)), '%B %Y') AS forecast_period,
       'Moving Average' AS model
FROM forecast_ma AS f CROSS JOIN range(1, 4) AS s(step)

-- Mean of the whole gap-filled monthly history, three steps (DuckDB).
SELECT f.sku, CAST(s.step AS INTEGER) AS step,
       CAST(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))) AS DATE) AS forecast_date,
       CAST(round_even(f.total / f.n, 0) AS BIGINT) AS forecast_units,
       strftime(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))), '%B %Y') AS forecast_period,
       'Average (fallback)' AS model
FROM (SELECT sku, max(month_end) AS max_month, CAST(sum(units) AS DOUBLE) AS total, count(*) AS n
      FROM filled GROUP BY sku) AS f
CROSS JOIN range(1, 4) AS s(step)

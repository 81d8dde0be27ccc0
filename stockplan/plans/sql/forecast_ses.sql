-- Simple exponential smoothing (alpha 0.3) with mean fallback below four months, three steps (DuckDB).
SELECT f.sku, CAST(s.step AS INTEGER) AS step,
       CAST(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))) AS DATE) AS forecast_date,
       CAST(round_even(CASE WHEN len(f.y) >= 4
                            THEN greatest(list_reduce(list_transform(f.y, lambda x: CAST(x AS DOUBLE)),
                                                      lambda l, x: 0.3 * x + 0.7 * l), 0.0)
                            ELSE CAST(list_sum(f.y) AS DOUBLE) / len(f.y) END, 0) AS BIGINT) AS forecast_units,
       strftime(last_day(date_trunc('month', f.max_month) + to_months(CAST(s.step AS INTEGER))), '%B %Y') AS forecast_period,
       CASE WHEN len(f.y) >= 4 THEN 'Exponential Smoothing' ELSE 'Average (fallback)' END AS model
FROM (SELECT sku, max(month_end) AS max_month, list(units ORDER BY month_end) AS y FROM filled GROUP BY sku) AS f
CROSS JOIN range(1, 4) AS s(step)

-- Moving-average forecasts (trained before 2024-07-01) inside July to September 2024 with that month's units (DuckDB).
SELECT f.sku, f.forecast_date, f.forecast_units, CAST(coalesce(t.units, 0) AS BIGINT) AS actual_units,
       f.forecast_units - CAST(coalesce(t.units, 0) AS BIGINT) AS error
FROM (
SELECT m.sku, CAST(last_day(date_trunc('month', m.max_month) + to_months(CAST(s.step AS INTEGER))) AS DATE) AS forecast_date,
       CAST(m.value AS BIGINT) AS forecast_units
FROM (SELECT sku, max_month, round_even(avg(units), 0) AS value
      FROM (SELECT f.sku, f.month_end, f.units, t.mx AS max_month,
                   row_number() OVER (PARTITION BY f.sku ORDER BY f.month_end DESC) AS back
            FROM filled AS f
            JOIN (SELECT sku, max(month_end) AS mx FROM monthly WHERE month_end < DATE '2024-07-01' GROUP BY sku) AS t
              ON t.sku = f.sku AND f.month_end <= t.mx) AS numbered
      WHERE back <= 3 GROUP BY sku, max_month) AS m
CROSS JOIN range(1, 4) AS s(step)
) AS f
LEFT JOIN monthly AS t ON t.sku = f.sku AND t.month_end = f.forecast_date
WHERE f.forecast_date >= DATE '2024-07-01' AND f.forecast_date < DATE '2024-10-01'

-- Each SKU's last three test lines matched to trained moving-average forecasts on identical timestamps (DuckDB).
SELECT l.row_id, l.sku, f.forecast_date, f.forecast_units, l.units_sold AS actual_units
FROM (SELECT row_id, sku, sale_ts, units_sold,
             row_number() OVER (PARTITION BY sku ORDER BY sale_ts DESC, row_id DESC) AS back
      FROM sales
      WHERE sku IS NOT NULL AND sale_ts >= TIMESTAMP '2024-07-01 00:00:00'
        AND sale_ts < TIMESTAMP '2024-10-01 00:00:00') AS l
JOIN (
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
) AS f ON f.sku = l.sku AND CAST(f.forecast_date AS TIMESTAMP) = l.sale_ts
WHERE l.back <= 3

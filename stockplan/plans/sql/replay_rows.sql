-- Forecast rows of past planning dates (DuckDB): the mean of the last three months of each product's span, gaps counting 0.
SELECT planning_date, hindsight, sku, CAST(last_day(last_month + to_months(CAST(step AS INTEGER))) AS DATE) AS forecast_date,
       CAST(round_even(recent / least(3, months), 0) AS BIGINT) AS units
FROM (
    SELECT planning_date, hindsight, sku, last_month, date_diff('month', min(month), last_month) + 1 AS months,
           sum(units_sold) FILTER (month > last_month - INTERVAL 3 MONTH) AS recent
    FROM (
        SELECT CAST(d.planning_date AS DATE) AS planning_date, h.hindsight, sku, units_sold, date_trunc('month', sale_ts) AS month,
               max(date_trunc('month', sale_ts)) OVER (PARTITION BY d.planning_date, h.hindsight, sku) AS last_month
        FROM sales
        JOIN generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) AS d(planning_date)
          ON sale_ts < d.planning_date
        JOIN (VALUES (true), (false)) AS h(hindsight) ON h.hindsight OR loaded_at < d.planning_date
        WHERE sku IS NOT NULL
    ) AS seen
    GROUP BY planning_date, hindsight, sku, last_month
) AS series
CROSS JOIN range(1, 4) AS s(step)
WHERE last_day(last_month + to_months(CAST(step AS INTEGER))) >= planning_date
  AND last_day(last_month + to_months(CAST(step AS INTEGER))) < planning_date + INTERVAL 3 MONTH

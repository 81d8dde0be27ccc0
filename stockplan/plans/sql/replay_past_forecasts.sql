-- Moving-average forecasts of each month from October 2023 to July 2024, from the lines loaded by then and from all lines.
SELECT h.planning_date, h.sku, h.forecast_date, k.units AS forecast_units, h.units AS hindsight_units,
       CAST(coalesce(a.units, 0) AS BIGINT) AS actual_units
FROM replay_rows AS h
LEFT JOIN replay_rows AS k ON k.planning_date = h.planning_date AND k.sku = h.sku AND k.forecast_date = h.forecast_date AND NOT k.hindsight
LEFT JOIN (SELECT sku, last_day(sale_ts) AS forecast_date, sum(units_sold) AS units FROM sales WHERE sku IS NOT NULL GROUP BY ALL) AS a
       ON a.sku = h.sku AND a.forecast_date = h.forecast_date
WHERE h.hindsight

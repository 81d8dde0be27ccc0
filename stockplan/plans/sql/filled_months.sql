-- Monthly units per SKU of history before the planning date, every month of the SKU's span, gaps as 0 (DuckDB).
SELECT span.sku, CAST(last_day(span.m) AS DATE) AS month_end, coalesce(mo.units, 0) AS units
FROM (
    SELECT sku, unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                       INTERVAL 1 MONTH)) AS m
    FROM monthly GROUP BY sku
) AS span
LEFT JOIN monthly AS mo ON mo.sku = span.sku AND mo.month_end = CAST(last_day(span.m) AS DATE)

-- Moving-average forecast support (DuckDB): history before the planning date, gap-filled months per SKU,
-- and the mean of the last three months rounded half to even.
SELECT sku, max_month, round_even(avg(units), 0) AS value
FROM (
    SELECT sku, month_end, units, max(month_end) OVER (PARTITION BY sku) AS max_month,
           row_number() OVER (PARTITION BY sku ORDER BY month_end DESC) AS back
    FROM filled
) AS numbered
WHERE back <= 3
GROUP BY sku, max_month

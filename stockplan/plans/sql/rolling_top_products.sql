-- The ten products with the highest revenue in the 90 days up to each day with sales.
SELECT day, CAST(place AS INTEGER) AS rank, sku, product_name, CAST(units AS BIGINT) AS units, revenue
FROM (
    SELECT day, sku, sum(units_sold) AS units, sum(total) AS revenue,
           arg_min(product_name, row_id) FILTER (product_name IS NOT NULL) AS product_name,
           row_number() OVER (PARTITION BY day ORDER BY sum(total) DESC, sku) AS place
    FROM (SELECT DISTINCT CAST(sale_ts AS DATE) AS day FROM sales WHERE sale_ts IS NOT NULL) AS days
    JOIN sales ON sale_ts >= day - 89 AND sale_ts < day + 1
    WHERE sku IS NOT NULL
    GROUP BY day, sku
) AS ranked
WHERE place <= 10

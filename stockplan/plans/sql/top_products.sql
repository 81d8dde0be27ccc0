-- Ten SKUs with the highest revenue (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, sku, product_name, units, revenue
FROM (SELECT sku, arg_min(product_name, row_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
             CAST(sum(units_sold) AS BIGINT) AS units, sum(total) AS revenue,
             row_number() OVER (ORDER BY sum(total) DESC, sku) AS rank
      FROM sales WHERE sku IS NOT NULL GROUP BY sku) AS p
WHERE rank <= 10

-- Five best product rows by revenue and their share of those five (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, sku, product_name, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END
           AS share_pct
FROM (SELECT sku, product_name, sum(total) AS revenue,
             row_number() OVER (ORDER BY sum(total) DESC, sku, product_name) AS rank
      FROM sales WHERE sku IS NOT NULL AND product_name IS NOT NULL GROUP BY sku, product_name) AS p
WHERE rank <= 5

-- Ten products with the least stock, ties by row (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, sku, product, current_stock, minimum_stock, stock_status
FROM (SELECT *, row_number() OVER (ORDER BY current_stock, row_id) AS rank,
             CASE WHEN current_stock <= minimum_stock THEN 'Below minimum'
                  WHEN current_stock <= minimum_stock * 1.5 THEN 'Near minimum' ELSE 'Adequate' END AS stock_status
      FROM inventory) AS r
WHERE rank <= 10

-- First ten products by risk rank then SKU (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, sku, product, risk, current_stock, projected_stock, days_until_stockout
FROM (SELECT *, row_number() OVER (ORDER BY CASE risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2
                                                      ELSE 3 END, sku) AS rank
      FROM risk) AS r
WHERE rank <= 10

-- Inventory with sales totals per SKU (DuckDB).
SELECT i.row_id, i.sku, i.product, i.current_stock, i.minimum_stock, i.last_update,
       coalesce(s.total_units, 0) AS total_units_sold, coalesce(s.total_value, 0) AS total_sales_value,
       s.last_sale_ts
FROM inventory AS i
LEFT JOIN (SELECT sku, CAST(sum(units_sold) AS BIGINT) AS total_units, sum(total) AS total_value,
                  max(sale_ts) AS last_sale_ts
           FROM sales WHERE sku IS NOT NULL GROUP BY sku) AS s ON s.sku = i.sku

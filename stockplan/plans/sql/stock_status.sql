-- Stock status per inventory row (DuckDB).
SELECT row_id, sku, product, current_stock, minimum_stock,
       CASE WHEN current_stock <= minimum_stock THEN 'Below minimum'
            WHEN current_stock <= minimum_stock * 1.5 THEN 'Near minimum' ELSE 'Adequate' END AS stock_status
FROM inventory

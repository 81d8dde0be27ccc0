-- Item count, total stock and items at or below minimum (DuckDB).
SELECT count(*) AS total_items, CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS total_stock,
       count(*) FILTER (WHERE current_stock <= minimum_stock) AS low_stock_items,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE current_stock <= minimum_stock) / count(*)
            ELSE 0.0 END AS low_stock_pct
FROM inventory

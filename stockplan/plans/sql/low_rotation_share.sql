-- Share of products sold since 2024-07-01 that are low rotation (DuckDB).
SELECT count(*) AS skus_in_window, count(*) FILTER (WHERE u <= 3) AS low_rotation_skus,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE u <= 3) / count(*) ELSE 0.0 END AS share_pct
FROM (SELECT sku, sum(units_sold) AS u FROM sales
      WHERE sku IS NOT NULL AND sale_ts >= TIMESTAMP '2024-07-01 00:00:00' GROUP BY sku) AS w

-- Rows read, kept, duplicates and unreadable dates per sheet (DuckDB).
SELECT 'inventory' AS source, (SELECT count(*) FROM stock_sheet) AS raw_rows, count(*) AS rows_kept,
       (SELECT count(*) FROM stock_sheet) - count(*) AS duplicate_rows,
       count(*) FILTER (WHERE last_update IS NULL) AS unparsed_dates
FROM inventory
UNION ALL
SELECT 'sales', (SELECT count(*) FROM invoice_lines), count(*), (SELECT count(*) FROM invoice_lines) - count(*),
       count(*) FILTER (WHERE sale_ts IS NULL)
FROM sales

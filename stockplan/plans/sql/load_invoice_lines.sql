-- Cleaned sales table (DuckDB).
SELECT * FROM sales

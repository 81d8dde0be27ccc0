-- Cleaned inventory table (DuckDB).
SELECT * FROM inventory

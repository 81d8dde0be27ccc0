-- Stockout risk table (DuckDB).
SELECT * FROM risk

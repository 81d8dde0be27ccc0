-- Replenishment recommendations (DuckDB).
SELECT * FROM plan

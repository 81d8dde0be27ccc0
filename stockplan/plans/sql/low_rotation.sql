-- Low-rotation products (DuckDB).
SELECT * FROM low_rot

-- Three-month moving-average forecast (DuckDB).
SELECT * FROM forecast_rows

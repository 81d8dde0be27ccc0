-- Gap-filled monthly units per SKU (DuckDB).
SELECT sku, month_end, CAST(units AS BIGINT) AS units FROM filled

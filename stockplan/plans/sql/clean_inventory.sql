-- Cleaned inventory (DuckDB): typed counts and dates, first row per SKU by row number.
SELECT row_id, sku, product, current_stock, minimum_stock, last_update, location, notes
FROM (
    SELECT row_no AS row_id, sku, product,
           coalesce(CASE WHEN regexp_full_match(cs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(cs AS DOUBLE)) AS BIGINT) END, 0) AS current_stock,
           coalesce(CASE WHEN regexp_full_match(ms, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(ms AS DOUBLE)) AS BIGINT) END, 0) AS minimum_stock,
           coalesce(try_strptime(ld, '%Y-%m-%d'), try_strptime(ld, '%d/%m/%Y'), try_strptime(ld, '%m/%d/%Y'),
                    try_strptime(ld, '%d-%m-%Y'), try_strptime(ld, '%Y/%m/%d'), try_strptime(ld, '%d.%m.%Y'),
                    try_strptime(ld, '%B %d, %Y'), try_strptime(ld, '%d %B %Y'),
                    try_strptime(ld, '%Y-%m-%d %H:%M:%S')) AS last_update,
           location, notes,
           row_number() OVER (PARTITION BY sku ORDER BY row_no) AS rn
    FROM (SELECT *,
                 regexp_replace(current_stock, '^\s+|\s+$', '', 'g') AS cs,
                 regexp_replace(minimum_stock, '^\s+|\s+$', '', 'g') AS ms,
                 regexp_replace(last_update_date, '^\s+|\s+$', '', 'g') AS ld
          FROM stock_sheet) AS trimmed
) AS ranked
WHERE rn = 1

-- Cleaned invoice lines (DuckDB): one row per row number, typed numbers, money and dates, calendar fields.
SELECT row_id, sku, units_sold, sale_ts, invoice_id, gross_value, discount, subtotal, tax_charge, tax_retention,
       total, product_name, customer_id, customer_name, loaded_at,
       CAST(year(sale_ts) AS INTEGER) AS year, CAST(month(sale_ts) AS INTEGER) AS month,
       CAST(weekofyear(sale_ts) AS INTEGER) AS week
FROM (
    SELECT row_no AS row_id, product_code AS sku,
           coalesce(CASE WHEN regexp_full_match(u, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(u AS DOUBLE)) AS BIGINT) END, 0) AS units_sold,
           coalesce(try_strptime(sd, '%Y-%m-%d'), try_strptime(sd, '%d/%m/%Y'), try_strptime(sd, '%m/%d/%Y'),
                    try_strptime(sd, '%d-%m-%Y'), try_strptime(sd, '%Y/%m/%d'), try_strptime(sd, '%d.%m.%Y'),
                    try_strptime(sd, '%B %d, %Y'), try_strptime(sd, '%d %B %Y'),
                    try_strptime(sd, '%Y-%m-%d %H:%M:%S')) AS sale_ts,
           CASE WHEN regexp_full_match(inv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(inv AS DOUBLE)) AS BIGINT) END AS invoice_id,
           coalesce(CASE WHEN regexp_full_match(gv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(TRY_CAST(gv AS DOUBLE) AS DECIMAL(18,2)) END, 0) AS gross_value,
           coalesce(CASE WHEN regexp_full_match(di, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(TRY_CAST(di AS DOUBLE) AS DECIMAL(18,2)) END, 0) AS discount,
           coalesce(CASE WHEN regexp_full_match(st, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(TRY_CAST(st AS DOUBLE) AS DECIMAL(18,2)) END, 0) AS subtotal,
           coalesce(CASE WHEN regexp_full_match(tc, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(TRY_CAST(tc AS DOUBLE) AS DECIMAL(18,2)) END, 0) AS tax_charge,
           coalesce(CASE WHEN regexp_full_match(tr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(tr AS DOUBLE)) AS BIGINT) END, 0) AS tax_retention,
           coalesce(CASE WHEN regexp_full_match(tt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(TRY_CAST(tt AS DOUBLE) AS DECIMAL(18,2)) END, 0) AS total,
           product_name, customer_id, customer_name, loaded_at
    FROM (SELECT *,
                 regexp_replace(units_sold, '^\s+|\s+$', '', 'g') AS u,
                 regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS sd,
                 regexp_replace(invoice_id, '^\s+|\s+$', '', 'g') AS inv,
                 regexp_replace(gross_value, '^\s+|\s+$', '', 'g') AS gv,
                 regexp_replace(discount, '^\s+|\s+$', '', 'g') AS di,
                 regexp_replace(subtotal, '^\s+|\s+$', '', 'g') AS st,
                 regexp_replace(tax_charge, '^\s+|\s+$', '', 'g') AS tc,
                 regexp_replace(tax_retention, '^\s+|\s+$', '', 'g') AS tr,
                 regexp_replace(total, '^\s+|\s+$', '', 'g') AS tt
          FROM (SELECT DISTINCT * FROM invoice_lines) AS once) AS trimmed
) AS typed

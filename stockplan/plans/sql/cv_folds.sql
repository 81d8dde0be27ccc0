-- Rolling-origin fold cuts by brute force over the ranked distinct sale times (DuckDB).
SELECT CAST(min(fold) AS INTEGER) AS fold, cut AS train_cutoff, cut + INTERVAL 3 MONTH AS test_end
FROM (SELECT f.fold, CAST(date_trunc('month', r.ts) AS TIMESTAMP) AS cut
      FROM (SELECT ts, row_number() OVER (ORDER BY ts DESC) AS rn, count(*) OVER () AS d
            FROM (SELECT DISTINCT sale_ts AS ts FROM sales
                  WHERE sku IS NOT NULL AND sale_ts IS NOT NULL
                    AND sale_ts < TIMESTAMP '2024-10-01 00:00:00') AS t) AS r
      JOIN range(1, 4) AS f(fold) ON r.rn = f.fold * (r.d // 4)
      WHERE r.d // 4 >= 3) AS cuts
GROUP BY cut

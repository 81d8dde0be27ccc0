-- Items per risk class and their shares (DuckDB).
SELECT c.risk_class,
       CASE WHEN c.risk_class = 'No Risk'
            THEN (SELECT count(*) FROM risk) - (SELECT count(*) FROM risk WHERE risk IN ('High', 'Medium', 'Low'))
            ELSE (SELECT count(*) FROM risk WHERE risk = c.risk_class) END AS items,
       CASE WHEN (SELECT count(*) FROM risk) > 0
            THEN 100.0 * (CASE WHEN c.risk_class = 'No Risk'
                               THEN (SELECT count(*) FROM risk) - (SELECT count(*) FROM risk WHERE risk IN ('High', 'Medium', 'Low'))
                               ELSE (SELECT count(*) FROM risk WHERE risk = c.risk_class) END) / (SELECT count(*) FROM risk)
            ELSE 0.0 END AS share_pct
FROM (VALUES ('High'), ('Medium'), ('Low'), ('No Risk')) AS c(risk_class)

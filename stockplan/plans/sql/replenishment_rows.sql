-- Replenishment recommendation per risk row (DuckDB).
SELECT sku, product, current_stock, minimum_stock, safety_stock, total_demand, projected_stock, risk,
       days_until_stockout, low_rotation, priority,
       CASE WHEN order_quantity = 0 THEN 'No replenishment needed' ELSE action END AS action, order_quantity
FROM (
    SELECT *, CASE WHEN q < 3 THEN 0 ELSE q END AS order_quantity
    FROM (
        SELECT r.*, (l.sku IS NOT NULL) AS low_rotation,
               CASE WHEN l.sku IS NOT NULL THEN 'Low-Rotation' WHEN r.risk IN ('High', 'Medium', 'Low') THEN r.risk
                    ELSE 'None' END AS priority,
               CASE WHEN l.sku IS NOT NULL THEN 'Evaluate before replenishing'
                    WHEN r.risk = 'High' THEN 'Immediate replenishment'
                    WHEN r.risk = 'Medium' THEN 'Plan replenishment within 2 weeks'
                    WHEN r.risk = 'Low' THEN 'Consider including in next order'
                    ELSE 'No action needed' END AS action,
               CAST(greatest(round_even(CAST(
                   CASE WHEN l.sku IS NOT NULL AND r.risk = 'High' THEN r.minimum_stock - r.projected_stock
                        WHEN l.sku IS NOT NULL THEN 0
                        WHEN r.risk = 'High' THEN r.safety_stock + r.total_demand - r.current_stock
                        WHEN r.risk IN ('Medium', 'Low') THEN r.safety_stock - r.projected_stock
                        ELSE 0 END AS DOUBLE), 0), 0) AS BIGINT) AS q
        FROM risk AS r LEFT JOIN low_rot AS l ON l.sku = r.sku
    ) AS decided
) AS sized

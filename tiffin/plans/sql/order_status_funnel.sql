-- Orders per UTC day of ordering, split by normalised status.
SELECT CAST(order_date AS DATE) AS day,
       count(*) AS total,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered') AS delivered,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'on the way') AS on_the_way,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'processing') AS processing,
       count(*) FILTER (WHERE order_status IS NULL
                          OR lower(trim(order_status)) NOT IN ('delivered', 'cancelled', 'on the way', 'processing')) AS other
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE order_date IS NOT NULL
GROUP BY 1

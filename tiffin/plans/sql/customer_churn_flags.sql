WITH orders AS (
    SELECT customer_id, order_date, epoch_us(order_date) AS moment FROM (SELECT DISTINCT * FROM fact_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS gap FROM orders
), customers AS (
    SELECT customer_id, count(*) AS orders, max(order_date) AS last_order, quantile_cont(gap, 0.5) AS median_gap,
           epoch_us(TIMESTAMPTZ '2026-11-24 00:00:00+00') - max(moment) AS silent
    FROM gaps GROUP BY customer_id
)
SELECT customer_id, orders, last_order, median_gap / 86400e6 AS median_gap_days, silent / 86400e6 AS days_since_last
FROM customers WHERE silent > 3 * median_gap

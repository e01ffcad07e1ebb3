-- Each customer's cumulative spend after each order; peers share a value.
SELECT customer_id, order_id, order_date, order_value,
       coalesce(sum(order_value) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_value
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL

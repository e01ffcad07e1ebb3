-- Per customer: orders, cancellations, spend not cancelled, first and last order.
SELECT customer_id,
       count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled,
       sum(order_value) FILTER (WHERE order_status IS NULL OR lower(trim(order_status)) <> 'cancelled') AS total_value,
       min(order_date) AS first_order,
       max(order_date) AS last_order
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE customer_id IS NOT NULL
GROUP BY customer_id

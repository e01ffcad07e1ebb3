-- Per UTC month, the share of ordering customers with two or more distinct orders.
WITH per AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, count(DISTINCT order_id) AS orders
  FROM (SELECT DISTINCT * FROM fact_orders) f
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM per GROUP BY month

-- Each customer's first order time, least order id then, its least restaurant, and rows then.
WITH f AS (SELECT DISTINCT * FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (
  SELECT customer_id, min(order_date) AS first_order_date FROM f GROUP BY customer_id
), ids AS (
  SELECT f.customer_id, first_order_date, min(order_id) AS first_order_id
  FROM f JOIN firsts ON f.customer_id = firsts.customer_id AND f.order_date = firsts.first_order_date
  GROUP BY 1, 2
)
SELECT ids.customer_id, first_order_date, first_order_id, min(f.restaurant_id) AS first_restaurant_id, count(*) AS orders_at_first
FROM ids JOIN f ON f.customer_id = ids.customer_id AND f.order_date = ids.first_order_date AND f.order_id = ids.first_order_id
GROUP BY 1, 2, 3

WITH placed AS (
    SELECT DISTINCT * FROM fact_orders WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
), deliveries AS (
    SELECT restaurant_id, {'at': order_date + to_minutes(delivery_time), 'id': order_id, 'minutes': delivery_time} AS d
    FROM placed WHERE lower(trim(order_status)) = 'delivered' AND delivery_time > 0
), found AS (
    SELECT *, (SELECT max(d) FROM deliveries x WHERE x.restaurant_id = placed.restaurant_id AND x.d['at'] <= placed.order_date) AS latest
    FROM placed
)
SELECT order_id, restaurant_id, order_date, latest['id'] AS last_order_id, latest['at'] AS finished_at, latest['minutes'] AS promised_minutes,
       CASE WHEN lower(trim(order_status)) = 'delivered' AND delivery_time > 0 THEN delivery_time - latest['minutes'] END AS overrun_minutes
FROM found

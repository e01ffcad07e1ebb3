-- Orders by ISO weekday (1 = Monday) and UTC hour.
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS order_count, avg(order_value) AS avg_order_value
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE order_date IS NOT NULL
GROUP BY 1, 2

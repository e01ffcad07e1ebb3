-- Per cuisine, fees and tips as shares of delivered order value.
SELECT nullif(lower(trim(r.cuisine_type)), '') AS cuisine, count(*) AS orders, sum(f.order_value) AS order_value,
       CASE WHEN sum(f.order_value) <> 0 THEN CAST(sum(f.delivery_fee) AS DOUBLE) / CAST(sum(f.order_value) AS DOUBLE) END AS fee_share,
       CASE WHEN sum(f.order_value) <> 0 THEN CAST(sum(f.tip_amount) AS DOUBLE) / CAST(sum(f.order_value) AS DOUBLE) END AS tip_share
FROM (SELECT DISTINCT * FROM fact_orders) f
LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
WHERE lower(trim(f.order_status)) = 'delivered' AND f.order_value IS NOT NULL
GROUP BY 1

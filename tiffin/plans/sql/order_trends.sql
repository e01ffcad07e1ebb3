-- Order count and money totals per UTC day over distinct fact rows.
SELECT date_trunc('day', order_date) AS period,
       count(*) AS order_count,
       sum(order_value) AS order_value,
       sum(delivery_fee) AS delivery_fees,
       sum(tip_amount) AS tips
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE order_date IS NOT NULL
GROUP BY 1

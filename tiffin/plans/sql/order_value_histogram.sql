-- Order counts in value bins of 500; 10000 and above in bin 10000.
SELECT CAST(least(floor(order_value / 500) * 500, 10000) AS BIGINT) AS bin_start, count(*) AS order_count
FROM (SELECT DISTINCT * FROM fact_orders) f
WHERE order_value IS NOT NULL
GROUP BY 1

WITH lines AS (
    SELECT DISTINCT * FROM order_items
), named AS (
    SELECT lower(trim(menu_item)) AS item, order_id, quantity, unit_price FROM lines
    WHERE trim(menu_item) <> ''
      AND order_id IN (SELECT order_id FROM fact_orders WHERE coalesce(lower(trim(order_status)), '') <> 'cancelled')
), totals AS (
    SELECT item, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(quantity * unit_price) AS DECIMAL(18, 2)) AS item_value
    FROM named GROUP BY item
)
SELECT item, order_count, quantity, item_value,
       CAST(row_number() OVER (ORDER BY order_count DESC, item) AS INTEGER) AS rank
FROM totals

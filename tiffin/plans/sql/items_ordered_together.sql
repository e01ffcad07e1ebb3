WITH held AS (
    SELECT DISTINCT order_id, lower(trim(menu_item)) AS item FROM order_items WHERE trim(menu_item) <> ''
), single AS (
    SELECT item, count(*) AS orders FROM held GROUP BY item
), pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL
)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN single a ON a.item = item_a JOIN single b ON b.item = item_b

-- One row per staged line with a staged order.
SELECT i.item_id AS order_item_key, i.item_id, i.order_id, o.user_id AS user_key,
       i.product_id AS product_key, p.seller_id AS seller_key,
       CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS date_key,
       i.quantity, i.unit_price, o.shipping_fee,
       CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS total_amount,
       o.status, o.payment_method, o.created_at AS order_created_at
FROM stg_order_items AS i
JOIN stg_orders AS o ON i.order_id = o.order_id
LEFT JOIN stg_products AS p ON i.product_id = p.product_id

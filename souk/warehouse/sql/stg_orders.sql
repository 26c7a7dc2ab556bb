-- Newest loaded version of each order that has an id and a user.
SELECT order_id, user_id, status, shipping_fee, payment_method, created_at, updated_at, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY _loaded_at DESC, updated_at DESC NULLS LAST, user_id ASC NULLS LAST,
                 status ASC NULLS LAST, shipping_fee ASC NULLS LAST, payment_method ASC NULLS LAST,
                 created_at ASC NULLS LAST) AS rn
    FROM raw_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL
) AS ranked
WHERE rn = 1

-- Newest loaded valid version of each order line, with its exact total.
SELECT item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity AS DECIMAL(10,0)) * unit_price AS line_total, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY _loaded_at DESC, order_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
) AS ranked
WHERE rn = 1

-- Products with an id and their category name.
SELECT p.product_id, p.seller_id, p.category_id, c.name AS category_name, p.name AS product_name,
       p.base_price, p.is_active
FROM src_products AS p
LEFT JOIN src_categories AS c ON p.category_id = c.category_id
WHERE p.product_id IS NOT NULL

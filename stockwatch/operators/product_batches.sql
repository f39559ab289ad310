-- Every batch of the products that have an open alert.
SELECT * FROM inventory
WHERE product_id IN (SELECT product_id FROM alerts WHERE is_resolved = false AND product_id IS NOT NULL)

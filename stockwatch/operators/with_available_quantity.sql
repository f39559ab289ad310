-- Every batch with quantity minus reserved quantity.
SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date, quantity, reserved_quantity,
       quantity - reserved_quantity AS available_quantity, warehouse_location, received_date,
       last_physical_count, status, created_at, updated_at
FROM inventory

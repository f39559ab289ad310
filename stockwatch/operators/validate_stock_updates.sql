-- Per distinct seq: deliveries, batches targeted, and the outcome.
WITH one AS (
  SELECT seq, count(*) AS deliveries, any_value(inventory_id) AS inventory_id, any_value(product_id) AS product_id,
         any_value(batch_number) AS batch_number, any_value(set_status) AS set_status
  FROM stock_updates GROUP BY seq
),
hits AS (
  SELECT o.seq, count(i.inventory_id) AS matched FROM one o LEFT JOIN inventory i
    ON (o.inventory_id IS NOT NULL AND i.inventory_id = o.inventory_id)
    OR (o.inventory_id IS NULL AND i.product_id = o.product_id
        AND upper(trim(i.batch_number)) = upper(trim(o.batch_number)))
  GROUP BY o.seq
)
SELECT o.seq, CAST(o.deliveries AS BIGINT) AS deliveries, CAST(h.matched AS BIGINT) AS matched_batches,
       CASE WHEN o.set_status IS NOT NULL AND upper(trim(o.set_status)) NOT IN ('AVAILABLE', 'RESERVED', 'EXPIRED', 'DAMAGED', 'SOLD') THEN 'bad_status'
            WHEN h.matched = 0 THEN 'no_match' ELSE 'applied' END AS outcome
FROM one o JOIN hits h ON h.seq = o.seq

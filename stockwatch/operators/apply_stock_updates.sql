-- The snapshot after the whole update feed.
WITH upd AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq) AS _rn FROM stock_updates
  ) WHERE _rn = 1 AND (set_status IS NULL OR upper(trim(set_status)) IN ('AVAILABLE', 'RESERVED', 'EXPIRED', 'DAMAGED', 'SOLD'))
),
pairs AS (
  SELECT u.seq, u.changed_at, u.set_quantity, u.quantity_delta, u.set_reserved_quantity,
         upper(trim(u.set_status)) AS set_status, u.set_last_physical_count,
         i.inventory_id, i.product_id, i.batch_number, i.manufacturing_date, i.expiry_date,
         i.quantity AS q0, i.reserved_quantity AS r0, upper(trim(i.status)) AS s0, i.last_physical_count AS c0
  FROM upd u JOIN inventory i
    ON (u.inventory_id IS NOT NULL AND i.inventory_id = u.inventory_id)
    OR (u.inventory_id IS NULL AND i.product_id = u.product_id
        AND upper(trim(i.batch_number)) = upper(trim(u.batch_number)))
),
steps AS (
  SELECT *,
    COALESCE(quantity_delta, 0) AS _d,
    SUM(COALESCE(quantity_delta, 0)) OVER wi AS _cum,
    CASE WHEN set_quantity IS NOT NULL
         THEN set_quantity - (SUM(COALESCE(quantity_delta, 0)) OVER wi - COALESCE(quantity_delta, 0)) END AS _anchor
  FROM pairs
  WINDOW wi AS (PARTITION BY inventory_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
images AS (
  SELECT *,
    count(set_quantity) OVER wi AS _nq_i, count(set_quantity) OVER we AS _nq_e,
    last_value(_anchor IGNORE NULLS) OVER wi AS _a_i, last_value(_anchor IGNORE NULLS) OVER we AS _a_e,
    count(set_reserved_quantity) OVER wi AS _nr_i, count(set_reserved_quantity) OVER we AS _nr_e,
    last_value(set_reserved_quantity IGNORE NULLS) OVER wi AS _r_i, last_value(set_reserved_quantity IGNORE NULLS) OVER we AS _r_e,
    count(set_status) OVER wi AS _ns_i, count(set_status) OVER we AS _ns_e,
    last_value(set_status IGNORE NULLS) OVER wi AS _s_i, last_value(set_status IGNORE NULLS) OVER we AS _s_e,
    count(set_last_physical_count) OVER wi AS _nc_i, count(set_last_physical_count) OVER we AS _nc_e,
    last_value(set_last_physical_count IGNORE NULLS) OVER wi AS _c_i, last_value(set_last_physical_count IGNORE NULLS) OVER we AS _c_e,
    lag(seq) OVER (PARTITION BY inventory_id ORDER BY seq) AS prev_seq,
    lead(seq) OVER (PARTITION BY inventory_id ORDER BY seq) AS next_seq
  FROM steps
  WINDOW wi AS (PARTITION BY inventory_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         we AS (PARTITION BY inventory_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
feed AS (
  SELECT seq, inventory_id, changed_at, product_id, batch_number, manufacturing_date, expiry_date,
    CAST(CASE WHEN _nq_e > 0 THEN _a_e ELSE q0 END + (_cum - _d) AS INTEGER) AS old_quantity,
    CAST(CASE WHEN _nq_i > 0 THEN _a_i ELSE q0 END + _cum AS INTEGER) AS new_quantity,
    CASE WHEN _nr_e > 0 THEN _r_e ELSE r0 END AS old_reserved_quantity,
    CASE WHEN _nr_i > 0 THEN _r_i ELSE r0 END AS new_reserved_quantity,
    CASE WHEN _ns_e > 0 THEN _s_e ELSE s0 END AS old_status,
    CASE WHEN _ns_i > 0 THEN _s_i ELSE s0 END AS new_status,
    CASE WHEN _nc_e > 0 THEN _c_e ELSE c0 END AS old_last_physical_count,
    CASE WHEN _nc_i > 0 THEN _c_i ELSE c0 END AS new_last_physical_count,
    prev_seq, next_seq
  FROM images
),
feed_av AS (
  SELECT *, old_quantity - old_reserved_quantity AS old_available,
            new_quantity - new_reserved_quantity AS new_available
  FROM feed
)
SELECT i.inventory_id, i.product_id, i.batch_number, i.manufacturing_date, i.expiry_date,
       CASE WHEN l.inventory_id IS NOT NULL THEN l.new_quantity ELSE i.quantity END AS quantity,
       CASE WHEN l.inventory_id IS NOT NULL THEN l.new_reserved_quantity ELSE i.reserved_quantity END AS reserved_quantity,
       CASE WHEN l.inventory_id IS NOT NULL THEN l.new_quantity ELSE i.quantity END
         - CASE WHEN l.inventory_id IS NOT NULL THEN l.new_reserved_quantity ELSE i.reserved_quantity END AS available_quantity,
       i.warehouse_location, i.received_date,
       CASE WHEN l.inventory_id IS NOT NULL THEN l.new_last_physical_count ELSE i.last_physical_count END AS last_physical_count,
       CASE WHEN l.inventory_id IS NOT NULL THEN l.new_status ELSE upper(trim(i.status)) END AS status,
       i.created_at, i.updated_at
FROM inventory i LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY seq DESC) AS _rn FROM feed_av) WHERE _rn = 1
) l ON l.inventory_id = i.inventory_id

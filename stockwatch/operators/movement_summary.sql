-- Movement-log totals per product, type and day, beside those of the stock changes behind them.
WITH changes AS (
{transaction_log}
),
log AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _rn FROM transactions) WHERE _rn = 1
),
logged AS (
  SELECT product_id, upper(trim(transaction_type)) AS transaction_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS movement_date,
         count(*) AS n, sum(quantity) AS q,
         count(*) FILTER (upper(trim(performed_by)) = 'SYSTEM') AS sn, sum(quantity) FILTER (upper(trim(performed_by)) = 'SYSTEM') AS sq
  FROM log GROUP BY ALL
),
due AS (
  SELECT product_id, transaction_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS movement_date, count(*) AS n, sum(quantity) AS q
  FROM changes GROUP BY ALL
)
SELECT COALESCE(l.product_id, d.product_id) AS product_id, COALESCE(l.transaction_type, d.transaction_type) AS transaction_type,
       COALESCE(l.movement_date, d.movement_date) AS movement_date,
       COALESCE(l.n, 0) AS logged_rows, CAST(COALESCE(l.q, 0) AS BIGINT) AS logged_quantity,
       COALESCE(l.sn, 0) AS system_rows, CAST(COALESCE(l.sq, 0) AS BIGINT) AS system_quantity,
       COALESCE(d.n, 0) AS change_rows, CAST(COALESCE(d.q, 0) AS BIGINT) AS change_quantity,
       COALESCE(l.sn, 0) - COALESCE(d.n, 0) AS row_gap,
       CAST(COALESCE(l.sq, 0) - COALESCE(d.q, 0) AS BIGINT) AS quantity_gap
FROM logged l FULL JOIN due d
  ON l.product_id IS NOT DISTINCT FROM d.product_id AND l.transaction_type = d.transaction_type AND l.movement_date = d.movement_date

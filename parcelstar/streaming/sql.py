"""DuckDB reference queries for the tests: each stream's expected output over the full input."""

from parcelstar.plans.sql import MALFORMED_TIMES, STAR, time

STREAM_ORDER_DEDUP = (
    "SELECT DISTINCT * EXCLUDE (src_seq, load_timestamp) FROM stg_orders"
)

STREAM_ORDER_TOTALS = f"""{STAR}
SELECT * FROM totals
JOIN (SELECT order_id, max(load_timestamp) AS last_load FROM lines GROUP BY 1) USING (order_id)"""

STREAM_FACT_UPSERT = f"""{STAR}
SELECT order_id, src_seq, order_status, customer_state, seller_state, purchase_date_key,
       delivered_customer_date_key, delivery_time_days, carrier_shipping_hours,
       is_late_delivery_flag, total_price
FROM fact QUALIFY src_seq = max(src_seq) OVER (PARTITION BY order_id)"""

STREAM_HANDOVER_BREACHES = f"""{STAR}
SELECT i.src_seq AS item_seq, o.src_seq AS order_seq, order_id, seller_id,
       {time("shipping_limit_date")} AS shipping_limit, carrier_at
FROM stg_order_items i JOIN timed o USING (order_id)
WHERE carrier_at > shipping_limit AND i.load_timestamp
    BETWEEN o.load_timestamp - INTERVAL 60 DAY AND o.load_timestamp + INTERVAL 60 DAY"""

STREAM_OVERDUE_ORDERS = f"""{STAR},
opened AS (
    SELECT order_id, estimated_at::DATE AS estimated_date, load_timestamp AS first_seen,
           (estimated_at::DATE + 2)::TIMESTAMP AS deadline
    FROM timed WHERE order_id IS NOT NULL AND estimated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp, src_seq) = 1)
SELECT * FROM opened o
WHERE first_seen <= deadline AND deadline < (SELECT max(load_timestamp) FROM stg_orders)
  AND NOT EXISTS (
      FROM timed t WHERE t.order_id = o.order_id AND t.load_timestamp <= o.deadline
          AND (delivered_at IS NOT NULL OR plain_status IN ('canceled', 'unavailable')))"""

STREAM_DAILY_LATE_RATE = f"""{STAR}
SELECT delivered_at::DATE AS delivery_date, coalesce(customer_state, 'NA') AS customer_state,
       count(*) FILTER (NOT stale) AS deliveries,
       count(*) FILTER (NOT stale AND delivered_at::DATE > estimated_at::DATE) AS late_deliveries,
       count(*) FILTER (stale) AS stale_rows, late_deliveries / nullif(deliveries, 0) AS late_rate
FROM (SELECT *, load_timestamp > delivered_at + INTERVAL 7 DAY AS stale FROM timed)
LEFT JOIN dim_customer USING (customer_id)
WHERE delivered_at IS NOT NULL GROUP BY 1, 2"""

STREAM_QUALITY_MONITOR = f"""{STAR}
SELECT load_timestamp::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
           OR purchased_at IS NULL OR estimated_at IS NULL) AS missing_required,
       count(*) FILTER ({MALFORMED_TIMES} > 0) AS malformed_times,
       count(*) FILTER (approved_at::DATE < purchased_at::DATE
           OR carrier_at::DATE < approved_at::DATE) AS out_of_order,
       CASE WHEN missing_required + malformed_times + out_of_order = 0 THEN 'PASS' ELSE 'FAIL' END
           AS status
FROM timed GROUP BY 1"""

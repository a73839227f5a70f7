"""DuckDB reference queries used to test the exact (non-predicted) columns of each model's output."""

from parcelstar.plans.sql import STAR

_OUTCOMES_CTE = """outcomes AS (
    SELECT order_id, purchased_at, delivered_at,
           delivered_at::DATE > estimated_at::DATE AS was_late,
           CASE WHEN delivered_at::DATE >= purchased_at::DATE
                THEN (delivered_at::DATE - purchased_at::DATE)::INT END AS actual_days
    FROM latest SEMI JOIN totals USING (order_id))"""

_FREIGHT_CTE = """freight AS (
    SELECT lines.src_seq, purchased_at,
           CASE WHEN freight_number >= 0 THEN freight_number END AS actual_freight
    FROM lines JOIN latest USING (order_id))"""

ACTUAL_LATENESS = f"""{STAR}, {_OUTCOMES_CTE}
SELECT order_id, was_late FROM outcomes WHERE year(purchased_at) >= 2019"""

ACTUAL_DELIVERY_DAYS = f"""{STAR}, {_OUTCOMES_CTE}
SELECT order_id, actual_days FROM outcomes WHERE year(purchased_at) >= 2019"""

TRAINING_MEDIAN_DAYS = f"""{STAR}, {_OUTCOMES_CTE}
SELECT median(actual_days) FROM outcomes WHERE year(delivered_at) < 2019"""

ACTUAL_FREIGHT = f"""{STAR}, {_FREIGHT_CTE}
SELECT src_seq, actual_freight FROM freight WHERE year(purchased_at) >= 2019"""

TRAINING_MEDIAN_FREIGHT = f"""{STAR}, {_FREIGHT_CTE}
SELECT median(actual_freight::DOUBLE) FROM freight WHERE year(purchased_at) < 2019"""

ACTUAL_DAILY_ORDERS = f"""{STAR}
SELECT customer_state, DATE '2019-09-02' + ahead AS full_date,
       count(*) FILTER (purchase_date = DATE '2019-09-02' + ahead) AS actual_orders,
       count(*) FILTER (purchase_date = DATE '2019-08-26' + ahead % 7) AS baseline_orders
FROM (SELECT customer_state, purchase_date, unnest(range(28))::INT AS ahead FROM facts)
GROUP BY customer_state, ahead HAVING min(purchase_date) <= DATE '2019-09-01'"""

TIMED_DELIVERIES = f"""{STAR}
SELECT seller_id AS seller, customer_zip_code_prefix AS destination, delivery_time_days AS days
FROM facts WHERE seller_id IS NOT NULL AND customer_id IS NOT NULL AND days IS NOT NULL"""

RAW_DELIVERY_DAYS = f"""
SELECT factor, member, count(*) AS order_count, avg(days) AS raw_days
FROM ({TIMED_DELIVERIES}) UNPIVOT (member FOR factor IN (seller, destination)) GROUP BY ALL"""

SELLER_PROFILES = f"""{STAR}
SELECT seller_id, count(*) AS order_count,
       median(seller_processing_hours::DOUBLE) AS median_processing_hours, avg(late) AS late_rate
FROM facts WHERE seller_id IS NOT NULL GROUP BY seller_id
HAVING order_count >= 5 AND median_processing_hours IS NOT NULL"""

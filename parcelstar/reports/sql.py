"""Independent DuckDB SQL reference implementations of the reports, used by the tests."""

from parcelstar.geography.sql import CENTROIDS
from parcelstar.plans.sql import STAR, time

DELIVERY_CALENDAR_ROLLUP = f"""{STAR}
SELECT coalesce(m, q, y, 'all') AS period,
       CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
            WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       count(*) AS order_count, count(*) FILTER (is_late_delivery_flag) AS late_orders,
       avg(late) AS late_rate, coalesce(sum(item_count), 0)::BIGINT AS item_count,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_price,
       coalesce(sum(total_freight_value), 0)::DECIMAL(20, 2) AS total_freight_value,
       avg(delivery_time_days) AS avg_delivery_days
FROM (SELECT *, strftime(purchase_date, '%Y') AS y, y || '-Q' || quarter(purchase_date) AS q,
             strftime(purchase_date, '%Y-%m') AS m
      FROM facts WHERE purchase_date IS NOT NULL)
GROUP BY ROLLUP (y, q, m)"""

STAGE_TIMES_BY_WEEKDAY = f"""{STAR}
SELECT stage, isodow(day)::SMALLINT AS day_of_week, dayname(day) AS day_name,
       isodow(day) > 5 AS is_weekend, count(*) AS order_count, avg(hours) AS avg_hours,
       median(hours::DOUBLE) AS median_hours
FROM (SELECT 'approval' AS stage, purchase_date AS day, time_to_approve_hours AS hours FROM facts
      UNION ALL SELECT 'processing', approved_date, seller_processing_hours FROM facts
      UNION ALL SELECT 'shipping', carrier_date, carrier_shipping_hours FROM facts)
WHERE day IS NOT NULL AND hours IS NOT NULL GROUP BY ALL"""

ESTIMATE_ERROR_HISTOGRAM = f"""{STAR}
SELECT *, order_count / sum(order_count) OVER y AS share,
       sum(order_count) OVER (y ORDER BY difference_days) / sum(order_count) OVER y
           AS cumulative_share
FROM (SELECT year(purchased_at)::INT AS purchase_year,
             (delivered_at::DATE - estimated_at::DATE)::INT AS difference_days,
             count(*) AS order_count
      FROM latest WHERE purchased_at IS NOT NULL AND difference_days IS NOT NULL GROUP BY ALL)
WINDOW y AS (PARTITION BY purchase_year)"""

ORDER_FUNNEL_MONTHLY = f"""{STAR}
SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, count(*) AS purchased,
       count(item_count) AS with_items, count(approved_at) AS approved,
       count(carrier_at) AS shipped, count(delivered_at) AS delivered,
       count(*) FILTER (plain_status = 'canceled') AS canceled,
       count(*) FILTER (plain_status = 'unavailable') AS unavailable
FROM latest LEFT JOIN totals USING (order_id) WHERE purchased_at IS NOT NULL GROUP BY 1"""

DAILY_OPEN_BACKLOG = f"""{STAR},
days AS (SELECT range::DATE AS full_date
         FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY)),
live AS (FROM latest WHERE coalesce(plain_status, '') NOT IN ('canceled', 'unavailable'))
SELECT full_date, count(order_id) AS open_orders,
       count(*) FILTER (carrier_at::DATE <= full_date) AS with_carrier,
       count(*) FILTER (estimated_at::DATE < full_date) AS overdue
FROM days LEFT JOIN live
    ON purchased_at::DATE <= full_date AND coalesce(delivered_at::DATE, 'infinity') > full_date
GROUP BY full_date"""

DELIVERY_BY_DESTINATION = f"""{STAR}
SELECT customer_state, customer_city, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS buyers, avg(late) AS late_rate,
       any_value(state_rate) AS state_late_rate, avg(delivery_time_days) AS avg_delivery_days,
       avg(total_freight_value) AS avg_freight
FROM (SELECT *, avg(late) OVER (PARTITION BY customer_state) AS state_rate FROM facts)
GROUP BY customer_state, customer_city"""

LANE_PERFORMANCE = f"""{STAR}
SELECT seller_state, customer_state, count(*) AS order_count, avg(late) AS late_rate,
       count(delivery_time_days) AS timed_orders,
       quantile_disc(delivery_time_days, 0.5) AS p50_days,
       quantile_disc(delivery_time_days, 0.9) AS p90_days,
       quantile_disc(delivery_time_days, 0.99) AS p99_days,
       avg(carrier_shipping_hours) AS avg_shipping_hours
FROM facts GROUP BY ALL"""

SHIPPING_TIME_OUTLIERS = f"""{STAR}
SELECT order_id, seller_state, customer_state, carrier_shipping_hours, q1_hours, q3_hours,
       (q3_hours + 3 * (q3_hours - q1_hours))::DECIMAL(12, 2) AS fence_hours
FROM facts
JOIN (SELECT seller_state, customer_state,
             quantile_disc(carrier_shipping_hours, 0.25) AS q1_hours,
             quantile_disc(carrier_shipping_hours, 0.75) AS q3_hours
      FROM facts GROUP BY ALL) USING (seller_state, customer_state)
WHERE carrier_shipping_hours > fence_hours"""

FREIGHT_BY_DISTANCE = f"""{STAR}, {CENTROIDS}
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_km, count(*) AS order_count,
       avg(late) AS late_rate, avg(km) AS avg_km, avg(total_freight_value) AS avg_freight,
       avg(carrier_shipping_hours) AS avg_shipping_hours
FROM (SELECT facts.*,
             2 * 6371 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2 + cos(radians(a.lat))
                 * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2)) AS km
      FROM facts LEFT JOIN centroids a ON a.zip_code_prefix = seller_zip_code_prefix
      LEFT JOIN centroids b ON b.zip_code_prefix = customer_zip_code_prefix)
GROUP BY 1"""

SELLER_SCORECARD = f"""{STAR}
SELECT seller_id, s.seller_state, count(order_id) AS order_count,
       count(*) FILTER (is_late_delivery_flag) AS late_orders,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_price,
       count(DISTINCT customer_state) FILTER (customer_state <> 'NA') AS states_served,
       avg(late) AS late_rate, avg(seller_processing_hours) AS avg_processing_hours,
       max(purchase_date_key) AS last_purchase_date_key
FROM dim_seller s LEFT JOIN facts USING (seller_id) WHERE seller_id IS NOT NULL GROUP BY ALL"""

WORST_SELLERS_PER_STATE = f"""{STAR}
SELECT *, (row_number() OVER (PARTITION BY seller_state
    ORDER BY late_rate DESC, order_count DESC, seller_id))::INT AS position
FROM (SELECT seller_state, seller_id, count(*) AS order_count, sum(late)::BIGINT AS late_orders,
             late_orders / order_count AS late_rate
      FROM facts WHERE seller_id IS NOT NULL GROUP BY 1, 2
      HAVING order_count >= 10 AND late_orders > 0)
QUALIFY position <= 10"""

ROLLING_LATE_RATE = f"""{STAR}
SELECT d.seller_id, d.delivery_date,
       count(*) FILTER (f.delivery_date = d.delivery_date) AS deliveries,
       count(*) AS deliveries_28d, sum(late)::BIGINT AS late_28d, avg(late) AS late_rate_28d
FROM (SELECT DISTINCT seller_id, delivery_date FROM facts) d
JOIN facts f ON f.seller_id = d.seller_id AND d.delivery_date - f.delivery_date BETWEEN 0 AND 27
GROUP BY 1, 2"""

SHIPPING_LIMIT_BREACHES = f"""{STAR}
SELECT seller_id, count(*) AS consignments, count(*) FILTER (hours > 0) AS breaches,
       count(*) FILTER (late AND hours > 0) AS late_after_breach,
       count(*) FILTER (late AND hours <= 0) AS late_without_breach,
       avg(hours) FILTER (hours > 0) AS avg_hours_over
FROM (SELECT seller_id, (epoch_us(carrier_at) - epoch_us(deadline)) / 3.6e9 AS hours,
             delivered_at::DATE > estimated_at::DATE AS late
      FROM (SELECT order_id, seller_id, min({time("shipping_limit_date")}) AS deadline
            FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY ALL)
      JOIN latest USING (order_id))
WHERE hours IS NOT NULL GROUP BY seller_id"""

SELLER_ATTRIBUTION_GAP = f"""{STAR},
whole AS (
    SELECT order_id, count(DISTINCT seller_id) AS sellers, coalesce(sum(price_number), 0) AS total,
           arg_min(seller_id, src_seq) FILTER (seller_id IS NOT NULL) AS first_seller
    FROM lines GROUP BY order_id),
parts AS (SELECT order_id, seller_id, coalesce(sum(price_number), 0) AS own FROM lines GROUP BY ALL)
SELECT seller_id, count(*) AS own_orders, count(*) FILTER (sellers > 1) AS shared_orders,
       count(*) FILTER (seller_id = first_seller) AS credited_orders,
       sum(own)::DECIMAL(28, 6) AS own_price,
       coalesce(sum(total) FILTER (seller_id = first_seller), 0)::DECIMAL(28, 6) AS credited_price,
       (credited_price - own_price)::DECIMAL(28, 6) AS price_gap
FROM parts JOIN whole USING (order_id) WHERE seller_id IS NOT NULL GROUP BY seller_id"""

SELLER_REVENUE_CONCENTRATION = f"""{STAR}
SELECT row_number() OVER ranking AS position, seller_id, revenue,
       (sum(revenue) OVER ranking)::DECIMAL(20, 2) AS cumulative_revenue,
       sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT seller_id, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS revenue
      FROM facts WHERE seller_id IS NOT NULL GROUP BY seller_id)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)"""

BUYER_COHORT_RETENTION = f"""{STAR},
purchases AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', purchase_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM facts WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_buyers,
       count(DISTINCT buyer) AS active_buyers, count(*) AS order_count,
       count(DISTINCT buyer) / cohort_buyers AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_buyers FROM purchases GROUP BY 1)
    USING (cohort_month)
GROUP BY 1, 2, 3"""

REPURCHASE_AFTER_LATE_DELIVERY = f"""{STAR}
SELECT year(delivery_date)::INT AS delivery_year, is_late_delivery_flag, count(*) AS deliveries,
       count(wait) AS followed, count(wait) / count(*) AS repurchase_rate,
       avg(wait) AS avg_days_to_next
FROM (SELECT d.order_id, d.delivery_date, d.is_late_delivery_flag,
             min(n.purchase_date - d.delivery_date) AS wait
      FROM facts d LEFT JOIN facts n ON n.customer_unique_id = d.customer_unique_id
          AND n.order_id <> d.order_id AND n.purchase_date - d.delivery_date BETWEEN 1 AND 180
      WHERE d.customer_unique_id IS NOT NULL AND d.delivery_date IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""

PRODUCTS_ORDERED_TOGETHER = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM stg_order_items
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, a.orders AS orders_a,
       b.orders AS orders_b, count(*) AS orders_both,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

# Exact baselines for validating the approximate reports.

SHIPPING_HOURS_BY_STATE = f"""{STAR}
SELECT coalesce(customer_state, 'all') AS customer_state,
       list(carrier_shipping_hours ORDER BY carrier_shipping_hours) AS hours
FROM facts WHERE carrier_shipping_hours IS NOT NULL GROUP BY ROLLUP (facts.customer_state)"""

EXACT_DISTINCT_BUYERS = f"""{STAR}
SELECT customer_state, period, count(*) AS order_count, count(DISTINCT customer_unique_id) AS buyers
FROM (SELECT *, unnest([strftime(purchase_date, '%Y-%m'), strftime(purchase_date, '%Y'), 'all'])
                 AS period
      FROM facts WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL)
GROUP BY ALL"""

PRODUCT_LINE_COUNTS = """
SELECT product_id, count(*) AS lines FROM stg_order_items WHERE product_id IS NOT NULL GROUP BY 1"""

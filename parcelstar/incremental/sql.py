"""Expected results of the incremental loads, as single DuckDB reference queries for the tests."""

from parcelstar.plans.sql import STAR, build_earlier_star_ctes

_RUN = "(least(greatest(year(load_timestamp), 2017), 2019) - 2016)::INT"

FACT_INCREMENTAL_UPSERT = f"""{STAR},
order_runs AS (SELECT order_id, min({_RUN}) AS low, max({_RUN}) AS high FROM stg_orders GROUP BY 1),
item_runs AS (SELECT order_id, min({_RUN}) AS low, max({_RUN}) AS high FROM lines GROUP BY 1)
SELECT order_id, order_status, customer_id, seller_id, purchase_date_key,
       delivered_customer_date_key, delivery_time_days, is_late_delivery_flag, item_count,
       total_freight_value, total_price,
       greatest(o.low, i.low) AS first_run, greatest(o.high, i.high) AS last_run
FROM facts JOIN order_runs o USING (order_id) JOIN item_runs i USING (order_id)"""

DIM_SELLER_UPSERT = f"""{STAR}
SELECT * FROM dim_seller
JOIN (SELECT seller_id, min({_RUN}) AS first_run, max({_RUN}) AS last_run
      FROM stg_sellers GROUP BY seller_id) USING (seller_id)"""


def _build_history_cte(party: str, extra_ids: str = "") -> str:
    return f"""states AS (
    SELECT {party}_id, {extra_ids} load_timestamp,
           coalesce({party}_zip_code_prefix, 'None') AS zip_code_prefix
    FROM stg_{party}s WHERE {party}_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {party}_id, load_timestamp ORDER BY src_seq DESC) = 1),
changes AS (
    SELECT *, [{extra_ids} zip_code_prefix] AS state FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY {party}_id ORDER BY load_timestamp)),
history AS (
    SELECT {party}_id, {extra_ids} zip_code_prefix AS {party}_zip_code_prefix,
           coalesce(city, 'Unknown') AS {party}_city, coalesce(g.state, 'NA') AS {party}_state,
           load_timestamp AS effective_start_date,
           lead(load_timestamp) OVER (PARTITION BY {party}_id ORDER BY load_timestamp)
               AS effective_end_date,
           effective_end_date IS NULL AS is_current
    FROM changes LEFT JOIN geo_map g USING (zip_code_prefix))"""


_CUSTOMER_HISTORY = _build_history_cte("customer", "customer_unique_id,")

DIM_CUSTOMER_HISTORY = f"{STAR}, {_CUSTOMER_HISTORY} SELECT * FROM history"

DIM_SELLER_HISTORY = f"{STAR}, {_build_history_cte('seller')} SELECT * FROM history"

ORDERS_CUSTOMER_AS_OF = f"""{STAR}, {_CUSTOMER_HISTORY},
versions AS (
    SELECT *, effective_start_date = min(effective_start_date) OVER account AS is_first,
           arg_max(customer_zip_code_prefix, effective_start_date) OVER account AS latest_zip
    FROM history WINDOW account AS (PARTITION BY customer_id))
SELECT order_id, o.customer_id, effective_start_date AS version_start, customer_zip_code_prefix,
       customer_city, customer_state, customer_zip_code_prefix <> latest_zip AS moved_since
FROM latest o LEFT JOIN versions v ON v.customer_id = o.customer_id
    AND (is_first OR effective_start_date <= purchased_at)
    AND purchased_at < coalesce(effective_end_date, 'infinity')"""

LATE_DIMENSION_REPAIR = f"""{STAR}, {build_earlier_star_ctes("customers", "sellers")}
SELECT src_seq, 'customer' AS party, n.order_id, n.named_customer AS natural_id,
       n.customer_id IS NOT NULL AS repaired, n.customer_zip_code_prefix AS zip_code_prefix
FROM fact n JOIN old_fact o USING (src_seq) WHERE o.customer_id IS NULL
UNION ALL
SELECT src_seq, 'seller', n.order_id, n.named_seller, n.seller_id IS NOT NULL,
       n.seller_zip_code_prefix
FROM fact n JOIN old_fact o USING (src_seq) WHERE o.seller_id IS NULL"""

FACT_CHANGE_FEED = f"""{STAR}, {build_earlier_star_ctes("orders", "order_items")}
SELECT n.order_id, CASE WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       o.order_status AS old_status, n.order_status AS new_status,
       o.delivered_customer_date_key AS old_delivered_date_key,
       n.delivered_customer_date_key AS new_delivered_date_key,
       o.item_count AS old_item_count, n.item_count AS new_item_count,
       o.total_price AS old_total_price, n.total_price AS new_total_price
FROM facts n LEFT JOIN old_facts o ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR old_status IS DISTINCT FROM new_status
   OR old_delivered_date_key IS DISTINCT FROM new_delivered_date_key
   OR old_item_count <> new_item_count OR old_total_price IS DISTINCT FROM new_total_price"""

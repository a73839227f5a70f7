"""The results of the batch load, stated independently in DuckDB SQL. Tests compare both.

``STAR`` defines the star over the staging tables; the statements of other packages build on it.
Surrogate keys and load times are open, so no statement returns them.
"""


def trim_sql(text: str) -> str:
    """SQL for a text without its outer Unicode white space."""
    space = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def number(text: str) -> str:
    """SQL for the number in a text; null if it is malformed."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(18, 6)) END"""


def time(text: str) -> str:
    """SQL for the timestamp in a text; null if it is malformed."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        AND left(trim({text}, ' '), 4) BETWEEN '1678' AND '2261'
        THEN TRY_CAST(trim({text}, ' ') AS TIMESTAMP) END"""


def _hours(start: str, end: str) -> str:
    hundredths = f"round_even((epoch_us({end}) - epoch_us({start})) / 3.6e9 * 100, 0)"
    return f"({hundredths}::BIGINT * 0.01)::DECIMAL(10, 2)"


def _day(moment: str) -> str:
    return f"CASE WHEN year({moment}) BETWEEN 2016 AND 2019 THEN {moment}::DATE END"


def _key(moment: str) -> str:
    return f"strftime({_day(moment)}, '%Y%m%d')::INT"


def _null_if_negative(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN {name} >= 0 THEN {name} END AS {name}" for name in columns
    )


def build_star_ctes(p: str = "", **sources: str) -> str:
    """Common table expressions for a star, named with the prefix ``p``.

    ``sources`` replaces staging tables, by feed name, with other tables or subqueries.
    """
    feeds = ("orders", "order_items", "customers", "sellers", "geolocation")
    orders, items, customers, sellers, geolocation = (
        sources.get(f, f"stg_{f}") for f in feeds
    )

    def dimension(party: str, staged: str, other_ids: str = "") -> str:
        return f"""
        SELECT {party}_id, {other_ids}
               coalesce(s.{party}_zip_code_prefix, 'None') AS {party}_zip_code_prefix,
               coalesce(g.city, 'Unknown') AS {party}_city,
               coalesce(g.state, 'NA') AS {party}_state
        FROM (SELECT * FROM {staged}
              QUALIFY row_number() OVER (PARTITION BY {party}_id ORDER BY src_seq DESC) = 1) s
        LEFT JOIN {p}geo_map g ON g.zip_code_prefix = coalesce(s.{party}_zip_code_prefix, 'None')"""

    return f"""
    {p}geo_map AS (
        SELECT geolocation_zip_code_prefix AS zip_code_prefix,
               {trim_sql("lower(geolocation_city)")} AS city,
               {trim_sql("upper(geolocation_state)")} AS state
        FROM {geolocation} WHERE geolocation_zip_code_prefix IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY src_seq) = 1),
    {p}dim_customer AS ({dimension("customer", customers, "customer_unique_id,")}),
    {p}dim_seller AS ({dimension("seller", sellers)}),
    {p}lines AS (
        SELECT *, {number("price")} AS price_number, {number("freight_value")} AS freight_number
        FROM {items}),
    {p}totals AS (
        SELECT order_id, count(order_item_id)::INT AS item_count,
               TRY_CAST(round(coalesce(sum(price_number), 0), 2) AS DECIMAL(10, 2)) AS total_price,
               TRY_CAST(round(coalesce(sum(freight_number), 0), 2) AS DECIMAL(10, 2))
                   AS total_freight_value,
               arg_min(seller_id, src_seq) FILTER (seller_id IS NOT NULL) AS seller_id
        FROM {p}lines WHERE order_id IS NOT NULL GROUP BY order_id),
    {p}timed AS (
        SELECT *, {time("order_purchase_timestamp")} AS purchased_at,
               {time("order_approved_at")} AS approved_at,
               {time("order_delivered_carrier_date")} AS carrier_at,
               {time("order_delivered_customer_date")} AS delivered_at,
               {time("order_estimated_delivery_date")} AS estimated_at,
               {trim_sql("lower(order_status)")} AS plain_status
        FROM {orders}),
    {p}latest AS (
        SELECT * FROM {p}timed WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq DESC) = 1),
    {p}signed AS (
        SELECT *, (delivered_at::DATE - approved_at::DATE)::INT AS delivery_time_days,
               (estimated_at::DATE - approved_at::DATE)::INT AS estimated_delivery_time_days,
               (delivered_at::DATE - estimated_at::DATE)::INT AS delivery_time_difference_days,
               {_hours("purchased_at", "approved_at")} AS time_to_approve_hours,
               {_hours("approved_at", "carrier_at")} AS seller_processing_hours,
               {_hours("carrier_at", "delivered_at")} AS carrier_shipping_hours,
               coalesce(delivered_at::DATE > estimated_at::DATE, false) AS is_late_delivery_flag
        FROM {p}timed),
    {p}fact AS (
        SELECT o.src_seq, o.order_id, order_status, is_late_delivery_flag,
               {_key("purchased_at")} AS purchase_date_key,
               {_key("approved_at")} AS approved_date_key,
               {_key("carrier_at")} AS delivered_carrier_date_key,
               {_key("delivered_at")} AS delivered_customer_date_key,
               {_key("estimated_at")} AS estimated_delivery_date_key,
               {_day("purchased_at")} AS purchase_date, {_day("approved_at")} AS approved_date,
               {_day("carrier_at")} AS carrier_date, {_day("delivered_at")} AS delivery_date,
               {_null_if_negative("delivery_time_days", "estimated_delivery_time_days")},
               {_null_if_negative("delivery_time_difference_days", "time_to_approve_hours")},
               {_null_if_negative("seller_processing_hours", "carrier_shipping_hours")},
               item_count, total_price, total_freight_value,
               o.customer_id AS named_customer, t.seller_id AS named_seller, c.*, s.*
        FROM {p}signed o JOIN {p}totals t ON t.order_id = o.order_id
        LEFT JOIN {p}dim_customer c ON c.customer_id = o.customer_id
        LEFT JOIN {p}dim_seller s ON s.seller_id = t.seller_id),
    {p}facts AS (
        SELECT * REPLACE (coalesce(customer_state, 'NA') AS customer_state,
                          coalesce(customer_city, 'Unknown') AS customer_city,
                          coalesce(seller_state, 'NA') AS seller_state),
               is_late_delivery_flag::INT AS late
        FROM {p}fact
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq DESC) = 1)"""


def build_earlier_star_ctes(*feeds: str) -> str:
    """A star named ``old_...`` that has only the rows of ``feeds`` loaded before 2019."""
    held_back = {
        f: f"(FROM stg_{f} WHERE load_timestamp < TIMESTAMP '2019-01-01')"
        for f in feeds
    }
    return build_star_ctes("old_", **held_back)


STAR = f"WITH {build_star_ctes()}"

DIM_DATE_FOR_ORDERS = f"""{STAR},
days AS (
    SELECT unnest(generate_series(make_date(coalesce(year(min(moment)), 2016), 1, 1),
        make_date(coalesce(year(max(moment)), 2019), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT unnest([purchased_at, approved_at, carrier_at, delivered_at, estimated_at])
          AS moment FROM timed))
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::SMALLINT AS day_of_week,
       dayname(d) AS day_name, day(d)::SMALLINT AS day_of_month,
       dayofyear(d)::SMALLINT AS day_of_year, week(d)::SMALLINT AS week_of_year,
       monthname(d) AS month_name, month(d)::SMALLINT AS month_number,
       quarter(d)::SMALLINT AS quarter, year(d)::INT AS year,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday
FROM days"""

GEO_MAP = f"{STAR} SELECT * FROM geo_map"

DIM_CUSTOMER = f"""{STAR}
SELECT *, NULL::VARCHAR AS customer_state_name, NULL::VARCHAR AS customer_region,
       NULL::TIMESTAMP AS effective_end_date, true AS is_current
FROM dim_customer"""

DIM_SELLER = f"""{STAR}
SELECT *, NULL::VARCHAR AS seller_state_name, NULL::VARCHAR AS seller_region,
       NULL::TIMESTAMP AS effective_end_date, true AS is_current
FROM dim_seller"""

_MEMBERS_CTE = """members AS (
    SELECT 'customer' AS party, customer_id AS natural_id, customer_city AS city,
           customer_state AS state
    FROM dim_customer
    UNION ALL SELECT 'seller', seller_id, seller_city, seller_state FROM dim_seller)"""

DIM_REGION_ENRICH = f"""{STAR}, {_MEMBERS_CTE}
SELECT party, natural_id, state, state_name, region_name
FROM members LEFT JOIN state_regions ON state_code = state WHERE natural_id IS NOT NULL"""

DIMENSIONS_LOAD = f"""{STAR}, {_MEMBERS_CTE}
SELECT party, state, count(*) AS row_count, count(*) AS distinct_keys, count(*) AS current_rows,
       count(DISTINCT city) AS cities, count(*) FILTER (city = 'Unknown') AS unknown_city_rows
FROM members GROUP BY party, state"""

PARSE_AMOUNTS = f"""{STAR}
SELECT src_seq, coalesce(price_number, 0) AS price, coalesce(freight_number, 0) AS freight_value,
       CASE WHEN lines.price IS NULL THEN 'missing' WHEN price_number IS NULL THEN 'malformed'
            ELSE 'valid' END AS price_form,
       CASE WHEN lines.freight_value IS NULL THEN 'missing'
            WHEN freight_number IS NULL THEN 'malformed' ELSE 'valid' END AS freight_form
FROM lines"""

MALFORMED_TIMES = """(order_purchase_timestamp IS NOT NULL AND purchased_at IS NULL)::INT
    + (order_approved_at IS NOT NULL AND approved_at IS NULL)::INT
    + (order_delivered_carrier_date IS NOT NULL AND carrier_at IS NULL)::INT
    + (order_delivered_customer_date IS NOT NULL AND delivered_at IS NULL)::INT
    + (order_estimated_delivery_date IS NOT NULL AND estimated_at IS NULL)::INT"""

PARSE_MILESTONES = f"""{STAR}
SELECT src_seq, purchased_at, approved_at, carrier_at, delivered_at, estimated_at,
       {MALFORMED_TIMES} AS malformed_count
FROM timed"""

ORDER_ITEM_TOTALS = f"{STAR} SELECT * FROM totals"

_MEASURES = """delivery_time_days, estimated_delivery_time_days, delivery_time_difference_days,
    time_to_approve_hours, seller_processing_hours, carrier_shipping_hours, is_late_delivery_flag"""

DELIVERY_MEASURES = f"{STAR} SELECT src_seq, order_id, {_MEASURES} FROM signed"

SURROGATE_KEYS = """
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY natural_id) AS surrogate_key
FROM (SELECT 'order' AS entity, order_id AS natural_id FROM stg_orders
      UNION SELECT 'customer', customer_id FROM stg_customers
      UNION SELECT 'seller', seller_id FROM stg_sellers)
WHERE natural_id IS NOT NULL"""

FACT_ORDER_DELIVERY = f"""{STAR}
SELECT order_id, purchase_date_key, approved_date_key, delivered_carrier_date_key,
       delivered_customer_date_key, estimated_delivery_date_key, order_status, {_MEASURES},
       item_count, total_freight_value, total_price, 1::SMALLINT AS order_count,
       src_seq, customer_id, seller_id
FROM fact"""

STAR_SQL_REPORT = f"""{STAR}
SELECT year(purchase_date)::INT AS year, quarter(purchase_date)::SMALLINT AS quarter,
       customer_state = seller_state AS within_state, count(*) AS order_count,
       sum(total_price)::DECIMAL(20, 2) AS total_price,
       count(*) FILTER (is_late_delivery_flag) AS late_orders
FROM fact WHERE purchase_date IS NOT NULL AND 'NA' NOT IN (customer_state, seller_state)
GROUP BY ALL"""

DEPENDENT_REFRESH = f"""{STAR}, {build_earlier_star_ctes("customers", "sellers", "geolocation")}
SELECT src_seq, n.order_id,
       o.customer_zip_code_prefix AS customer_zip_before,
       n.customer_zip_code_prefix AS customer_zip_after,
       o.seller_zip_code_prefix AS seller_zip_before, n.seller_zip_code_prefix AS seller_zip_after
FROM fact n JOIN old_fact o USING (src_seq)"""

ENFORCED_PUBLISH = f"""{STAR},
{build_earlier_star_ctes("orders", "order_items", "customers", "sellers", "geolocation")},
counted AS (
    SELECT 'dim_customer' AS table_name, count(*) AS new_rows,
           (SELECT count(*) FROM old_dim_customer) AS old_rows,
           count(*) FILTER (customer_id IS NULL OR customer_unique_id IS NULL) AS not_null,
           0::BIGINT AS "unique", 0::BIGINT AS foreign_key,
           count(*) FILTER (length(customer_id) > 32 OR length(customer_unique_id) > 32
               OR length(customer_zip_code_prefix) > 5 OR length(customer_city) > 100
               OR length(customer_state) > 2) AS width
    FROM dim_customer
    UNION ALL
    SELECT 'dim_seller', count(*), (SELECT count(*) FROM old_dim_seller),
           count(*) FILTER (seller_id IS NULL), 0, 0,
           count(*) FILTER (length(seller_id) > 32 OR length(seller_zip_code_prefix) > 5
               OR length(seller_city) > 100 OR length(seller_state) > 2)
    FROM dim_seller
    UNION ALL
    SELECT 'fact_order_delivery', count(*), (SELECT count(*) FROM old_fact),
           count(*) FILTER (purchase_date_key IS NULL OR estimated_delivery_date_key IS NULL
               OR order_status IS NULL OR total_price IS NULL OR total_freight_value IS NULL),
           count(*) FILTER (copies > 1), count(*) FILTER (customer_id IS NULL OR seller_id IS NULL),
           count(*) FILTER (length(order_id) > 32 OR length(order_status) > 20)
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM fact)),
verdicts AS (
    SELECT *, table_name = 'fact_order_delivery' AS is_fact,
           sum(violating_rows) FILTER (table_name LIKE 'dim%') OVER () = 0 AS dimensions_pass,
           sum(violating_rows) OVER () = 0 AS all_pass
    FROM counted
    UNPIVOT (violating_rows FOR constraint_kind IN (not_null, "unique", foreign_key, width)))
SELECT table_name, constraint_kind, violating_rows,
       CASE WHEN is_fact THEN all_pass ELSE dimensions_pass END AS published,
       CASE WHEN published THEN new_rows WHEN dimensions_pass THEN 0 ELSE old_rows END
           AS stored_rows
FROM verdicts"""

FACT_LOAD_QUARANTINE = f"""{STAR}
SELECT src_seq, order_id,
       CASE WHEN src_seq < max(src_seq) OVER (PARTITION BY order_id) THEN 'superseded'
            WHEN purchase_date_key IS NULL OR estimated_delivery_date_key IS NULL
                 OR order_status IS NULL OR total_price IS NULL OR total_freight_value IS NULL
                THEN 'not_null'
            WHEN customer_id IS NULL OR seller_id IS NULL THEN 'foreign_key'
            WHEN length(order_id) > 32 OR length(order_status) > 20 THEN 'width'
            ELSE 'published' END AS outcome
FROM fact"""

STAR_CONTROL_TOTALS = """
SELECT 'fact_order_delivery' AS table_name, count(*) AS row_count,
       count(*) FILTER (is_late_delivery_flag) AS late_orders,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_price
FROM fact
UNION ALL SELECT 'dim_date', DATE '2020-01-01' - DATE '2016-01-01', NULL, NULL
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM dim_seller"""

DATABASE_PUBLISH = (
    f"{STAR} SELECT *, 0::BIGINT AS differing_rows FROM ({STAR_CONTROL_TOTALS})"
)

"""Independent DuckDB SQL reference queries for testing the data quality checks and audits."""

from collections.abc import Iterable

from parcelstar.plans.sql import STAR, build_star_ctes
from parcelstar.schemas import FEEDS, MILESTONES


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1"


_RECONCILED_COUNTS_CTE = """reconciled_counts(position, check_name, dwh_count, staging_count) AS (
    SELECT 1, 'count_fact_vs_staging_orders', (SELECT count(DISTINCT order_id) FROM fact),
           (SELECT count(DISTINCT order_id) FROM stg_orders SEMI JOIN lines USING (order_id))
    UNION ALL SELECT 2, 'count_dim_customer_vs_staging', (SELECT count(*) FROM dim_customer),
           (SELECT count(DISTINCT customer_id) FROM stg_customers)
    UNION ALL SELECT 3, 'count_dim_seller_vs_staging', (SELECT count(*) FROM dim_seller),
           (SELECT count(DISTINCT seller_id) FROM stg_sellers))"""

_RECONCILED_TOTALS_CTE = """in_fact AS (FROM lines SEMI JOIN fact USING (order_id)),
sides(metric, dwh, staged, malformed) AS (
    SELECT 'total_price', (SELECT sum(total_price) FROM fact), sum(price_number),
           count(price) - count(price_number) FROM in_fact
    UNION ALL SELECT 'total_freight_value', (SELECT sum(total_freight_value) FROM fact),
           sum(freight_number), count(freight_value) - count(freight_number) FROM in_fact
    UNION ALL SELECT 'item_count', (SELECT sum(item_count)::BIGINT FROM fact), count(*), 0
           FROM in_fact),
reconciled_totals AS (
    SELECT metric, coalesce(dwh, 0)::DECIMAL(28, 6) AS dwh_value,
           coalesce(staged, 0)::DECIMAL(28, 6) AS staging_value,
           abs(dwh_value - staging_value)::DECIMAL(28, 6) AS difference, malformed,
           CASE WHEN malformed > 0 THEN 'ERROR' WHEN difference <= 0.01 THEN 'PASS' ELSE 'FAIL' END
               AS status
    FROM sides)"""

RECONCILE_COUNTS = f"""{STAR}, {_RECONCILED_COUNTS_CTE}
SELECT *, CASE WHEN dwh_count = staging_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM reconciled_counts"""

RECONCILE_TOTALS = f"{STAR}, {_RECONCILED_TOTALS_CTE} SELECT * FROM reconciled_totals"

# Checks 5 to 28 on a freshly built star schema, which cannot have null or orphaned party keys.
_FINDINGS = {
    "key_null_purchase_date": "FROM fact WHERE purchase_date_key IS NULL",
    "key_null_estimated_date": "FROM fact WHERE estimated_delivery_date_key IS NULL",
    "key_null_customer": "FROM fact WHERE false",
    "key_unknown_customer": "FROM fact WHERE customer_id IS NULL",
    "key_null_seller": "FROM fact WHERE false",
    "key_unknown_seller": "FROM fact WHERE seller_id IS NULL",
    "key_orphan_customer": "FROM fact WHERE false",
    "key_orphan_seller": "FROM fact WHERE false",
    "key_orphan_approved_date": "FROM fact WHERE false",
    "duplicate_current_customers": _duplicate_keys_sql("dim_customer", "customer_id"),
    "duplicate_current_sellers": _duplicate_keys_sql("dim_seller", "seller_id"),
    "duplicate_fact_orders": _duplicate_keys_sql("fact", "order_id"),
    "rule_negative_delivery_time": "FROM fact WHERE delivery_time_days < 0",
    "rule_negative_processing_hours": "FROM fact WHERE seller_processing_hours < 0",
    "rule_negative_shipping_hours": "FROM fact WHERE carrier_shipping_hours < 0",
    "rule_negative_approve_hours": "FROM fact WHERE time_to_approve_hours < 0",
    "rule_approved_before_purchase": "FROM fact WHERE approved_date < purchase_date",
    "rule_carrier_before_approved": "FROM fact WHERE carrier_date < approved_date",
    "rule_negative_total_price": "FROM fact WHERE total_price < 0",
    "rule_distinct_order_statuses": "SELECT DISTINCT order_status FROM fact",
    "null_order_status": "FROM fact WHERE order_status IS NULL",
    "null_item_count": "FROM fact WHERE item_count IS NULL OR item_count < 1",
    "null_total_price": "FROM fact WHERE total_price IS NULL",
    "null_total_freight": "FROM fact WHERE total_freight_value IS NULL",
}

_FINDING_COUNTS = _union_all(
    f"SELECT {position}, '{name}', count(*) FROM ({query})"
    for position, (name, query) in enumerate(_FINDINGS.items(), start=5)
)

# Append to the star schema CTEs to add the per-check ``report`` and the one-row ``verdict``.
CHECK_REPORT = f"""{_RECONCILED_COUNTS_CTE}, {_RECONCILED_TOTALS_CTE},
observations AS (
    SELECT position, check_name, dwh_count - staging_count AS observed FROM reconciled_counts
    UNION ALL SELECT 4, 'agg_fact_vs_staging_items',
        CASE WHEN NOT bool_or(status = 'ERROR') THEN count(*) FILTER (status = 'FAIL') END
        FROM reconciled_totals
    UNION ALL {_FINDING_COUNTS}),
report AS (
    SELECT *, CASE WHEN position IN (8, 10, 24) THEN 'INFO' WHEN observed IS NULL THEN 'ERROR'
                   WHEN observed = 0 THEN 'PASS' WHEN position IN (7, 9) THEN 'WARNING'
                   ELSE 'FAIL' END AS status
    FROM observations),
verdict AS (
    SELECT coalesce(arg_max(status, position) FILTER (status IN ('FAIL', 'ERROR')),
                    max(status) FILTER (status = 'WARNING'), 'PASS') AS overall_status
    FROM report)"""

VALIDATION_REPORT = f"{STAR}, {CHECK_REPORT} SELECT * FROM report"

VALIDATION_SUMMARY = f"""{STAR}, {CHECK_REPORT}
SELECT (FROM verdict) AS overall_status, count(*)::INT AS total_checks,
       count_if(status = 'PASS')::INT AS passed, count_if(status = 'FAIL')::INT AS failed,
       count_if(status = 'WARNING')::INT AS warnings, count_if(status = 'ERROR')::INT AS errors,
       count_if(status = 'INFO')::INT AS infos,
       bool_or(status IN ('FAIL', 'ERROR'))::INT AS exit_code
FROM report"""

_SUBJECT_COLUMNS = dict(
    enumerate(["customer_id", "seller_id", *["order_id"] * 8, "order_status"], 14)
)
_FINDINGS_BY_SUBJECT = _union_all(
    f"SELECT {position}, {_SUBJECT_COLUMNS[position]}, count(*) FROM ({query}) GROUP BY 2"
    for position, query in enumerate(_FINDINGS.values(), start=5)
    if position in _SUBJECT_COLUMNS
)


def _validation_run_sql(run_no: int, load_filter: str) -> str:
    staging_ctes = ", ".join(
        f"stg_{feed} AS (FROM main.stg_{feed} WHERE {load_filter})" for feed in FEEDS
    )
    return f"""(
    WITH {staging_ctes}, {build_star_ctes()}, {CHECK_REPORT}, found(position, subject, n) AS ({_FINDINGS_BY_SUBJECT})
    SELECT {run_no} AS run_no, report.*, subject, coalesce(n, 0) AS found_rows
    FROM report LEFT JOIN found USING (position))"""


VALIDATION_HISTORY = f"""
SELECT *, found_rows > 0 AND run_no = min(run_no) FILTER (found_rows > 0) OVER runs AS is_new
FROM ({_validation_run_sql(1, "year(load_timestamp) < 2019")} UNION ALL {_validation_run_sql(2, "true")})
WINDOW runs AS (PARTITION BY check_name, subject)"""

DECLARED_SQL_CHECKS = """
WITH sold AS (FROM legacy_fact SEMI JOIN legacy_sellers USING (seller_key)),
figures(position, kind, metric, value, compared) AS (
    SELECT 1, 'compare_count', 'count', count(*), count(DISTINCT order_id) FROM legacy_fact
    UNION ALL SELECT 2, 'compare_aggregates', 'total_price', coalesce(sum(total_price), 0),
        (SELECT coalesce(sum(total_price), 0) FROM sold) FROM legacy_fact
    UNION ALL SELECT 2, 'compare_aggregates', 'total_freight_value',
        coalesce(sum(total_freight_value), 0),
        (SELECT coalesce(sum(total_freight_value), 0) FROM sold) FROM legacy_fact
    UNION ALL SELECT 3, 'expect_zero', 'count', count(*) - count(order_delivery_key), NULL
        FROM legacy_fact
    UNION ALL SELECT 4, 'expect_zero_or_warning', 'count', count(*), NULL FROM legacy_customers
        WHERE regexp_matches(customer_zip_code_prefix, '[0-9]{5}') IS NOT TRUE
    UNION ALL SELECT 5, 'report_count', 'count', count(*), NULL
        FROM legacy_fact WHERE customer_key = -1
    UNION ALL SELECT 6, 'expect_zero', 'count', NULL, NULL)
SELECT position, kind, metric, value::DECIMAL(28, 2) AS value,
       compared::DECIMAL(28, 2) AS compared_value,
       CASE WHEN position = 5 THEN 'INFO' WHEN position = 6 THEN 'ERROR'
            WHEN max(abs(value - coalesce(compared, 0))) OVER (PARTITION BY position) <= 0.01
                THEN 'PASS'
            WHEN position = 4 THEN 'WARNING' ELSE 'FAIL' END AS status
FROM figures"""

CUSTOM_CHECK_SUITE = """
WITH observations(position, kind, observed) AS (
    SELECT 1, 'compare_count', count(*) - count(DISTINCT order_id) FROM stg_orders
    UNION ALL SELECT 2, 'expect_zero', NULL
    UNION ALL SELECT 3, 'compare_aggregates', count(price) - count(freight_value)
        FROM stg_order_items
    UNION ALL SELECT 4, 'no_such_kind', NULL
    UNION ALL SELECT 5, 'expect_zero', count(*) - count(seller_id) FROM stg_order_items
    UNION ALL SELECT 6, 'expect_zero_or_warning', count(*) - count(order_approved_at)
        FROM stg_orders
    UNION ALL SELECT 7, 'expect_empty_dataframe', count(*) - count(order_delivered_customer_date)
        FROM stg_orders WHERE order_status = 'delivered'
    UNION ALL SELECT 8, 'report_count', count(*) FROM stg_order_items
    UNION ALL SELECT 9, 'report_dataframe', count(*)
        FROM (SELECT DISTINCT order_status FROM stg_orders))
SELECT *, CASE WHEN observed IS NULL THEN 'ERROR' WHEN position >= 8 THEN 'INFO'
               WHEN observed = 0 OR (position = 3 AND abs(observed) <= 5) THEN 'PASS'
               WHEN position = 6 THEN 'WARNING' ELSE 'FAIL' END AS status
FROM observations"""

UNMATCHED_ORDERS = f"""{STAR}
SELECT 'order' AS side, src_seq, order_id, order_status, NULL::DECIMAL(18, 6) AS price
FROM stg_orders ANTI JOIN lines USING (order_id)
UNION ALL SELECT 'item', src_seq, order_id, NULL, coalesce(price_number, 0)
FROM lines ANTI JOIN stg_orders USING (order_id)"""

CONSTRAINT_AMOUNT_OVERFLOW = f"""{STAR}
SELECT * REPLACE (exact_total::DECIMAL(28, 6) AS exact_total)
FROM (SELECT order_id, sum(price_number) AS total_price, sum(freight_number) AS total_freight_value
      FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
UNPIVOT (exact_total FOR column_name IN (total_price, total_freight_value))
WHERE abs(exact_total) >= 99999999.995"""

DATE_KEY_COVERAGE = STAR + _union_all(f"""
    SELECT '{milestone.key}' AS key_column,
           count(*) FILTER (year({milestone.time}) BETWEEN 2016 AND 2019) AS keyed,
           count(*) FILTER (year({milestone.time}) NOT BETWEEN 2016 AND 2019) AS outside_calendar,
           count({milestone.source}) FILTER ({milestone.time} IS NULL) AS malformed,
           count(*) FILTER ({milestone.source} IS NULL) AS missing
    FROM timed""" for milestone in MILESTONES)

ORDER_STATUS_TRANSITIONS = f"""{STAR}
SELECT from_status, to_status, count(*) AS resends, count(*) FILTER (reached < before) AS setbacks
FROM (SELECT lag(plain_status) OVER w AS from_status, plain_status AS to_status,
             list_count([purchased_at, approved_at, carrier_at, delivered_at, estimated_at])
                 AS reached,
             lag(reached) OVER w AS before
      FROM timed WHERE order_id IS NOT NULL WINDOW w AS (PARTITION BY order_id ORDER BY src_seq))
WHERE before IS NOT NULL GROUP BY 1, 2"""

DELIVERY_NEWS_LATENCY = f"""{STAR}
SELECT delivery_month, count(*) AS deliveries, quantile_disc(days, 0.5) AS p50_days,
       quantile_disc(days, 0.99) AS p99_days, max(days) AS longest_days
FROM (SELECT date_trunc('month', delivered_at)::DATE AS delivery_month,
             (load_timestamp::DATE - delivered_at::DATE)::INT AS days
      FROM timed WHERE order_id IS NOT NULL AND delivered_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp, src_seq) = 1)
GROUP BY delivery_month"""

STAGING_PROFILE = _union_all(
    f"""(WITH top AS (SELECT {column} AS value, count(*) AS n FROM stg_{feed.name}
                      WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
    SELECT 'stg_{feed.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM stg_{feed.name})""" for feed in FEEDS.values() for column in feed.columns
)

CONSTRAINT_WIDTH = _union_all(
    f"""SELECT 'stg_{feed.name}' AS table_name, '{column}' AS column_name, {width} AS declared_width,
           count(*) FILTER (length({column}) > {width}) AS violating_rows,
           max(length({column}))::INT AS longest
    FROM stg_{feed.name}"""
    for feed in FEEDS.values()
    for column, width in feed.widths.items()
)


def _orphan_key_predicate(column: str, parent_key: str, parent_table: str) -> str:
    return (
        f"{column} <> -1 AND {column} NOT IN (SELECT {parent_key} FROM {parent_table})"
    )


_KEY_VIOLATIONS = {
    "key_null_purchase_date": "purchase_date_key IS NULL",
    "key_null_estimated_date": "estimated_delivery_date_key IS NULL",
    "key_null_customer": "customer_key IS NULL",
    "key_unknown_customer": "customer_key = -1",
    "key_null_seller": "seller_key IS NULL",
    "key_unknown_seller": "seller_key = -1",
    "key_orphan_customer": _orphan_key_predicate(
        "customer_key", "customer_key", "legacy_customers"
    ),
    "key_orphan_seller": _orphan_key_predicate(
        "seller_key", "seller_key", "legacy_sellers"
    ),
    "key_orphan_approved_date": _orphan_key_predicate(
        "approved_date_key", "date_key", "legacy_calendar"
    ),
}
_VALUE_VIOLATIONS = {
    "null_order_status": "order_status IS NULL",
    "null_item_count": "item_count IS NULL OR item_count < 1",
    "null_total_price": "total_price IS NULL",
    "null_total_freight": "total_freight_value IS NULL",
}


def _legacy_counts_sql(violations: dict[str, str], first_position: int) -> str:
    counts_sql = _union_all(
        f"""SELECT {position} AS position, '{name}' AS check_name, count(*) AS observed
        FROM legacy_fact WHERE {predicate}"""
        for position, (name, predicate) in enumerate(
            violations.items(), start=first_position
        )
    )
    return f"""
    SELECT *, CASE WHEN position IN (8, 10) THEN 'INFO' WHEN observed = 0 THEN 'PASS'
                   WHEN position IN (7, 9) THEN 'WARNING' ELSE 'FAIL' END AS status
    FROM ({counts_sql})"""


CHECK_KEY_INTEGRITY = _legacy_counts_sql(_KEY_VIOLATIONS, 5)

CHECK_REQUIRED_VALUES = _legacy_counts_sql(_VALUE_VIOLATIONS, 25)

FAILURE_SAMPLES = _union_all(
    f"""SELECT '{name}' AS check_name,
           (row_number() OVER (ORDER BY order_delivery_key, order_id NULLS LAST))::INT AS sample_no,
           order_delivery_key, order_id, count(*) OVER () AS offending_rows
    FROM legacy_fact WHERE {predicate} QUALIFY sample_no <= 5"""
    for name, predicate in (_KEY_VIOLATIONS | _VALUE_VIOLATIONS).items()
    if "unknown" not in name
)

CHECK_DUPLICATE_KEYS = """
SELECT position, check_name, natural_key, count(*) AS row_count
FROM (SELECT 14 AS position, 'duplicate_current_customers' AS check_name, customer_id AS natural_key
      FROM legacy_customers WHERE is_current
      UNION ALL SELECT 15, 'duplicate_current_sellers', seller_id
      FROM legacy_sellers WHERE is_current
      UNION ALL SELECT 16, 'duplicate_fact_orders', order_id FROM legacy_fact)
GROUP BY ALL HAVING count(*) > 1"""

CHECK_NEGATIVE_MEASURES = _union_all(
    f"""SELECT {position} AS position, 'rule_negative_{name}' AS check_name, order_delivery_key,
           order_id, {column}::DECIMAL(12, 2) AS value
    FROM legacy_fact WHERE {column} < 0"""
    for position, name, column in (
        (17, "delivery_time", "delivery_time_days"),
        (18, "processing_hours", "seller_processing_hours"),
        (19, "shipping_hours", "carrier_shipping_hours"),
        (20, "approve_hours", "time_to_approve_hours"),
        (23, "total_price", "total_price"),
    )
)

CHECK_DATE_ORDER = """
SELECT position, check_name, order_id, a.full_date AS first_date, b.full_date AS second_date
FROM (SELECT 21 AS position, 'rule_approved_before_purchase' AS check_name, order_id,
             purchase_date_key AS first_key, approved_date_key AS second_key FROM legacy_fact
      UNION ALL SELECT 22, 'rule_carrier_before_approved', order_id, approved_date_key,
             delivered_carrier_date_key FROM legacy_fact)
JOIN legacy_calendar a ON a.date_key = first_key
JOIN legacy_calendar b ON b.date_key = second_key
WHERE b.full_date < a.full_date"""

DISTINCT_ORDER_STATUSES = """
SELECT (row_number() OVER (ORDER BY order_status NULLS LAST))::INT AS sort_position, order_status
FROM legacy_fact GROUP BY order_status"""

_REQUIRED_COLUMNS = {
    "legacy_fact": """order_delivery_key order_id purchase_date_key estimated_delivery_date_key
        customer_key seller_key order_status item_count total_freight_value total_price order_count
        dw_load_timestamp""",
    "legacy_customers": """customer_key customer_id customer_unique_id customer_zip_code_prefix
        customer_city customer_state effective_start_date is_current""",
    "legacy_sellers": """seller_key seller_id seller_zip_code_prefix seller_city seller_state
        effective_start_date is_current""",
    "legacy_calendar": """date_key full_date day_of_week day_name day_of_month day_of_year
        week_of_year month_name month_number quarter_number year_number is_weekend is_weekday""",
}

CONSTRAINT_NOT_NULL = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
           count(*) FILTER ({column} IS NULL) AS violating_rows
    FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

CONSTRAINT_UNIQUE = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS repeated_keys,
           coalesce(sum(n), 0)::BIGINT AS violating_rows
    FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL
          GROUP BY {key} HAVING n > 1)"""
    for table, keys in {
        "legacy_fact": ("order_delivery_key", "order_id"),
        "legacy_customers": ("customer_key", "customer_id,effective_end_date"),
        "legacy_sellers": ("seller_key", "seller_id,effective_end_date"),
        "legacy_calendar": ("date_key", "full_date"),
    }.items()
    for key in keys
)

CONSTRAINT_FOREIGN_KEY = _union_all(
    f"""SELECT '{column}' AS column_name, {column} AS missing_key, count(*) AS violating_rows
    FROM legacy_fact WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) GROUP BY {column}"""
    for parent_keys_sql, columns in {
        "SELECT customer_key FROM legacy_customers": "customer_key",
        "SELECT seller_key FROM legacy_sellers": "seller_key",
        "SELECT date_key FROM legacy_calendar": """purchase_date_key approved_date_key
            delivered_carrier_date_key delivered_customer_date_key estimated_delivery_date_key""",
    }.items()
    for column in columns.split()
)

CONSTRAINT_RANGE = _union_all(
    f"""SELECT '{column}' AS column_name,
           count(*) FILTER ({column} < 1 OR {column} > {max_value}) AS violating_rows,
           min({column})::INT AS lowest, max({column})::INT AS highest
    FROM legacy_calendar"""
    for column, max_value in {
        "day_of_week": 7,
        "day_of_month": 31,
        "day_of_year": 366,
        "week_of_year": 53,
        "month_number": 12,
        "quarter_number": 4,
    }.items()
)

DIMENSION_VALIDITY_AUDIT = """
WITH versions AS (
    SELECT 'customer' AS party, customer_id AS natural_id, customer_key AS surrogate_key,
           effective_start_date, effective_end_date FROM legacy_customers
    UNION SELECT 'seller', seller_id, seller_key, effective_start_date, effective_end_date
    FROM legacy_sellers),
followed AS (
    SELECT *, lead(effective_start_date) OVER (PARTITION BY party, natural_id
        ORDER BY effective_start_date, surrogate_key, effective_end_date NULLS LAST) AS next_start
    FROM versions WHERE natural_id IS NOT NULL AND effective_start_date IS NOT NULL)
SELECT *, CASE WHEN effective_end_date < effective_start_date THEN 'reversed'
               WHEN coalesce(effective_end_date, 'infinity') > next_start THEN 'overlap'
               WHEN effective_end_date < next_start THEN 'gap' END AS fault
FROM followed WHERE fault IS NOT NULL"""

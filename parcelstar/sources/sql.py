"""Independent DuckDB SQL reference queries for testing the source inspection jobs."""

from parcelstar.functions.text import NULL_TOKENS
from parcelstar.schemas import FEEDS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

DECLARED_COLUMNS = "declared(feed, column_name, width) AS (VALUES {})".format(
    ", ".join(
        f"('{feed.name}', '{name}', {width})"
        for feed in FEEDS.values()
        for name, width in feed.widths.items()
    )
)


def normalize_nulls_sql(expr: str) -> str:
    """Return a SQL expression that converts empty strings and null tokens in ``expr`` to null."""
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END"


# CTEs that validate each line of a known feed and map each field to its header name.
PARSED_LINES = f"""WITH {DECLARED_COLUMNS},
filled AS (
    SELECT *, row_number() OVER (PARTITION BY drop_id, feed ORDER BY line_no) = 1 AS is_header,
           regexp_full_match(body, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') AS well_quoted
    FROM (SELECT *, rtrim(CASE WHEN line_no = min(line_no) OVER (PARTITION BY drop_id, feed)
                               THEN ltrim(line_text, chr(65279)) ELSE line_text END,
                          chr(13)) AS body
          FROM extract_lines WHERE feed IN (SELECT feed FROM declared))
    WHERE body <> ''),
fields AS (
    SELECT * EXCLUDE (raw),
           CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS text
    FROM (SELECT line_id, drop_id, feed, is_header, unnest(parts) AS raw,
                 generate_subscripts(parts, 1) AS slot
          FROM (SELECT *, regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1) AS parts
                FROM filled WHERE well_quoted))),
names AS (
    SELECT drop_id, f.feed, slot, text AS column_name, width
    FROM fields f LEFT JOIN declared d ON d.feed = f.feed AND d.column_name = f.text
    WHERE is_header),
good_files AS (
    SELECT drop_id, feed, count(*) AS slots FROM names GROUP BY ALL
    HAVING count(width) = count(*) AND count(DISTINCT column_name) = count(*)),
bound AS (
    SELECT line_id, slot, column_name, width, {normalize_nulls_sql("text")} AS value
    FROM fields LEFT JOIN names USING (drop_id, feed, slot) WHERE NOT is_header),
verdicts AS (
    SELECT filled.*,
           CASE WHEN slots IS NULL THEN 'bad_header' WHEN is_header THEN NULL
                WHEN NOT well_quoted THEN 'bad_quoting' WHEN used > slots THEN 'surplus_fields'
                WHEN too_wide THEN 'too_wide' END AS reason
    FROM filled LEFT JOIN good_files USING (drop_id, feed)
    LEFT JOIN (SELECT line_id, max(slot) AS used, bool_or(length(value) > width) AS too_wide
               FROM bound GROUP BY line_id) USING (line_id)
    WHERE is_header OR slots IS NOT NULL)"""

CSV_BAD_LINES = f"""{PARSED_LINES}
SELECT drop_id, feed, line_no, reason, line_text FROM verdicts WHERE reason IS NOT NULL"""

TABLE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY order_id NULLS LAST, src_seq))::INT AS position,
       src_seq, order_id, order_status, order_purchase_timestamp
FROM stg_orders QUALIFY position <= 10"""

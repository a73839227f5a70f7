"""Independent DuckDB SQL reference queries used to test the zip prefix jobs."""

from parcelstar.plans.sql import STAR, number, trim_sql

CENTROIDS = f"""centroids AS (
    SELECT zip_code_prefix, count(*) AS points,
           median(lat::DOUBLE) AS lat, median(lng::DOUBLE) AS lng
    FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix,
                 {number("geolocation_lat")} AS lat, {number("geolocation_lng")} AS lng
          FROM stg_geolocation)
    WHERE zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    GROUP BY zip_code_prefix)"""

ZIP_CENTROIDS = f"WITH {CENTROIDS} SELECT * FROM centroids"

DEMAND_SITES = f"""{STAR}, {CENTROIDS}
SELECT zip_code_prefix, count(*) AS weight, lat, lng
FROM facts JOIN centroids ON zip_code_prefix = customer_zip_code_prefix GROUP BY ALL"""

ZIP_PLACE_CONFLICTS = f"""{STAR},
counted AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           {trim_sql("lower(geolocation_city)")} AS majority_city,
           {trim_sql("upper(geolocation_state)")} AS majority_state, count(*) AS majority_rows
    FROM stg_geolocation WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
    GROUP BY ALL)
SELECT counted.*, count(*) OVER prefix AS places,
       (sum(majority_rows) OVER prefix)::BIGINT AS row_count,
       coalesce(city = majority_city AND state = majority_state, false) AS map_agrees
FROM counted JOIN geo_map USING (zip_code_prefix)
WINDOW prefix AS (PARTITION BY zip_code_prefix)
QUALIFY places > 1
    AND row_number() OVER (prefix ORDER BY majority_rows DESC, majority_city, majority_state) = 1"""

UNMAPPED_ZIP_FALLBACK = f"""{STAR},
unmapped AS (
    SELECT zip_code_prefix, count(*) FILTER (is_customer) AS customers,
           count(*) FILTER (NOT is_customer) AS sellers
    FROM (SELECT customer_zip_code_prefix AS zip_code_prefix, true AS is_customer FROM dim_customer
          UNION ALL SELECT seller_zip_code_prefix, false FROM dim_seller)
    ANTI JOIN geo_map USING (zip_code_prefix)
    WHERE regexp_full_match(zip_code_prefix, '[0-9]{{5}}') GROUP BY ALL),
usable AS (
    SELECT zip_code_prefix AS nearest_prefix, city, state FROM geo_map
    WHERE regexp_full_match(zip_code_prefix, '[0-9]{{5}}') AND city <> '' AND state <> '')
SELECT * FROM unmapped LEFT JOIN usable ON true
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix
    ORDER BY abs(nearest_prefix::INT - zip_code_prefix::INT), nearest_prefix) = 1"""

ADDRESS_MISMATCHES = f"""{STAR},
staged AS (
    SELECT 'customer' AS party, customer_id AS natural_id, src_seq, customer_city AS raw_city,
           customer_state AS raw_state, customer_zip_code_prefix AS zip_code_prefix
    FROM stg_customers
    UNION ALL SELECT 'seller', seller_id, src_seq, seller_city, seller_state, seller_zip_code_prefix
    FROM stg_sellers),
last_rows AS (
    SELECT * FROM staged WHERE natural_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY party, natural_id ORDER BY src_seq DESC) = 1)
SELECT party, natural_id, {trim_sql("lower(raw_city)")} AS own_city,
       {trim_sql("upper(raw_state)")} AS own_state, city AS map_city, state AS map_state,
       coalesce(strip_accents(nullif(own_city, '')) <> strip_accents(nullif(city, '')), false)
           AS city_differs,
       coalesce(nullif(own_state, '') <> nullif(state, ''), false) AS state_differs
FROM last_rows JOIN geo_map USING (zip_code_prefix) WHERE city_differs OR state_differs"""

"""Independent DuckDB reference queries that give exact expected results for corpus job tests."""

from parcelstar.llm.queries import NEIGHBOURS, QUERY_EVERY, SHARDS

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_ITEM_WORDS = rf"coalesce(regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

# Omits text_crc32 because DuckDB has no CRC32 function.
BALANCED_SHARDS = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
summed AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset,
           sum(size) OVER () AS total
    FROM sized),
cut AS (SELECT *, ((2 * byte_offset + size) * {SHARDS} // (2 * total))::INT AS shard FROM summed)
SELECT doc_id, size, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       NULL::INT AS grown_shard, byte_offset
FROM cut"""

# Omits longest_match.
BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ITEM_WORDS} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id, width,
           array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM (SELECT item_id, {_ITEM_WORDS} AS words, least(len(words), 10) AS width
                FROM benchmark)
          WHERE width > 0)),
passages AS (
    SELECT doc_id, width, unnest(places) AS place,
           unnest([array_to_string(words[p : p + width - 1], ' ') FOR p IN places]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS places
          FROM docs, (SELECT DISTINCT width FROM windows))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAREST_NEIGHBOURS = f"""
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings)
SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
WHERE q.vec_id % {QUERY_EVERY} = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id) <= {NEIGHBOURS}"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[p : p + 4], ' ')
                   FOR p IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)"""

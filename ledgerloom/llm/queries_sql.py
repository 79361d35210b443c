"""What the exact corpus reports return, as plain DuckDB SQL. The tests compare the two."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
ahead AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
runs AS (
    SELECT doc_id, start, length, array_to_string(words[1 : length], ' ') AS run
    FROM ahead, (SELECT DISTINCT length FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS place FROM runs JOIN windows USING (run, length)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key FROM lines),
judged AS (SELECT *, length(line_key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY line_key) AS stays FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM placed QUALIFY start <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors query, vectors other WHERE query.vec_id % 50 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

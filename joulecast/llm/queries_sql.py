"""DuckDB reference queries for testing the corpus analyses that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10"""

BOILERPLATE_LINES = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents)),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS is_common
    FROM lines GROUP BY content)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (is_common) AS n_lines_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_common), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (content)
GROUP BY doc_id"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, words[first:first + width - 1] AS spelled
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS first FROM items WHERE width > 0)),
following AS (
    SELECT doc_id, first,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word_no
    FROM (
        SELECT doc_id, first, words[1:width] AS spelled
        FROM following, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (spelled))
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item, width, unnest(list_transform(range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc, item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
), found AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
       coalesce(found.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""

"""DuckDB SQL implementation of the source divergence report, computed per term without segment trees."""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), words AS (
    SELECT doc, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT * EXCLUDE text, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM texts)
), counts AS MATERIALIZED (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT doc) AS n_docs FROM words GROUP BY ALL
), kept AS (
    SELECT lang, term, sum(n) + 1 AS in_lang FROM counts GROUP BY ALL HAVING sum(n_docs) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
        1 + 1000000000 * own // sum(own) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * in_lang // sum(in_lang) OVER (PARTITION BY lang, source) AS q
    FROM (
        SELECT *, coalesce(n, 0)::HUGEINT + 1 AS own
        FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    )
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

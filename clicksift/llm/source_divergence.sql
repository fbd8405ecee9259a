WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), terms AS (
    SELECT lang, term, count(*) AS lang_n
    FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), langs AS (
    SELECT lang, count(*) AS v, sum(lang_n) AS total FROM terms GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL
), groups AS (
    SELECT g.lang, g.source, coalesce(any_value(l.v), 0) AS v, any_value(l.total) AS lang_total, coalesce(sum(c.n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM texts) g
    LEFT JOIN langs l ON l.lang = g.lang
    LEFT JOIN (SELECT c.* FROM counts c JOIN terms t ON t.lang = c.lang AND t.term = c.term) c ON c.lang = g.lang AND c.source = g.source
    GROUP BY g.lang, g.source
), shares AS (
    SELECT g.lang, g.source, t.term, coalesce(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (g.total + 2 * g.v) AS p,
           1 + (1000000000::HUGEINT * (t.lang_n + 2)) // (g.lang_total + 2 * g.v) AS q
    FROM groups g JOIN terms t ON t.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = t.term
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10

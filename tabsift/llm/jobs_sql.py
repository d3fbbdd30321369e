"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from tabsift.llm.urls import BLOCKED_HOST_WORDS

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites (site, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
by_site AS (
    SELECT page_id, arg_max(site || start, length(site || start)) AS rule,
           arg_max(verdict, length(site || start)) AS verdict
    FROM parts JOIN sites ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, start)
    GROUP BY page_id
),
unwanted AS (
    SELECT *, coalesce(
        'host:' || list_filter({list(BLOCKED_HOST_WORDS)}, lambda w: w IN regexp_split_to_array(host, '[.-]'))[1],
        CASE WHEN path IN ('/login', '/cart') THEN 'path:' || path[2:]
             WHEN regexp_matches(path, '^/(login|cart|wp-admin)/') THEN 'path:' || split_part(path, '/', 2) || '/**'
             WHEN right(path, 4) IN ('.apk', '.exe') THEN 'path:**' || right(path, 4) END) AS pattern
    FROM parts
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, pattern, NULL) AS pattern
FROM unwanted LEFT JOIN by_site USING (page_id)
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS uses
    FROM (SELECT lang, unnest(flatten([[w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)] FOR k IN [1, 2, 3]])) AS words
          FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces))
    GROUP BY ALL
),
candidates AS MATERIALIZED (SELECT * FROM counts WHERE len(words) > 1 AND uses >= 10),
longer AS (
    SELECT lang, words, max(uses) AS longer_uses
    FROM (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, uses FROM candidates WHERE len(candidates.words) = 3)
    GROUP BY ALL
),
cuts AS (
    SELECT lang, words, uses AS a, unnest(range(1, len(words))) AS cut
    FROM candidates LEFT JOIN longer USING (lang, words) WHERE 100 * coalesce(longer_uses, 0) < 50 * uses
),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.uses AS l, tail.uses AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(uses)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

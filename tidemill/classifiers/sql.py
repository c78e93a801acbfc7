"""DuckDB reference queries that define the expected results of the exact classifier queries in tests."""

from tidemill.corpus.sql import TOKENS

LABELLED_WINDOWS = f"""{TOKENS},
labelled AS (
    SELECT article_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word,
           unnest(token_labels) AS label
    FROM texts WHERE len(token_labels) = len(words)
)
SELECT a.article_id, a.pos, a.word, label,
       flatten(list(coalesce(in_vec, list_resize([]::FLOAT[], 24, 0)) ORDER BY step)) AS features
FROM (SELECT *, unnest(range(-2, 3)) AS step FROM labelled WHERE label IS NOT NULL) a
LEFT JOIN tokens b ON b.article_id = a.article_id AND b.pos = a.pos + step
LEFT JOIN word_vectors v ON v.word = b.word
GROUP BY ALL
"""

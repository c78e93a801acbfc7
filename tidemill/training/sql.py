"""DuckDB reference SQL used to test the exact training queries."""

from tidemill.corpus.sql import TOKENS, build_window_pairs_sql

CROSS_ENTROPY_PER_WORD = f"""{TOKENS},
vectors AS (SELECT word, in_vec::DOUBLE[] AS v, out_vec::DOUBLE[] AS u FROM word_vectors),
normalisers AS (
    SELECT word, (SELECT ln(sum(exp(list_dot_product(centre.v, u)))) FROM vectors) AS normaliser FROM vectors centre
),
shares AS (
    SELECT a.word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY a.word) AS p,
           any_value(list_dot_product(a.v, b.u)) AS score
    FROM {build_window_pairs_sql(1)} JOIN vectors a USING (word) JOIN vectors b ON b.word = context GROUP BY a.word, b.word
)
SELECT word, sum(n)::BIGINT AS pairs, sum(-p * ln(p)) AS entropy, sum(p * (normaliser - score)) AS cross_entropy,
       cross_entropy - entropy AS divergence
FROM shares JOIN normalisers USING (word) GROUP BY word
"""

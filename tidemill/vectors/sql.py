"""DuckDB reference SQL used to test the vector queries."""

from tidemill.corpus.sql import TOKENS, build_window_pairs_sql


def _elementwise_sql(expression: str) -> str:
    """Build a SQL list literal by substituting each vector index from 1 to 24 for ``{i}`` in ``expression``."""
    return f"[{', '.join(expression.format(i=i) for i in range(1, 25))}]"


_WEIGHTED_MEAN = f"CASE WHEN sum(idf) > 0 THEN {_elementwise_sql('sum(idf * in_vec[{i}]) / sum(idf)')} END"
_KNOWN_WORDS = (
    "(SELECT word AS known, idf, in_vec FROM word_vectors JOIN vocabulary USING (word))"
)
_POINTS = "points AS (SELECT *, in_vec::DOUBLE[] AS v FROM word_vectors WHERE list_dot_product(v, v) > 0)"

COMBINED_VECTORS = f"""
SELECT word, {_elementwise_sql("in_vec[{i}]::DOUBLE + out_vec[{i}]")} AS summed, (in_vec || out_vec)::DOUBLE[] AS joined
FROM word_vectors
"""

NEAREST_WORDS = f"""
WITH {_POINTS}
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour))::INT AS place,
       neighbour, cosine
FROM (SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.v, b.v) AS cosine
      FROM points a JOIN points b ON a.word <> b.word)
QUALIFY place <= 5
"""

_ANSWERS = f"""
WITH {_POINTS},
questions AS (
    SELECT a.word AS word_a, c.word AS word_c, b.word AS word_b, a.relation_name, c.related_word AS expected,
           {_elementwise_sql("b.v[{i}] - a.v[{i}] + c.v[{i}]")} AS target
    FROM points a JOIN points b ON b.word = a.related_word
    JOIN points c ON c.relation_name = a.relation_name AND c.word <> a.word AND c.related_word IS NOT NULL
),
answers AS (
    SELECT questions.* EXCLUDE target, word AS answer, list_cosine_similarity(target, v) AS cosine
    FROM questions JOIN points ON word NOT IN (word_a, word_b, word_c) WHERE list_dot_product(target, target) > 0
    QUALIFY row_number() OVER (PARTITION BY word_a, word_c ORDER BY round(cosine, 9) DESC, word) = 1
)"""

ANALOGY_ANSWERS = f"{_ANSWERS} SELECT * EXCLUDE expected FROM answers"

ANALOGY_ACCURACY = f"""{_ANSWERS}
SELECT a.relation_name, count(*) AS questions, count(answer) AS answered,
       count(*) FILTER (answer = expected) AS correct, correct / nullif(answered, 0) AS accuracy
FROM word_vectors a JOIN word_vectors c ON a.relation_name = c.relation_name AND a.word <> c.word
LEFT JOIN answers ON word_a = a.word AND word_c = c.word
WHERE a.related_word IS NOT NULL AND c.related_word IS NOT NULL GROUP BY a.relation_name
"""

DOCUMENT_VECTORS = f"""{TOKENS}
SELECT article_id, count(known) AS known_tokens, {_WEIGHTED_MEAN} AS vector
FROM articles LEFT JOIN tokens USING (article_id) LEFT JOIN {_KNOWN_WORDS} ON known = word GROUP BY article_id
"""

_CONTEXTS = f"""
tokens LEFT JOIN (SELECT * EXCLUDE word FROM {build_window_pairs_sql(5)} JOIN {_KNOWN_WORDS} ON known = context)
USING (article_id, pos)
"""

CONTEXT_VECTORS = f"""{TOKENS}
SELECT article_id, pos, word, count(known)::INT AS context_words, {_WEIGHTED_MEAN} AS vector
FROM {_CONTEXTS} GROUP BY article_id, pos, word
"""

CONTEXT_SUMS = f"""{TOKENS}
SELECT article_id, pos, word, context_sum, list_dot_product(context_sum, out_vec::DOUBLE[]) AS score
FROM (SELECT article_id, pos, word, {_elementwise_sql("coalesce(sum(in_vec[{i}]::DOUBLE), 0)")} AS context_sum
      FROM {_CONTEXTS} GROUP BY article_id, pos, word)
JOIN word_vectors USING (word)
"""

"""Synonym search, analogy solving and intrinsic evaluation for word vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.vectors import add, to_double_array, is_nonzero_vector, subtract
from tidemill.operators.joins import join_lookup
from tidemill.operators.neighbours import exact_neighbours, exact_ranks
from tidemill.plans.lineage import materialize

NEIGHBOURS = 5


def combine_vectors(word_vectors: DataFrame) -> DataFrame:
    """Return the sum (``summed``) and concatenation (``joined``) of each word's input and output vectors."""
    in_vec = to_double_array("in_vec")
    out_vec = to_double_array("out_vec")
    return word_vectors.select(
        "word",
        add(in_vec, out_vec).alias("summed"),
        F.concat(in_vec, out_vec).alias("joined"),
    )


def word_points(word_vectors: DataFrame) -> DataFrame:
    """Return words with a nonzero input vector as ``id`` and ``vector`` columns."""
    points = word_vectors.select(
        F.col("word").alias("id"), to_double_array("in_vec").alias("vector")
    )
    return points.filter(is_nonzero_vector(F.col("vector")))


def nearest_words(word_vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each word's ``k`` nearest neighbours by cosine similarity, excluding the word itself."""
    points = word_points(word_vectors)
    neighbours = exact_neighbours(
        points.withColumn("excluded", F.array("id")), points, k
    )
    return neighbours.select(F.col("id").alias("word"), "place", "neighbour", "cosine")


def _relation_entries(word_vectors: DataFrame) -> DataFrame:
    return word_vectors.dropna(subset=["relation_name", "related_word"])


def _build_analogy_questions(dictionary: DataFrame, points: DataFrame) -> DataFrame:
    """Materialize the answerable questions "a is to b as c is to ``expected``", with ``vector`` set to b - a + c.

    The number of questions is quadratic in the dictionary entries per relation, so this is intended
    for a curated evaluation set rather than for large relations.
    """
    entries = _relation_entries(dictionary).select(
        "word", "relation_name", "related_word"
    )
    entries = entries.join(points.toDF("word", "vector"), "word")
    example_pairs = join_lookup(
        entries.toDF("word_a", "relation_name", "word_b", "a"),
        points.toDF("word_b", "b"),
        "word_b",
    )
    questions = join_lookup(
        example_pairs,
        entries.toDF("word_c", "relation_name", "expected", "c"),
        "relation_name",
    )
    targets = questions.filter(F.col("word_a") != F.col("word_c")).withColumns(
        {
            "vector": add(subtract(F.col("b"), F.col("a")), F.col("c")),
            "excluded": F.array("word_a", "word_b", "word_c"),
        }
    )
    return materialize(
        targets.drop("a", "b", "c").filter(is_nonzero_vector(F.col("vector")))
    )


def _answer_questions(questions: DataFrame, points: DataFrame) -> DataFrame:
    return exact_neighbours(questions, points, 1).select(
        "word_a",
        "word_c",
        "word_b",
        "relation_name",
        F.col("neighbour").alias("answer"),
        "cosine",
        "expected",
    )


def solve_analogies(word_vectors: DataFrame) -> DataFrame:
    """Answer "a is to b as c is to what?" with the word nearest to b - a + c, excluding a, b and c."""
    points = word_points(word_vectors)
    return _answer_questions(_build_analogy_questions(word_vectors, points), points)


def evaluate_analogies(dictionary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Solve a dictionary's analogies using ``vectors`` and add the expected word's rank, if any, as ``place``."""
    points = word_points(vectors.select("word", F.col("vector").alias("in_vec")))
    questions = _build_analogy_questions(dictionary, points)
    ranks = exact_ranks(questions, points).select("word_a", "word_c", "place")
    return _answer_questions(questions, points).join(
        ranks, ["word_a", "word_c"], "left"
    )


def accuracy_per_relation(
    dictionary: DataFrame, answers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute total, answered and correct question counts, accuracy and ``extra_aggs`` for each relation."""
    entry_counts = (
        _relation_entries(dictionary)
        .groupBy("relation_name")
        .count()
        .filter(F.col("count") > 1)
    )
    question_counts = entry_counts.select(
        "relation_name", (F.col("count") * (F.col("count") - 1)).alias("questions")
    )
    answered_count = F.count("*")
    correct_count = F.count_if(F.col("answer") == F.col("expected"))
    metrics = answers.groupBy("relation_name").agg(
        answered_count.alias("answered"),
        correct_count.alias("correct"),
        (correct_count / answered_count).alias("accuracy"),
        *extra_aggs
    )
    return question_counts.join(metrics, "relation_name", "left").fillna(
        {"answered": 0, "correct": 0}
    )


def analogy_accuracy(word_vectors: DataFrame) -> DataFrame:
    """Compute per-relation analogy accuracy, taking both the vectors and the dictionary from ``word_vectors``."""
    return accuracy_per_relation(word_vectors, solve_analogies(word_vectors))

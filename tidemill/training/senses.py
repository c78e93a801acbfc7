"""Train one vector per word sense, since a single vector per word would average its meanings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.vocabulary import count_words
from tidemill.sinks.tables import publish
from tidemill.training.embeddings import Trainer
from tidemill.vectors.clusters import label_senses

SENSE_SEPARATOR = "#"


def relabel(texts: DataFrame, senses: DataFrame) -> DataFrame:
    """Rewrite every token as ``word#sense``; unlabelled tokens default to sense 0."""
    sense_one_positions = (
        senses.filter(F.col("sense") == 1)
        .groupBy("article_id")
        .agg(F.collect_list("pos").alias("ones"))
    )
    joined = texts.join(sense_one_positions, "article_id", "left").withColumn(
        "ones", F.coalesce("ones", F.array())
    )
    # Sort the positions of both senses together to avoid a linear search for each token of a long text.
    token_senses = F.expr("""sort_array(concat(
            transform(array_except(transform(tokens, (word, pos) -> pos), ones), pos -> struct(pos, 0 AS sense)),
            transform(ones, pos -> struct(pos, 1 AS sense))
        )).sense""")
    tokens = F.zip_with(
        "tokens",
        token_senses,
        lambda word, sense: F.concat_ws(SENSE_SEPARATOR, word, sense),
    )
    return joined.select("article_id", tokens.alias("tokens"))


def train_sense_vectors(
    texts: DataFrame, word_vectors: DataFrame, output: str, trainer: Trainer
) -> DataFrame:
    """Cluster the contexts, relabel the corpus and train skip-gram vectors on it.

    Publishes the ``centres``, the relabelled ``corpus`` and the ``senses`` lookup table, and returns
    the lookup table. Senses below the minimum count have a null vector.
    """
    corpus = publish(
        relabel(texts, label_senses(texts, word_vectors, f"{output}/centres")),
        f"{output}/corpus",
    )
    vectors = trainer.skip_gram(corpus, f"{output}/training").drop("occurrences")
    parts = F.split("word", SENSE_SEPARATOR)
    # Force a sort-merge join: both sides grow with the vocabulary, and a broadcast would collect every vector on the driver.
    sense_vectors = count_words(corpus).join(vectors.hint("merge"), "word", "left")
    columns = [
        parts[0].alias("word"),
        parts[1].cast("int").alias("sense"),
        "occurrences",
        "vector",
    ]
    return publish(sense_vectors.select(*columns), f"{output}/senses")

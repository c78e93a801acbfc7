from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import Corpus, fit_softmax
from tests.comparison import assert_same_rows, read_rows, collect_sorted_rows, run_sql
from tidemill.classifiers import labelled_vectors, names, queries, sentiment, sql
from tidemill.corpus.tokens import read_texts
from tidemill.operators.logistic import Logistic
from tidemill.operators.softmax import Softmax
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import read_table
from tidemill.vectors.sql import DOCUMENT_VECTORS


def test_window_features_match_reference_sql(spark, tables):
    assert_same_rows(
        queries.window_features(spark, tables), run_sql(sql.LABELLED_WINDOWS, tables)
    )


def test_window_features_match_sql_without_broadcast(
    spark, without_broadcasts, odd_tables
):
    assert_same_rows(
        queries.window_features(spark, odd_tables),
        run_sql(sql.LABELLED_WINDOWS, odd_tables),
    )


def test_softmax_converges_to_reference_optimum(spark, tables):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_rows(tables, "embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    rows = queries.softmax_classifier(spark, tables).collect()
    assert sorted(row.vec_id for row in rows) == sorted(vectors)
    assert all(
        row.held_out == (row.vec_id % 5 == 0 or row.label is None) for row in rows
    )
    if training := [row for row in rows if not row.held_out]:
        labels, class_indices = np.unique(
            [row.label for row in training], return_inverse=True
        )
        predict_proba = fit_softmax(
            np.array([vectors[row.vec_id] for row in training]), class_indices, 0.005
        )
        for row, probabilities in zip(
            rows, predict_proba(np.array([vectors[row.vec_id] for row in rows]))
        ):
            (expected,) = probabilities[labels == row.predicted]
            assert (
                abs(row.probability - expected) <= 0.005
                and probabilities.max() - expected <= 0.01
            )


@pytest.mark.parametrize(("label", "answer"), [(7, (7, 1.0)), (None, (None, None))])
def test_softmax_handles_single_class_or_all_null_labels(
    spark, odd_tables, output, label, answer
):
    embeddings = read_table(spark, odd_tables, "embeddings").withColumn(
        "label", F.lit(label).cast("int")
    )
    assert set(
        collect_sorted_rows(
            labelled_vectors.classify_vectors(embeddings, output),
            "predicted",
            "probability",
        )
    ) == {answer}


def test_tagger_detects_named_entities_in_held_out_articles(
    spark, tables, sample_tables
):
    tagged = queries.window_name_tagger(spark, tables).toArrow().to_pandas()
    tokens = [
        (article_id, pos, word)
        for article_id, text in Corpus(tables).texts.items()
        for pos, word in enumerate(text)
    ]
    assert sorted(zip(tagged.article_id, tagged.pos, tagged.word)) == sorted(tokens)
    assert list(tagged.held_out) == list(tagged.article_id % 5 == 0)
    labelled = tagged.merge(
        run_sql(
            f"SELECT * EXCLUDE features FROM ({sql.LABELLED_WINDOWS})", tables
        ).to_pandas()
    )
    assert set(tagged.predicted) <= set(labelled.label[~labelled.held_out])
    if tables == sample_tables:
        test_rows = labelled[labelled.held_out]
        is_correct = test_rows.predicted == test_rows.label
        assert (
            is_correct[test_rows.label != "O"].mean() >= 0.8
            and is_correct[test_rows.predicted != "O"].mean() >= 0.8
        )


def test_tagger_saves_model_report_and_label_count_mismatches(
    spark, odd_tables, output
):
    texts = read_texts(spark, odd_tables, "token_labels")
    word_vectors = read_table(spark, odd_tables, "word_vectors")
    tagged = names.train_and_tag(texts, word_vectors, output)
    retagged = names.tag_tokens(
        texts, word_vectors, Softmax.load(spark, f"{output}/model")
    )
    assert_same_rows(retagged, tagged.drop("held_out"))
    assert collect_sorted_rows(read_published(spark, f"{output}/report")) == [
        ("O", 1.0, 1.0),
        ("PER", 1.0, 1.0),
    ]
    mismatches = read_published(spark, f"{output}/misfits").collect()
    assert mismatches and all(row.tokens != row.labels for row in mismatches)


def test_sentiment_meets_accuracy_threshold_on_held_out_articles(
    spark, tables, sample_tables
):
    rows = queries.sentiment_classifier(spark, tables).collect()
    labels = {
        row["article_id"]: row["sentiment"] for row in read_rows(tables, "articles")
    }
    assert (
        len(rows) == len(labels)
        and {row.article_id: row.sentiment for row in rows} == labels
    )
    assert all(
        0 <= row.positive_probability <= 1
        and row.predicted == (row.positive_probability > 0.5)
        for row in rows
    )
    if tables == sample_tables:
        test_rows = [row for row in rows if row.held_out and row.sentiment in (0, 1)]
        assert np.mean([row.predicted == row.sentiment for row in test_rows]) >= 0.72


@pytest.mark.parametrize("label", [0, 1])
def test_sentiment_with_single_class_predicts_that_class(
    spark, odd_tables, output, label
):
    articles = read_table(spark, odd_tables, "articles").withColumn(
        "sentiment", F.lit(label)
    )
    assert set(
        collect_sorted_rows(
            sentiment.classify_sentiment(articles, output), "positive_probability"
        )
    ) == {(label,)}


def test_sentiment_ignores_case_and_held_out_labels(spark, odd_tables, output):
    articles = read_table(spark, odd_tables, "articles")
    output_columns = ["article_id", "positive_probability"]
    flipped = articles.withColumn(
        "sentiment", F.expr("IF(article_id % 5 = 0, 1 - sentiment, sentiment)")
    )
    original_scores, flipped_scores = (
        sentiment.classify_sentiment(df, output).select(*output_columns)
        for df in (articles, flipped)
    )
    assert_same_rows(flipped_scores, original_scores)
    classifier = Logistic.load(spark, f"{output}/model")
    uppercase_features = sentiment.build_word_presence_features(
        articles.withColumn("body", F.upper("body")), classifier.model.numFeatures
    )
    assert_same_rows(
        classifier.predict(uppercase_features, output_columns[1]).select(
            *output_columns
        ),
        flipped_scores,
    )


def test_sentiment_feature_count_scales_with_vocabulary_size(spark):
    def create_articles(vocab_size: int):
        body_expr = "translate(string(id), '0123456789', 'abcdefghij') AS body"
        return spark.range(vocab_size).selectExpr(
            "id AS article_id", body_expr, "1 AS sentiment"
        )

    assert [
        sentiment.choose_num_features(create_articles(size)) for size in (100, 100_000)
    ] == [1 << 10, 1 << 20]


def test_retraining_improves_accuracy_and_preserves_unseen_word_vectors(
    spark, tables, sample_tables, tmp_path
):
    def load_labelled_vectors(tables_dir):
        predicate = "vector IS NOT NULL AND sentiment IN (0, 1)"
        return run_sql(
            f"FROM ({DOCUMENT_VECTORS}) JOIN articles USING (article_id) WHERE {predicate}",
            str(tables_dir),
        )

    def compute_reference_accuracy(articles) -> float:
        labels = articles["sentiment"].to_numpy()
        test_mask = articles["article_id"].to_numpy() % 5 == 0
        features = np.array(articles["vector"].to_pylist())
        return (
            fit_softmax(features[~test_mask], labels[~test_mask], 0.001)(
                features[test_mask]
            ).argmax(1)
            == labels[test_mask]
        ).mean()

    pretrained = {
        row["word"]: row["in_vec"] for row in read_rows(tables, "word_vectors")
    }
    baseline = load_labelled_vectors(tables)
    texts = Corpus(tables).texts
    train_counts = Counter(
        word
        for article_id in baseline["article_id"].to_pylist()
        if article_id % 5
        for word in texts[article_id]
    )
    retrained = queries.word_vectors_retrained(spark, tables)
    assert collect_sorted_rows(retrained, "word", "train_occurrences") == sorted(
        (word, train_counts[word]) for word in pretrained
    )
    for word, occurrences, vector in retrained.collect():
        assert (
            len(vector) == 24
            and np.isfinite(vector).all()
            and (occurrences or vector == pretrained[word])
        )
    if tables == sample_tables:
        retrained.withColumnRenamed("vector", "in_vec").write.parquet(
            f"{tmp_path}/word_vectors.parquet"
        )
        (tmp_path / "articles.parquet").symlink_to(f"{tables}/articles.parquet")
        assert (
            compute_reference_accuracy(load_labelled_vectors(tmp_path))
            >= compute_reference_accuracy(baseline) + 0.05
        )


def test_vector_variant_accuracy_matches_reference_model(spark, tables):
    def load_labelled_vectors(vector_column: str):
        vectors_sql = DOCUMENT_VECTORS.replace("in_vec", vector_column)
        predicate = "vector IS NOT NULL AND sentiment IN (0, 1)"
        return run_sql(
            f"FROM ({vectors_sql}) JOIN articles USING (article_id) WHERE {predicate} ORDER BY article_id",
            tables,
        )

    articles = load_labelled_vectors("in_vec")
    labels = articles["sentiment"].to_numpy()
    test_mask = articles["article_id"].to_numpy() % 5 == 0
    in_vecs, out_vecs = (
        np.array(table["vector"].to_pylist())
        for table in (articles, load_labelled_vectors("out_vec"))
    )
    variants = {
        "in": in_vecs,
        "out": out_vecs,
        "sum": in_vecs + out_vecs,
        "concat": np.hstack([in_vecs, out_vecs]),
    }
    report = {
        row.variant: row
        for row in queries.extrinsic_vector_comparison(spark, tables).collect()
    }
    assert report.keys() == variants.keys()
    for variant, features in variants.items():
        row = report[variant]
        assert (row.train_rows, row.test_rows) == ((~test_mask).sum(), test_mask.sum())
        if not test_mask.any():
            assert row.accuracy is None and row.gain is None
            continue
        # A two-class softmax represents each logistic weight w as +w/2 and -w/2, so it needs twice the L2 penalty.
        probabilities = fit_softmax(features[~test_mask], labels[~test_mask], 0.001)(
            features[test_mask]
        )
        assert abs(
            row.accuracy - (probabilities.argmax(axis=1) == labels[test_mask]).mean()
        ) <= max(0.01, 2 / test_mask.sum())
        assert row.gain == pytest.approx(row.accuracy - report["in"].accuracy)

"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions.

Each text is split once and its metrics are computed per row, so no shuffle or Python UDF is needed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.documents import WORD_PATTERN, bind, text_or_empty, unpack_rows, words

WINDOW_WORDS = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]"
ELLIPSES = ("...", "…")

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


class Rule(NamedTuple):
    """Inclusive bounds on a metric, or on its ratio to the metric ``per``. A null metric or ratio passes."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self) -> Column:
        value = (
            F.try_divide(self.measure, self.per) if self.per else F.col(self.measure)
        )
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Load rules from a manually maintained CSV file whose header matches the fields of :class:`Rule`."""
    schema = "name string, measure string, per string, least double, most double"
    rules_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return [Rule(*row) for row in rules_df.collect()]


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return bind(
        bind(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Hash the window starting at each word by recursively doubling the ``width`` that each item covers."""
    if 2 * width > WINDOW_WORDS:
        return items
    pair_hashes = F.zip_with(
        items,
        F.slice(items, width + 1, F.size(items)),
        lambda left, right: F.xxhash64(left, right),
    )
    return bind(pair_hashes, lambda hashes: _window_hashes(hashes, 2 * width))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in duplicate windows, skipping the exact comparison if all hashes are distinct (the common case)."""

    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", F.array(*(tokens[start + offset] for offset in range(WINDOW_WORDS)))
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS), build_window
    )
    has_duplicate_hashes = F.size(F.array_distinct(_window_hashes(tokens))) < F.size(
        tokens
    )
    return F.when(
        (F.size(tokens) > WINDOW_WORDS) & has_duplicate_hashes,
        bind(windows, _count_words_in_duplicate_windows),
    ).otherwise(0)


def _compute_metrics(
    text: Column, language: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    """Return a struct of all metrics that rules can reference."""
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return F.array_contains(
            F.array(
                *(F.btrim(line, F.lit(" \t\r")).endswith(suffix) for suffix in ELLIPSES)
            ),
            True,
        )

    def build_metrics(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        stop_word_count = F.size(
            F.filter(tokens, lambda word: F.lower(word).isin(all_stop_words))
        )
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.when(language.isin(list(stop_words)), stop_word_count),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        F.struct(words(text).alias("words"), lines_with_words.alias("lines")),
        build_metrics,
    )


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    metrics = _compute_metrics(text_or_empty(), language.cast("string"), stop_words)
    # Emit the metrics from a generator so they are computed once, however many rules and filters use them.
    with_metrics = docs.select(F.struct("*").alias("row"), F.inline(F.array(metrics)))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    return with_metrics.withColumn("failed_rules", failed_rules).withColumn(
        "kept", F.size("failed_rules") == 0
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Annotate each row with quality metrics, its ``failed_rules``, and a ``kept`` flag set if no rule failed.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_stop_words``,
    ``n_repeat_words`` (words in eight-word windows that occur more than once) and, for lines containing a word,
    ``n_lines``, ``n_dup_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``. Stop words from all configured
    languages are counted; if ``lang`` is missing, null or not configured, the count is null and its rule passes.

    Null and empty texts have zero counts and fail as too short; long texts are processed in full. Bounds
    are inclusive. Rows are evaluated independently, regardless of id. New columns overwrite existing ones
    with the same name, and empty input returns an empty result.
    """
    evaluated = _apply_rules(docs, rules, stop_words)
    return unpack_rows(
        evaluated, **{name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return _apply_rules(docs, rules, stop_words).filter("kept").select("row.*")

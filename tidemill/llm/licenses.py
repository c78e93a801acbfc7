"""Licence detection by canonical digest: texts are normalised, hashed and joined to the digests of known licences.

Normalisation follows the SPDX matching guidelines. It ignores only case, whitespace, punctuation,
comment markers, list numbers, copyright lines and equivalent spellings. Matching is otherwise exact:
a licence with one word changed is a different licence and is not reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.documents import bind, document_key, doc_id_from_key, text_or_empty
from tidemill.llm.known_licenses import list_license_texts
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize
from tidemill.sources.tables import create_small_dataframe

# Variant -> canonical spelling. Entries are stems so that each covers all forms of a word.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
_YEAR = r"(?:\d{4}|[<\[](?:year|yyyy)[>\]])"
# A wrapped sentence can also start a line with "copyright" or "(c)", so require a copyright symbol or year after it.
_COPYRIGHT = rf"(?:copyright[ \t:]*+(?:\(c\)|©|{_YEAR})|(?<=\()c\)[ \t]*+{_YEAR}|(?<=©|© )(?:copyright|{_YEAR}))"
_COPYRIGHT_LINE = rf"{_COPYRIGHT}.*(?:\n{_NON_ALPHANUMERIC}*+all rights reserved{_NON_ALPHANUMERIC}*+$)?"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]++[^\d\s])"
_IGNORED_LINE_START = (
    rf"(?md)^{_NON_ALPHANUMERIC}*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
)


def normalize_lines(text: Column) -> Column:
    """Normalise text for licence matching, preserving newlines."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(text, _IGNORED_LINE_START, "")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(
        F.regexp_replace(text, f"{_NON_ALPHANUMERIC}+", ""),
        r"(copyright\n?)owner",
        "$1holder",
    )


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))


def _split_match_candidates(canonical: Column) -> Column:
    """Return an array of the full text followed by its distinct paragraphs and lines."""
    paragraphs = F.transform(F.split(canonical, "\n\n"), _remove_newlines)
    return F.array_distinct(
        F.concat(
            F.array(_remove_newlines(canonical)), paragraphs, F.split(canonical, "\n")
        )
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, standard headers and one-line notices as ``license`` and ``text``."""
    return create_small_dataframe(
        spark, list_license_texts(), "license string, text string"
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<license>.txt`` files, such as the SPDX list, into ``license`` and ``text`` columns."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def _build_digest_lookup(known_licenses: DataFrame) -> DataFrame:
    canonical = known_licenses.select(
        "license",
        F.explode(F.array(_remove_newlines(normalize_lines(F.col("text"))))).alias(
            "unit"
        ),
    )
    by_digest = canonical.filter(F.col("unit") != "").groupBy(
        F.sha2("unit", 256).alias("digest")
    )
    return materialize(by_digest.agg(F.collect_set("license").alias("matches")))


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``canonical_sha256``, sorted ``licenses`` and ``is_license_text``.

    ``is_license_text`` is true if the full text matches one of ``known_licenses``, which defaults to the
    built-in licences. A notice inside a longer text is detected if it is a complete paragraph or line.
    Only one row per document and one per match are shuffled. Licences with the same normalised text are
    all reported.

    Null and empty texts match nothing, and long texts are not truncated. Rows with the same id and text
    are deduplicated, and null ids are preserved. Other columns are ignored. Empty input returns no rows.
    """
    digest_lookup = _build_digest_lookup(
        built_in_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    candidates = texts.select(
        "document",
        F.posexplode(
            bind(normalize_lines(F.col("text")), _split_match_candidates)
        ).alias("number", "unit"),
    )
    hashed = candidates.select(
        "document",
        (F.col("number") == 0).alias("entire"),
        F.sha2("unit", 256).alias("digest"),
    )
    is_full_text = F.col("entire")
    has_match = F.col("matches").isNotNull()
    joined = join_lookup(hashed, digest_lookup, "digest", "left").filter(
        is_full_text | has_match
    )
    scan_results = joined.groupBy("document").agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("matches")))).alias(
            "licenses"
        ),
        F.bool_or(is_full_text & has_match).alias("is_license_text"),
    )
    return scan_results.select(
        doc_id_from_key(F.col("document")).alias("doc_id"), *scan_results.columns[1:]
    )

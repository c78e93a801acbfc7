"""Exact and near-duplicate line removal using a partition-based edit distance join (Li et al., 2011).

Each line is indexed by ``max_edits + 1`` segments, so ``max_edits`` edits leave at least one intact.
A line probes the indexes for its own length and slightly shorter lengths with the substrings that
could match such a segment. Adjacent lengths share an index and its segment boundaries, so most of a
line's probes are its own segments.

The index lookup runs on hashes of distinct lines; text is fetched only for lines that share a bucket.
Oversized buckets, such as those caused by templated text, are reindexed with segments fitted to the
positions where their lines differ until they stop shrinking. A second pigeonhole filter then splits
them by character class, and any that are still oversized are compared in tiles of bounded size.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_numpy, to_vectors
from tidemill.llm.arrays import lengths_to_offsets, slice_text_batches
from tidemill.llm.buckets import (
    find_bucket_ends,
    link_buckets,
    bucket_partition_id,
    tile,
)
from tidemill.llm.components import assign_cluster_representatives
from tidemill.llm.documents import (
    WORD_PATTERN,
    bind,
    document_key,
    doc_id_from_key,
    pack_keyed_rows,
    text_or_empty,
    unpack_rows,
)
from tidemill.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    code_points,
    is_within_edit_distance,
)
from tidemill.llm.segments import fit_segment_starts, probes, allowed_shifts
from tidemill.operators.joins import join_lookup
from tidemill.plans.broadcasts import broadcast_if_small
from tidemill.plans.lineage import materialize

BUCKET_CHARS = 4 << 20

# Each line counts as at least this many characters when sizing a bucket, which also bounds its line count.
_MIN_CHARS_PER_LINE = 2048
_LENGTHS_PER_INDEX_AND_EDIT = 4


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _probe_buckets(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return the bucket keys a line probes. The first ``max_edits + 1`` come from its own segments."""
    num_segments = max_edits + 1
    lengths_per_index = _LENGTHS_PER_INDEX_AND_EDIT * max(max_edits, 1)

    def get_base_length(line_length: Column) -> Column:
        """Return the minimum length covered by the index that holds lines of this length."""
        return F.greatest(
            line_length - (line_length - min_length) % lengths_per_index,
            F.lit(min_length),
        )

    def hash_segments(base_length: Column) -> Column:
        segment_length = (base_length / num_segments).cast("int")
        # The first segment cannot shift, nor can the last, which is anchored to the end of the line.
        starts = [
            *(
                (segment_id, segment_id * segment_length)
                for segment_id in range(max_edits)
            ),
            (max_edits, length - segment_length),
        ]
        for segment_id in range(max_edits):
            starts += [
                (segment_id, segment_id * segment_length + shift)
                for shift in allowed_shifts(segment_id, max_edits)
            ]
        return F.array(
            *(
                F.xxhash64(
                    base_length,
                    F.lit(segment_id),
                    line.substr(start + 1, segment_length),
                )
                for segment_id, start in starts
            )
        )

    own_base = get_base_length(length)
    shorter_base = get_base_length(F.greatest(length - max_edits, F.lit(min_length)))
    bucket_keys = F.concat(
        hash_segments(own_base),
        F.when(shorter_base < own_base, hash_segments(shorter_base)).otherwise(
            F.array()
        ),
    )
    return F.when(
        (length >= min_length) & F.lit(max_edits > 0), F.array_distinct(bucket_keys)
    )


def _extract_line_occurrences(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the location (``place``), ``digest``, ``length`` and ``probes`` of each line that contains a word."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    lines = texts.select(
        "document", F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line")
    )
    lines_with_words = lines.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "length", F.length("line")
    )
    return lines_with_words.select(
        F.struct("document", "line_no").alias("place"),
        F.unhex(F.md5("line")).alias("digest"),
        "length",
        _probe_buckets(F.col("line"), F.col("length"), max_edits, min_length).alias(
            "probes"
        ),
    )


def _parts(bucket_chars: int) -> Column:
    """Return an aggregate expression for the number of partitions a bucket needs."""
    num_partitions = F.ceil(
        F.sum(F.greatest("length", F.lit(_MIN_CHARS_PER_LINE))) / bucket_chars
    )
    return F.least(num_partitions, F.count("*")).alias("parts")


def _find_candidate_buckets(entries: DataFrame, bucket_chars: int) -> DataFrame:
    """Materialize the buckets that hold an indexed line and another line, with their partition count (``parts``)."""
    has_candidate_pair = (F.count("*") > 1) & F.bool_or("indexed")
    return materialize(
        entries.groupBy("bucket")
        .agg(has_candidate_pair.alias("met"), _parts(bucket_chars))
        .filter("met")
        .drop("met")
    )


def _join_line_text(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each entry's ``first`` location with the ``text`` of that line."""
    passthrough_cols = [name for name in entries.columns if name != "first"]
    requested_lines = F.collect_list(
        F.struct("first.line_no", *passthrough_cols)
    ).alias("wanted")
    entries_by_doc = materialize(entries.groupBy("first.document").agg(requested_lines))

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("text", lines[entry["line_no"]])
        )

    joined = docs.select(document_key(), "text").join(
        broadcast_if_small(entries_by_doc), "document"
    )
    return joined.select(
        F.inline(bind(_split_lines(F.make_valid_utf8("text")), attach_text))
    ).drop("line_no")


def _fit_bucket_segment_starts(entries: DataFrame, max_edits: int) -> DataFrame:
    """Fit new segment ``starts`` on one partition of each bucket, and materialize the buckets they would shrink."""

    def fit_starts(sample: pa.Table) -> pa.Table:
        starts = fit_segment_starts(set(sample["text"].to_pylist()), max_edits)
        return pa.table(
            {
                "bucket": sample["bucket"][:1],
                "starts": pa.array([starts], pa.list_(pa.int32())),
            }
        )

    samples_by_bucket = (
        entries.filter(bucket_partition_id() == 0)
        .select("bucket", "text")
        .groupBy("bucket")
    )
    return materialize(
        samples_by_bucket.applyInArrow(
            fit_starts, "bucket long, starts array<int>"
        ).dropna()
    )


def _split_by_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket by reindexing and probing its lines with the segments that begin at its ``starts``."""

    @F.arrow_udf("array<long>")
    def hash_probes(texts: pa.Array, starts: pa.Array) -> pa.Array:
        probes_by_line = (
            probes(text.as_py(), segment_starts)
            for text, segment_starts in zip(texts, starts.to_pylist())
        )
        hashes = [
            [
                xxhash.xxh3_64_intdigest(substring.encode(), segment_id)
                for segment_id, substring in line_probes
            ]
            for line_probes in probes_by_line
        ]
        return pa.array(hashes, pa.list_(pa.uint64())).view(pa.list_(pa.int64()))

    probe_rows = entries.select(
        "*", F.posexplode(hash_probes("text", "starts")).alias("number", "probe")
    )
    sub_bucket_cols = {
        "bucket": F.xxhash64("bucket", "probe"),
        "indexed": F.col("indexed") & (F.col("number") <= max_edits),
    }
    return probe_rows.withColumns(sub_bucket_cols).drop("starts", "number", "probe")


def _split_by_character_class(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket by hashing the subsequence of a line that belongs to each character class.

    An edit involves at most two characters, so at least one of ``2 * max_edits + 1`` classes is unchanged.
    Unlike a segment, each class spans the whole line, including the positions where a template varies.
    """
    num_classes = 2 * max_edits + 1

    @F.arrow_udf("array<long>")
    def hash_character_classes(texts: pa.Array) -> pa.Array:
        hashes = np.empty((len(texts), num_classes), np.uint64)
        for row, text in enumerate(texts):
            codes = code_points(text.as_py())
            class_ids = codes % num_classes
            hashes[row] = [
                xxhash.xxh3_64_intdigest(
                    codes[class_ids == class_id].tobytes(), class_id
                )
                for class_id in range(num_classes)
            ]
        return to_vectors(hashes.view(np.int64))

    hashed = entries.withColumn("remainder", F.explode(hash_character_classes("text")))
    return hashed.withColumn("bucket", F.xxhash64("bucket", "remainder")).drop(
        "remainder"
    )


def _split_oversized_buckets(
    entries: DataFrame, max_edits: int, bucket_chars: int
) -> DataFrame:
    """Split buckets with ``parts > 1`` until they stop shrinking. Similar lines still share a bucket afterwards."""

    def recount_partitions(split_entries: DataFrame) -> DataFrame:
        materialized = materialize(
            split_entries.withColumn("parts_before", F.col("parts")).drop("parts")
        )
        return join_lookup(
            materialized, _find_candidate_buckets(materialized, bucket_chars), "bucket"
        )

    entries = materialize(entries.withColumn("parts_before", F.col("parts") + 1))
    finished_dfs = []
    # A bucket is split again only if it shrank, which guarantees termination.
    while not (
        fitted_starts := _fit_bucket_segment_starts(
            entries.filter("parts > 1 AND parts < parts_before"), max_edits
        )
    ).isEmpty():
        finished_dfs.append(join_lookup(entries, fitted_starts, "bucket", "left_anti"))
        entries = materialize(
            recount_partitions(
                _split_by_segments(
                    join_lookup(entries, fitted_starts, "bucket"), max_edits
                )
            )
        )
    entries = reduce(DataFrame.unionByName, finished_dfs, entries)
    split_by_class = recount_partitions(
        _split_by_character_class(entries.filter("parts > 1"), max_edits)
    )
    return entries.filter("parts = 1").unionByName(split_by_class).drop("parts_before")


class _LineMatcher:
    """Match indexed lines to lines of equal or greater length: prefilter by sketch, then verify by edit distance."""

    def __init__(self, entries: pa.Table, max_edits: int):
        self._max_edits = max_edits
        self._texts = entries["text"]
        sort_keys = (find_bucket_ends(entries) << 32) + to_numpy(entries["length"])
        self.reach = np.where(
            to_numpy(entries["indexed"]),
            np.searchsorted(sort_keys, sort_keys + max_edits, "right"),
            0,
        )
        text_batches = (
            batch["text"].to_pylist()
            for batch in slice_text_batches(entries.to_batches())
        )
        self._sketches = np.concatenate(
            [
                bigram_sketches(
                    code_points("".join(texts)),
                    lengths_to_offsets([len(text) for text in texts]),
                )
                for texts in text_batches
            ]
        )

    def _verify(self, *rows: int) -> bool:
        return is_within_edit_distance(
            *(code_points(self._texts[row].as_py()) for row in rows), self._max_edits
        )

    def matching(self, left_rows: np.ndarray, offset: int) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self._sketches[left_rows] ^ self._sketches[left_rows + offset]
        )
        left_rows = left_rows[
            hamming_distances <= SKETCH_BITS_PER_EDIT * self._max_edits
        ]
        return np.array(
            [row for row in left_rows.tolist() if self._verify(row, row + offset)],
            np.int64,
        )


def _link_similar_lines(
    lines: DataFrame, docs: DataFrame, max_edits: int, bucket_chars: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs of distinct lines within ``max_edits``."""
    probe_rows = lines.select(
        "node", "first", "length", F.posexplode("probes").alias("number", "bucket")
    )
    entries = probe_rows.withColumn("indexed", F.col("number") <= max_edits).drop(
        "number"
    )
    candidate_buckets = _find_candidate_buckets(entries, bucket_chars)
    candidates = _join_line_text(
        join_lookup(entries, candidate_buckets, "bucket"), docs
    )
    if not candidate_buckets.filter("parts > 1").isEmpty():
        candidates = _split_oversized_buckets(candidates, max_edits, bucket_chars)
    return link_buckets(
        tile(candidates),
        partial(_LineMatcher, max_edits=max_edits),
        ["length", F.desc("indexed")],
    )


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int, bucket_chars: int
) -> DataFrame:
    """Return the location (``place``) of every line that is not the ``first`` occurrence in its cluster."""
    occurrences = materialize(_extract_line_occurrences(docs, max_edits, min_length))
    distinct_lines = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"),
        F.count("*").alias("copies"),
        *(F.any_value(name).alias(name) for name in ("length", "probes")),
    )
    lines = materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id())
    )
    clusters = assign_cluster_representatives(
        lines.drop("length", "probes"),
        _link_similar_lines(lines, docs, max_edits, bucket_chars),
    )
    clustered_occurrences = join_lookup(
        occurrences.select("digest", "place"),
        clusters.select("digest", "first"),
        "digest",
    )
    return clustered_occurrences.filter(F.col("place") != F.col("first"))


def _rows_with_removals(
    docs: DataFrame, max_edits: int, min_length: int, bucket_chars: int
) -> DataFrame:
    """Return each ``row`` with its deduplicated text (``remaining``) and its ``removed`` lines (null if none)."""
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and below min_length")
    removal = F.struct(
        "place.line_no",
        doc_id_from_key(F.col("first.document")).alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
    )
    duplicates = _find_duplicate_lines(docs, max_edits, min_length, bucket_chars)
    removals = materialize(
        duplicates.groupBy("place.document").agg(
            F.sort_array(F.collect_set(removal)).alias("removed")
        )
    )
    removed = F.col("removed")
    text = F.col("row.text")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
        )
        return F.concat_ws(
            "\n", F.transform(retained_line_nos, lambda line_no: lines[line_no])
        )

    rows = pack_keyed_rows(docs).join(broadcast_if_small(removals), "document", "left")
    return rows.withColumn(
        "remaining",
        F.when(removed.isNull(), text).otherwise(
            bind(_split_lines(text), rebuild_text)
        ),
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    bucket_chars: int = BUCKET_CHARS,
) -> DataFrame:
    """Deduplicate lines, keeping the first by id and line number in each cluster of equal or similar lines.

    Text is split on line feeds. Two lines are similar if both have at least ``min_length`` code points
    and their edit distance is at most ``max_edits``; shorter lines must match exactly. Clustering is
    transitive. Every row is returned with its deduplicated ``text`` and a ``removed_lines`` array holding
    each removed line's zero-based ``line_no`` and the ``first_doc_id`` and ``first_line_no`` of its cluster
    representative. An existing ``removed_lines`` column is replaced; all other columns are preserved.
    ``bucket_chars`` limits task size and does not affect the result.

    Lines without a word are never removed, so null, empty and blank texts are unchanged. Long lines are
    compared in full. Rows with the same id and text count as one document and get identical results.
    Null ids sort last. Empty input returns no rows.
    """
    rows = _rows_with_removals(docs, max_edits, min_length, bucket_chars)
    return unpack_rows(
        rows, text=F.col("remaining"), removed_lines=F.coalesce("removed", F.array())
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, but add no column and drop rows that lose all their words."""
    rows = _rows_with_removals(docs, max_edits, min_length, BUCKET_CHARS)
    return unpack_rows(
        rows.filter(F.col("removed").isNull() | F.col("remaining").rlike(WORD_PATTERN)),
        text=F.col("remaining"),
    )

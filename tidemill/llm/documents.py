"""Shared conventions and helpers for document tables with ``doc_id`` and ``text`` columns.

Null text is treated as empty, and documents with a null id sort last. Rows are identified by both
id and text, so rows with the same id but different text are separate documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = (1 << 63) - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return the ``document`` key, used to sort documents and to join results back to their source rows."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest")
    ).alias("document")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(MAX_DOC_ID))


def storage_order_key() -> Column:
    """Return a sort key that reproduces write order, regardless of how the scan splits or combines files.

    Select it directly from the scan. Rows that are not read from a file sort in partition order.
    """
    file_name = F.input_file_name()
    # Part file numbers are only padded to five digits, so a longer name means a later file.
    return F.struct(
        F.length(file_name).alias("name_length"),
        file_name.alias("name"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any existing columns of the same name."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            original_columns
            | {name.lower(): value.alias(name) for name, value in columns.items()}
        ).values()
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it, even inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

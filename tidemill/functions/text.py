"""Column expressions for tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_at_spaces(line: Column) -> Column:
    """Split a line on every space (U+0020), keeping leading and inner empty tokens but dropping trailing ones.

    An empty line yields one empty token; a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def letter_tokens(text: Column) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )

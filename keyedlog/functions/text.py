"""Text functions: locale-free lower-casing and word tokens.

Words are maximal runs of ASCII letters, digits and underscore; every other
character separates them. Splitting at separator runs gives a leading empty
token when a value starts with a separator and later has a word character, one
empty token for an empty value, and no trailing empty tokens, so a value with
no word character gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a word is made of.
WORD_RUN = "[A-Za-z0-9_]+"
# A value that starts with separators and has a word after them.
LEADING_SEPARATOR = "^[^A-Za-z0-9_]+[A-Za-z0-9_]"


def lower_case(col: Column) -> Column:
    """Lower-case by Unicode full case mapping with no locale.

    Spark maps with the ICU root locale, so U+0130 becomes 'i' + U+0307 and a
    final capital sigma becomes a final small sigma, whatever the host locale.
    """
    return F.lower(col)


def tokenize(col: Column) -> Column:
    """Array of word tokens in order, following the splitting rules above."""
    words = F.regexp_extract_all(col, F.lit(WORD_RUN), 0)
    leading_empty = (col == F.lit("")) | col.rlike(LEADING_SEPARATOR)
    return F.when(leading_empty, F.array_prepend(words, F.lit(""))).otherwise(words)

"""Parsing of colour votes written as ``user,colour`` text.

A vote without a comma is dropped. A vote that holds a comma but no comma
followed by another character (``a,``, ``,``, ``a,,``) cannot be split into a
user and a colour and is invalid, as is a null vote. Otherwise the text is split
at commas without trimming; the first field, lower-cased, is the user and the
second, lower-cased, the colour. Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.text import lower_case

# The colours the vote job counts.
COLOURS = ["green", "blue", "red"]

# A comma with a field after it.
FIELD_AFTER_COMMA = ",[^,]"


def vote_stage(value: Column) -> Column:
    """Where a vote goes: 'invalid', 'no_comma' or 'parsed'."""
    return (
        F.when(value.isNull(), "invalid")
        .when(~value.contains(","), "no_comma")
        .when(~value.rlike(FIELD_AFTER_COMMA), "invalid")
        .otherwise("parsed")
    )


def invalid_reason(value: Column) -> Column:
    """Why a vote is invalid: 'null_value' or 'no_colour_field'; null for other votes."""
    return F.when(value.isNull(), "null_value").when(
        value.contains(",") & ~value.rlike(FIELD_AFTER_COMMA), "no_colour_field"
    )


def classify_votes(votes: DataFrame, colours: list[str] | None = None) -> DataFrame:
    """Add ``stage``, ``user``, ``colour`` and ``clean`` to a vote log."""
    colours = colours or COLOURS
    fields = F.split(F.col("value"), ",", -1)
    staged = votes.withColumn("stage", vote_stage(F.col("value")))
    parsed = F.col("stage") == "parsed"
    return staged.withColumns(
        {
            "user": F.when(parsed, lower_case(F.get(fields, 0))),
            "colour": F.when(parsed, lower_case(F.get(fields, 1))),
        }
    ).withColumn("clean", parsed & F.col("colour").isin(colours))

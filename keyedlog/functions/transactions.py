"""Decoding of account transactions: JSON objects with an amount and an instant.

A transaction is usable when its key is not null and its value is a JSON object
holding ``amount`` and ``time``, with ``time`` an instant text (see
:mod:`keyedlog.functions.times`). Amounts are coerced leniently: integers as
they are, fractional numbers and numeric strings truncated toward zero, true 1,
false 0, and JSON null, other text, objects and arrays 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.times import parse_instant, truncate_to_millis

# A JSON object starts and ends with a brace, allowing JSON white space around it.
OBJECT_START = r"^[ \t\r\n]*\{"
OBJECT_END = r"\}[ \t\r\n]*$"

# Text that counts as a number, and the whole part of one without an exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
WHOLE_PART = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"

# Reasons a transaction is set aside, in the order they are checked.
REJECT_REASONS = ["null_key", "null_value", "bad_json", "missing_amount", "missing_time", "bad_time"]


def json_object(value: Column) -> Column:
    """VARIANT of a value that is one JSON object, else null."""
    is_object_text = value.rlike(OBJECT_START) & value.rlike(OBJECT_END)
    # The parser stops after the first value; inside brackets, anything after it is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
    document = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"d":'), value, F.lit("}"))), "$.d", "variant")
    return F.when(is_object_text & whole, document)


def lenient_long(field: Column) -> Column:
    """BIGINT of a VARIANT field under the lenient amount rules (field must be present)."""
    text = F.try_variant_get(field, "$", "string")
    is_text = F.schema_of_variant(field) == "STRING"
    return F.coalesce(
        F.when(is_text & ~text.rlike(DECIMAL_TEXT), F.lit(0).cast("bigint")),
        F.regexp_extract(text, WHOLE_PART, 1).try_cast("bigint"),
        F.try_variant_get(field, "$", "bigint"),
        F.try_variant_get(field, "$", "double").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )


def string_field(field: Column) -> Column:
    """The text of a VARIANT field that is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def parsed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the JSON document of ``value`` as column ``name``, parsed exactly once per row.

    The document comes out of a one-element generator, so the optimizer cannot
    substitute the parse into each filter or field access that uses it.
    """
    return df.select("*", F.explode(F.array(json_object(value))).alias(name))


def classify_transactions(log: DataFrame) -> DataFrame:
    """Add ``reason`` (null when usable), ``name``, ``amount`` and ``time`` to a transaction log.

    ``time`` is the instant truncated to milliseconds. The JSON is parsed once per row.
    """
    parsed = parsed_once(log, F.col("value"), "_doc")
    fields = parsed.withColumns(
        {
            "_amount": F.try_variant_get("_doc", "$.amount", "variant"),
            "_time_field": F.try_variant_get("_doc", "$.time", "variant"),
            "_name": F.try_variant_get("_doc", "$.name", "variant"),
        }
    )
    instant = parse_instant(F.try_variant_get("_time_field", "$", "string"))
    typed = fields.withColumns(
        {
            "_instant": instant,
            "name": string_field(F.col("_name")),
            "amount": F.when(F.col("_amount").isNotNull(), lenient_long(F.col("_amount"))),
        }
    )
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("_doc").isNull(), "bad_json")
        .when(F.col("_amount").isNull(), "missing_amount")
        .when(F.col("_time_field").isNull(), "missing_time")
        .when(F.col("_instant").isNull(), "bad_time")
    )
    return typed.withColumns(
        {"reason": reason, "time": truncate_to_millis(F.col("_instant"))}
    ).drop("_doc", "_amount", "_time_field", "_name", "_instant")


def wrap_int32(n: Column) -> Column:
    """Reduce a 64-bit integer to 32-bit two's complement, as if every addition wrapped."""
    return (F.pmod(F.pmod(n, F.lit(2**32)) + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def halves(n: Column) -> tuple[Column, Column]:
    """(high, low) 32 bits of a BIGINT, the low half without sign; either half can be summed 2**31 times."""
    return F.shiftright(n, 32), n.bitwiseAND(F.lit(2**32 - 1))


def from_halves(high: Column, low: Column) -> Column:
    """The BIGINT whose high and low halves add up to these sums; null where it needs more than 64 bits."""
    carried = high + F.shiftright(low, 32)
    return F.when(carried.between(-(2**31), 2**31 - 1), F.shiftleft(carried, 32).bitwiseOR(low.bitwiseAND(F.lit(2**32 - 1))))

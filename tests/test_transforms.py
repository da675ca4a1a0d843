"""Generic record transforms with Column expressions, record callables and Python values."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedlog.operators.transforms import filter_records, flat_map_values, map_records, python_values, stage_counts
from tests.logs import make_log


def test_filter_map_and_flat_map(spark):
    log = make_log(spark, [("", "c,red"), ("", "nocomma"), ("x", "Bob,RED")])
    kept = filter_records(log, lambda k, v: v.contains(","))
    rekeyed = map_records(
        kept,
        key=lambda k, v: F.lower(F.get(F.split(v, ","), 0)),
        value=lambda k, v: F.lower(F.get(F.split(v, ","), 1)),
    )
    assert sorted((r["key"], r["value"]) for r in rekeyed.collect()) == [("bob", "red"), ("c", "red")]
    parts = flat_map_values(log, lambda v: F.split(v, ","), name="part").orderBy("offset", "pos")
    assert [(r["key"], r["part"], r["pos"]) for r in parts.collect()] == [
        ("", "c", 0), ("", "red", 1), ("", "nocomma", 0), ("x", "Bob", 0), ("x", "RED", 1)
    ]


def test_python_values_and_stage_counts(spark):
    log = make_log(spark, [("", "abc"), ("", None), ("", "de")])
    lengths = log.select(python_values(len, "long")(F.col("value")).alias("n")).orderBy("n").collect()
    assert [r["n"] for r in lengths] == [None, 2, 3]
    observed, observation = stage_counts(log, "trace", {"null_value": F.col("value").isNull()})
    observed.count()
    assert observation.get == {"records": 3, "null_value": 1}

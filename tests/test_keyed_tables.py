"""Keyed tables: merging, replays, what a version writes and what stays on disk."""

from __future__ import annotations

import os
import tempfile

from keyedlog.sources import tables


def rows_of(table, *args):
    return sorted(tuple(row) for row in table.read(*args).collect())


def layer_rows(spark, table, name):
    return spark.read.parquet(f"{table.path}/layers/{name}").select("key").collect()


def test_versions_and_layers(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    table = tables.KeyedTable(spark, path, "key string, value bigint", ["key"], buckets=4, layers=2)
    assert rows_of(table) == [] and table.note() is None

    def change(version, rows, note=None):
        before = set(os.listdir(f"{path}/layers")) if os.path.exists(f"{path}/layers") else set()
        table.write(version, spark.createDataFrame(rows, "key string, value bigint, deleted boolean"), note)
        return set(os.listdir(f"{path}/layers")) - before

    change(0, [(f"k{i}", i, False) for i in range(50)])
    current = {f"k{i}": i for i in range(50)}
    new = change(1, [("k1", 100, False), ("k2", None, False), ("k3", 0, True), ("new", 7, False), (None, 1, False)], note=[["p", 3]])
    assert len(new) == 1
    assert len(layer_rows(spark, table, new.pop())) == 5
    current |= {"k1": 100, "k2": None, "new": 7, None: 1}
    del current["k3"]
    assert dict(table.read().collect()) == current
    assert table.note() == [["p", 3]]
    # A replay changes nothing, whatever it brings.
    assert change(1, [("k1", -1, False)]) == set()
    assert dict(table.read().collect()) == current
    # The version before can still be read, as a replay needs it.
    assert dict(table.read(1).collect()) == {f"k{i}": i for i in range(50)}
    for version in range(2, 9):
        change(version, [(f"k{i}", version, False) for i in range(10, 14)] + [("k3", version, version % 2 == 0)])
    current |= {f"k{i}": 8 for i in range(10, 14)}
    assert dict(table.read().collect()) == current
    # Layers merge, and those that no version needs any more are gone.
    assert len(os.listdir(f"{path}/layers")) < 9
    found = table.lookup(spark.createDataFrame([("k1",), ("k1",), ("nobody",), ("k3",)], "key string"))
    assert sorted(found.collect()) == [("k1", 100), ("k3", None), ("nobody", None)]


def test_lookup_reads_one_bucket(spark):
    table = tables.KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", "key string, value bigint", ["key"], buckets=16)
    table.write(0, spark.range(500).selectExpr("cast(id as string) as key", "id as value"))
    files = table.read(near=spark.createDataFrame([("77",)], "key string")).inputFiles()
    assert {f.split("table_bucket=")[1].split("/")[0] for f in files} == {files[0].split("table_bucket=")[1].split("/")[0]}
    # What another program left in the folder stays.
    again = tables.KeyedTable(spark, table.path, "key string, value bigint", ["key"])
    again.write(1, spark.createDataFrame([("77", 0)], "key string, value bigint"))
    assert again.read().where("key = '77'").collect() == [("77", 0)]
    assert len(os.listdir(f"{table.path}/layers")) == 2


def test_buckets_are_written_by_many_tasks(spark):
    table = tables.KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", "key string, value bigint", ["key"], buckets=16)
    table.write(0, spark.range(500).selectExpr("cast(id as string) as key", "id as value"))
    assert len({os.path.basename(f).split("-")[1] for f in table.read().inputFiles()}) > 4

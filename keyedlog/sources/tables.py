"""Keyed tables that runs and micro-batches keep current, one version each.

Rows lie in buckets by a hash of their key. A version writes only the rows it changes, as a new layer of
their buckets. A bucket with too many layers is merged into one, so a table that allows a
single layer always holds one current row per key. A version is a small file that lists each
bucket's layers. It appears at once, after all of its data, and is never changed: a replayed
micro-batch finds its version there and leaves the table as it is, and one that was interrupted starts
again from the version before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.sources import files

Layers = dict[int, list[str]]
# Columns beside the table's own.
BUCKET, LAYER = "table_bucket", "table_layer"


class KeyedTable:
    """One row per key; ``schema`` is the DDL of its columns, ``keys`` among them.

    ``buckets`` (by default the number of shuffle partitions) is fixed by the first version. ``layers`` is how many
    a bucket may have.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int | None = None, layers: int = 8) -> None:
        self.spark, self.path, self.keys, self.layers = spark, path, keys, layers
        self.columns = spark.createDataFrame([], schema).columns
        self.schema = f"{schema}, deleted boolean"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._made: list[str] = []

    def versions(self) -> list[int]:
        found = files.names(self.spark, f"{self.path}/versions")
        return sorted(int(name.removesuffix(".json")) for name in found if name.endswith(".json"))

    def _version(self, before: int | None) -> dict:
        numbers = [n for n in self.versions() if before is None or n < before]
        if not numbers:
            return {"buckets": self.buckets, "layers": {}, "note": None}
        return json.loads(files.read_text(self.spark, f"{self.path}/versions/{numbers[-1]}.json"))

    def note(self, before: int | None = None):
        """What was noted with the last version (before ``before``)."""
        return self._version(before)["note"]

    def bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.hash(*self.keys), F.lit(buckets)).alias(BUCKET)

    def _layer(self, name: str, buckets: list[int]) -> DataFrame:
        folder = f"{self.path}/layers/{name}"
        reader = self.spark.read.schema(f"{self.schema}, {BUCKET} int").option("basePath", folder)
        return reader.parquet(*(f"{folder}/{BUCKET}={bucket}" for bucket in buckets))

    def _merged(self, layers: Layers) -> DataFrame:
        """The current rows of some buckets."""
        by_name: dict[tuple[bool, str], list[int]] = {}
        for bucket, names in layers.items():
            for name in names:
                by_name.setdefault((len(names) > 1, name), []).append(bucket)
        order = sorted(by_name, key=lambda at: int(at[1].split("-")[0]))
        single = [self._layer(name, by_name[several, name]) for several, name in order if not several]
        stacked = [self._layer(name, by_name[several, name]).withColumn(LAYER, F.lit(i)) for i, (several, name) in enumerate(order) if several]
        found = self.spark.createDataFrame([], f"{self.schema}, {BUCKET} int")
        for rows in single:
            found = found.unionByName(rows)
        if stacked:
            rows = stacked[0]
            for more in stacked[1:]:
                rows = rows.unionByName(more)
            rest = [c for c in found.columns if c not in self.keys]
            latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), LAYER).alias("latest"))
            found = found.unionByName(latest.select(*self.keys, "latest.*"))
        return found.where("not deleted")

    def read(self, before: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """All current rows, as of the last version or of the last one before ``before``.

        With ``near``, only the buckets that its keys fall into are read.
        """
        version = self._version(before)
        layers = {int(bucket): names for bucket, names in version["layers"].items()}
        if near is not None and layers:
            wanted = {row[0] for row in near.select(self.bucket(version["buckets"])).distinct().collect()}
            layers = {bucket: names for bucket, names in layers.items() if bucket in wanted}
        return self._merged(layers).select(*self.columns)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """``wanted``, a few keys, with their current rows; columns of keys without one are null."""
        # The few keys are sent to the store's rows, so that only theirs are joined.
        found = self.read(near=wanted).join(F.broadcast(wanted), self.keys, "left_semi")
        return found.join(wanted.distinct(), self.keys, "right").select(*self.columns)

    def write(self, version: int, changes: DataFrame, note=None) -> None:
        """Make ``version`` of the version before and the rows of ``changes``; those with ``deleted`` go.

        ``changes`` has each key once at most. ``note`` is kept with the version. A version that exists already stays.
        """
        if version in self.versions():
            return
        last = self._version(version)
        layers: Layers = {int(bucket): names for bucket, names in last["layers"].items()}
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        rows = changes.select(*self.columns, "deleted", self.bucket(last["buckets"]))
        name, touched = self._write_layer(version, rows)
        layers |= {bucket: [*layers.get(bucket, []), name] for bucket in touched}
        full = {bucket: names for bucket, names in layers.items() if len(names) > self.layers}
        if full:
            name, filled = self._write_layer(version, self._merged(full))
            layers |= {bucket: [name] if bucket in filled else [] for bucket in full}
        text = json.dumps({"buckets": last["buckets"], "layers": {b: n for b, n in sorted(layers.items()) if n}, "note": note})
        files.write_once(self.spark, f"{self.path}/versions/{version}.json", text)
        self._remove_unused(version)

    def _write_layer(self, version: int, rows: DataFrame) -> tuple[str, set[int]]:
        """Write rows as a new layer; its name and buckets."""
        name = f"{version}-{uuid.uuid4().hex[:8]}"
        self._made.append(name)
        folder = f"{self.path}/layers/{name}"
        # With their number stated, adaptive execution doesn't leave all buckets to one task.
        rows.repartition(self.buckets, BUCKET).write.partitionBy(BUCKET).parquet(folder)
        found = files.names(self.spark, folder)
        return name, {int(part.removeprefix(f"{BUCKET}=")) for part in found if part.startswith(f"{BUCKET}=")}

    def _remove_unused(self, version: int) -> None:
        """Remove this run's layers that neither ``version`` nor the one before needs."""
        used = {name for before in (version, version + 1) for names in self._version(before)["layers"].values() for name in names}
        for name in [name for name in self._made if name not in used]:
            files.remove_folder(self.spark, f"{self.path}/layers/{name}")
            self._made.remove(name)

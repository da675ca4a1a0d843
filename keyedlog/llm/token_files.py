"""Token ids of a corpus as ORC files that can be read by stripe and searched by document.

Each row is one document: doc_id, its token ids and their checksum. ORC stores the ids as
run-length encoded integers and keeps row indexes and a Bloom filter on doc_id, so a
lookup of documents skips the stripes and row groups without them, and large files are read by many tasks.
Files are in ascending doc_id order: the first file holds the smallest ids.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyedlog.llm.words import in_chunks, split_words, utf8
from keyedlog.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1000
# Encoded pieces that a task remembers before it starts afresh.
KNOWN_PIECES = 1_500_000

# A space before one of these bytes may belong to a run of white space.
_UNSAFE = np.zeros(256, dtype=bool)
_UNSAFE[[*range(0, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_ALL = np.ones(256, dtype=bool)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?\n")] = True


class PieceEncoder:
    """Encodes texts by their distinct pieces.

    Byte-level BPE of this kind cuts a text before any space that precedes a word and between a letter and a
    punctuation mark, and encodes what lies between two cuts on its own. Each different piece is therefore encoded once and its
    ids are reused wherever it occurs.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids, self.ends = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.place = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, bounds of each text's ids)."""
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.flatnonzero((data[:-1] == 32) & ~_UNSAFE[data[1:]])
        stop = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        first = np.zeros(len(data), bool)
        for at in (cut, stop, offsets[:-1][np.diff(offsets) > 0]):
            first[at] = True
        starts = np.flatnonzero(first)
        ends = np.r_[starts[1:], len(data)]
        whole = split_words(texts, _ALL, lower=False)
        hashes = whole.of_bytes(starts, ends)
        number, distinct = pd.factorize(hashes)
        first = np.full(len(distinct), len(hashes))
        first[number[::-1]] = np.arange(len(hashes))[::-1]
        at = self._known(distinct, starts[first], ends[first], data)
        begin, n = self.ends[at], self.ends[at + 1] - self.ends[at]
        n, begin = n[number], begin[number]
        total = np.r_[0, np.cumsum(n)]
        ids = self.ids[np.arange(total[-1]) - np.repeat(total[:-1], n) + np.repeat(begin, n)]
        return ids, total[np.searchsorted(starts, offsets)]

    def _known(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The place of each piece in the memory, after encoding those not yet in it."""
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool) if not len(self.keys) else self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            raw = data.tobytes()
            pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            more = np.fromiter((i for ids in found for i in ids), np.uint32)
            places = np.arange(new.sum()) + len(self.ends) - 1
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)]
            self.ids = np.r_[self.ids, more]
            all_keys = np.r_[self.keys, keys[new]]
            order = np.argsort(all_keys, kind="stable")
            self.keys, self.place = all_keys[order], np.r_[self.place, places][order]
            at = np.searchsorted(self.keys, keys)
        return self.place[at]


@functools.lru_cache(maxsize=1)
def _shared_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(path)


def _encoder(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, tokens, tokens_crc32) from rows (doc_id, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(path)
        for batch in batches:
            for part in in_chunks(batch):
                ids, bounds = encoder.encode(part.column(1))
                rows = part.num_rows
                with_end = np.full(len(ids) + rows, END_ID, np.uint32)
                keep = np.ones(len(with_end), bool)
                ends = bounds + np.arange(rows + 1)
                keep[ends[1:] - 1] = False
                with_end[keep] = ids
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(with_end.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["doc_id", "tokens"])

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``docs(doc_id, text, ...)`` as ORC files under ``path``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library. Every document
    ends with id 0. A null text is empty and has that id alone. Rows without a doc_id come
    first, and rows with the same one are ordered by a hash of their text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("turn", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "turn").sortWithinPartitions("doc_id", "turn").select("doc_id", "text")
    (
        ordered.mapInArrow(_encoder(tokenizer), "doc_id long, tokens array<int>")
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.compress", "zstd")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows (doc_id, tokens) of files written by ``write_tokens``."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (file, block, place, doc_id, n_tokens, ids_crc32) from rows (file, block, place, doc_id, tokens)."""
    for batch in batches:
        tokens = batch.column(4)
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        raw = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), dtype="<i4").tobytes())
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
            ["file", "block", "place", "doc_id", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the corpus: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Files follow one another by name, so a
    sum per file gives each its start, and counting goes on inside every file on its own.
    """
    # Rows keep their order in a file: by the block that a task read, then as it read them.
    place = [F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), F.monotonically_increasing_id().alias("place")]
    stored = read_tokens(spark, path).select(*place, "doc_id", "tokens")
    rows = stored.mapInArrow(_checksums, "file string, block long, place long, doc_id long, n_tokens long, ids_crc32 long")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files in a new folder of the shared storage and index them."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return token_index(docs.sparkSession, path)

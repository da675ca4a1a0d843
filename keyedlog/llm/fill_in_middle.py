"""Rearrange documents for fill-in-the-middle training, and restore them exactly.

A document is cut into prefix, middle and suffix at two places that its id decides. A sentinel is put
before each part in one byte buffer, and neighbouring parts change places by rotation, in place: both parts are
reversed, then the stretch that holds them. A rotation has an inverse, so the text comes back from
the rearranged one alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.llm.words import in_chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
# Bytes that are no text in UTF-8 survive the round trip as units of their own.
ODD_BYTES = "surrogateescape"


def rotate(buffer: bytearray, first: int, second: int, end: int) -> None:
    """Exchange ``buffer[first:second]`` and ``buffer[second:end]`` in place by three reversals."""
    for start, stop in ((first, second), (second, end), (first, end)):
        part = memoryview(buffer)[start:stop]
        part[:] = bytes(part[::-1])
        part.release()


def cut(text: str, first: int, second: int, suffix_first: bool) -> bytearray:
    """``text`` cut after ``first`` and ``second`` code points, as prefix, suffix, middle or suffix, prefix, middle."""
    buffer = bytearray(text.encode(errors=ODD_BYTES))
    one = first if len(buffer) == len(text) else len(text[:first].encode(errors=ODD_BYTES))
    two = second if len(buffer) == len(text) else one + len(text[first:second].encode(errors=ODD_BYTES))
    for place, sentinel in ((two, SUFFIX), (one, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    one, two = one + len(PREFIX), two + len(PREFIX) + len(MIDDLE)
    rotate(buffer, one, two, len(buffer))
    if suffix_first:
        rotate(buffer, 0, one, one + len(buffer) - two)
    return buffer


def join(output: bytes, form: str) -> bytearray:
    """The text that :func:`cut` made ``output`` from."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    middle = buffer.find(MIDDLE)
    if form == "spm":
        prefix = buffer.find(PREFIX)
        rotate(buffer, 0, prefix, middle)
        one = middle - prefix
    else:
        one = buffer.find(SUFFIX)
    two = one + len(buffer) - middle
    rotate(buffer, one, middle, len(buffer))
    for place, sentinel in ((two, SUFFIX), (one, MIDDLE), (0, PREFIX)):
        del buffer[place : place + len(sentinel)]
    return buffer


def _rearranged(doc_id: int | None, raw: bytes, seed: int, share: int, suffix_first: int) -> tuple:
    text = raw.decode(errors=ODD_BYTES)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in raw for s in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= share:
        return doc_id, len(text), "plain", None, None, raw
    first, second = sorted(d % (len(text) + 1) for d in draws[:2])
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    return doc_id, len(text), form, first, second - first, bytes(cut(text, first, second, form == "spm"))


def _text(column: pa.Array) -> pa.Array:
    """A binary column as text, its bytes unchanged."""
    return pa.Array.from_buffers(pa.large_string(), len(column), column.buffers(), column.null_count, column.offset)


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` rearranged as ``output``, with its ``form`` and the code points of its parts.

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent of them as spm (suffix,
    prefix, middle), the others as psm (prefix, suffix, middle). The rest stay plain, and so do empty texts
    and texts that hold a sentinel. Null texts are empty. Rows with one doc_id, or none, are cut by
    the same draws; repeated rows give equal ones. Other columns are left out.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                ids, texts = part.column(0).to_pylist(), part.column(1).cast(pa.large_binary())
                rows = [_rearranged(i, t.as_py(), seed, share, suffix_first) for i, t in zip(ids, texts, strict=True)]
                *columns, output = zip(*rows, strict=True)
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*arrays, _text(pa.array(output, pa.large_binary())).cast(pa.string())], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(rearrange, SCHEMA)


def restore(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the exact text that each row's ``output`` and ``form`` came from."""
    schema = T.StructType([*rearranged.schema.fields, T.StructField("restored", T.StringType())])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "output"):
                outputs = part.column("output").cast(pa.large_binary())
                texts = [bytes(join(o.as_py(), f)) for o, f in zip(outputs, part.column("form").to_pylist(), strict=True)]
                restored = _text(pa.array(texts, pa.large_binary())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, restored], [*part.schema.names, "restored"])

    return rearranged.mapInArrow(rebuild, schema)

"""Token files: ids equal to encoding each whole text, exact round trip, starts in order."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc

from keyedlog.llm import token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER)
TEXTS = [
    "Plain words, and  two spaces.", " leading", "trailing ", "   ", "\n\n new\n line\t tab   hard 　 wide",
    "don't we'll I'd 've 's", "été à  la plage 12 345", "", None, "日本語 テスト 🙂 🙂", "a\r\n b\x1c c", "x" * 5000, "of the of the " * 3000,
    "Stop.Go, now;\nthen: a!? b.\n\nC ...d' x's,y.z\n \n e.g. No.5 a\u00a0b, c\n\n\n", "a,<|endoftext|>.b", "<|endoftext|> inside <|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    encoder = token_files.PieceEncoder(PATH)
    for texts in (TEXTS, TEXTS[::-1]):
        ids, bounds = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip_and_starts(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)], "clash") for i in range(100)] + [(None, "no id", "c"), (3, "again", "c"), (3, "again", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    path = str(tmp_path / "out")
    token_files.write_tokens(docs, path, PATH)
    stored = sorted((r.doc_id or -1, r.tokens) for r in token_files.read_tokens(spark, path).collect())
    whole = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
    assert stored == sorted((i or -1, whole(t)) for i, t, _ in rows)
    index = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1].tolist()]
    sums = {(i, zlib.crc32(np.array(whole(t), "<u4").tobytes())) for i, t, _ in rows}
    assert {(r.doc_id, r.ids_crc32) for r in index} == sums


def test_starts_point_at_each_documents_own_ids(spark, tmp_path):
    """Also where many rows share an id."""
    docs = spark.createDataFrame([(i % 5, "word " * (i * 7 % 50)) for i in range(200)], "doc_id long, text string")
    path = tmp_path / "out"
    token_files.write_tokens(docs, str(path), PATH)
    files = sorted(path.glob("*.orc"))
    stored = np.array([i for file in files for ids in orc.read_table(file)["tokens"].to_pylist() for i in ids], "<u4")
    index = token_files.token_index(spark, str(path)).collect()
    assert len(index) == 200 and sum(row.n_tokens for row in index) == len(stored)
    assert all(zlib.crc32(stored[row.start : row.start + row.n_tokens].tobytes()) == row.ids_crc32 for row in index)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "none"), PATH)
    assert token_files.token_index(spark, str(tmp_path / "none")).count() == 0

"""Token files and packed sequences against ids that the tokenizers library gives for whole texts."""

from __future__ import annotations

import os
import struct
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import packing, token_files, tokens


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for i, text in texts.items()}
    return {i: struct.pack(f"<{len(x)}I", *x) for i, x in found.items()}


@pytest.mark.parametrize("together", [1, 100, 1 << 24])
def test_columns_are_encoded_like_whole_texts(texts, monkeypatch, together):
    monkeypatch.setattr(tokens, "TOGETHER_BYTES", together)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole, encoder = Tokenizer.from_str(definition), tokens.Encoder(definition)
    odd = [None, "", " ", "a", " a", "a ", "a  b", "a\tb c", "x \n y", "end\n", "\nnew line", "it's don't", "naïve, 日本 語。",
           "one two", *(f"one {token} two" for token in encoder.added), "word " * 5000]
    for column in ([], odd, odd[::-1], list(texts.values())):
        expected = [whole.encode(text or "", add_special_tokens=False).ids for text in column]
        found = encoder.encode_all(pa.array(["cut off", *column], pa.string()).slice(1))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


@pytest.mark.parametrize("by_bit", [False, True])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 1000])
def test_blocks_round_trip(by_bit, count):
    values = np.random.default_rng(1).integers(0, 1 << 32, count, dtype=np.uint32)
    data = token_files.pack_ids(values, block_ids=100, by_bit=by_bit)
    assert (token_files.unpack_ids(data) == values).all()
    assert (token_files.unpack_ids(data, 95, 310) == values[95:310]).all()


def test_token_files_hold_all_documents_in_order(spark, docs, no_docs, ids):
    folder = tempfile.mkdtemp(prefix="tokens-")
    token_files.write_token_files(docs, f"{folder}/files")
    start, expected = 0, {}
    for i in sorted(ids):
        expected[i] = (start, ids[i])
        start += len(ids[i]) // 4
    got = token_files.read_token_files(spark, f"{folder}/files").collect()
    assert {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in got} == expected
    token_files.write_token_files(no_docs, f"{folder}/none")
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_packing_covers_every_token_once_without_padding(docs, no_docs, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, size=256).collect():
        assert r["doc_tokens"] * 4 == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: b"".join(part for _, part in sorted(found)) for i, found in pieces.items()} == ids
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256 and ends & (ends - 1) == 0
    assert packing.pack_documents(no_docs).count() == 0


def test_texts_under_one_id_are_spread_over_tasks(spark):
    rows = [(None if i % 3 else 5, f"text {i}") for i in range(900)] + [(i, "x") for i in range(9)]
    folder, merging = f"{tempfile.mkdtemp(prefix='tokens-')}/files", "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    finally:
        spark.conf.set(merging, before)
    assert spark.read.parquet(folder).where("exists(doc_ids, id -> id is null)").select("shard").distinct().count() > 2
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    order = [r["doc_id"] for r in found]
    assert order == sorted([i for i, _ in rows], key=lambda i: (i is not None, i))
    ends = [r["start"] + len(r["ids"]) // 4 for r in found]
    assert [r["start"] for r in found] == [0, *ends[:-1]]

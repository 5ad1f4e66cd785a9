"""Token alignment against a walk along both token lists, byte by byte. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from shelfwise.llm import alignment, queries

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")


@pytest.fixture(scope="module")
def tokens():
    """Both tokenizers' ``(id, bytes)`` of a text that begins with a space, by the libraries alone."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    byte_of = {}  # of each letter in the first vocabulary
    for point in [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]:
        byte_of |= zip(split(chr(point))[0][0], chr(point).encode(), strict=True)

    def tokenize(text: str):
        encoded = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens, strict=True)]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        return a, b
    return tokenize


def _walk(text, tokenize):
    """Ids of the groups, and all links, of one text; nothing if a tokenizer can't spell it."""
    if not text:
        return [], []
    sides = tokenize(text)
    if any(b"".join(part for _, part in side) != f" {text}".encode() for side in sides):
        return [], []
    owners = [[(place, i) for place, (i, part) in enumerate(side) for _ in part] for side in sides]
    links = list(dict.fromkeys(zip(*owners, strict=True)))
    ends = [set(), set()]
    for side, found in zip(sides, ends, strict=True):
        at = 0
        for _, part in side:
            at += len(part)
            found.add(at)
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append([[i for _, i in dict.fromkeys(owner[start:end])] for owner in owners])
        start = end
    return groups, [(a[1], b[1]) for a, b in links]


def _expected(texts, tokenize):
    walked = {i: _walk(text, tokenize) for i, text in texts.items()}
    counts = Counter(pair for _, links in walked.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    rows = {}
    for i, (groups, links) in walked.items():
        digest = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows[i] = (*(sum(len(group[side]) for group in groups) for side in (0, 1)), len(groups), len(links),
                   hashlib.sha256(digest.encode()).hexdigest() if groups else "",
                   sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links))
    return rows


def test_alignment(docs, no_docs, texts, tokens, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 5000)  # many chunks
    got = {r["doc_id"]: tuple(r[name] for name in FIELDS) for r in alignment.align_tokenizers(docs).collect()}
    assert got == _expected(texts, tokens)
    assert got[100] == got[101] == (0, 0, 0, 0, "", 0, 0) and got[111][0] > 0
    assert alignment.align_tokenizers(no_docs).count() == 0


def test_odd_texts(spark, tokens):
    odd = {1: "a ▁ b", 2: " two  spaces ", 3: "<s> </s> <unk> <|endoftext|>", 4: "tab\tnul\x00 x", 5: "Ärger, naïve", 6: "x" * 5000}
    rows = [(i, text) for i, text in odd.items()] + [(None, "a b"), (7, "a b"), (7, "a b")]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    expected = _expected(odd | {i: "a b" for i in (7, 8, 9)}, tokens)
    assert {r["doc_id"]: tuple(r[name] for name in FIELDS) for r in found if r["doc_id"] in odd} == {i: expected[i] for i in odd}
    assert expected[1][0] == 0  # this sign stands for a space in one vocabulary, so it can't be spelled


def test_query_over_a_table(spark, docs, tmp_path, texts, tokens):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path))
    assert {r["doc_id"]: tuple(r[name] for name in FIELDS) for r in found.collect()} == _expected(texts, tokens)

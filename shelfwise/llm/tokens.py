"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Recent words kept in memory, up to twice as many, and half of that in parts of words.
MAX_WORDS = 350_000
#: Texts are cut into words together until they have this many bytes.
TOGETHER_BYTES = 1 << 24

# One run of Latin letters and then one of ASCII punctuation: two units of the tokenizer's own
# splitting rule. The apostrophe is left out, as that rule joins it to some letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, int]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: byte for byte in shown} | {byte: 256 + i for i, byte in enumerate(hidden)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Most words of a corpus return again and again, while merging their letters is nearly all of
    a tokenizer's work. With a byte-level BPE file, whose units never span a single space between
    two words, each word is therefore encoded once and looked up afterwards. Texts with runs of
    white space, or with the spelling of an added token, and all texts of other kinds of
    tokenizers, go to the library as a whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the parallelism
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (spec["model"].get("type") == "BPE" and not spec.get("normalizer")
                        and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec["model"].get("dropout"))
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.space = chr(self.letters[32])
        self.words = _Cache(self._word, MAX_WORDS)
        self.units = _Cache(self._unit, MAX_WORDS // 2)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(token in text for token in self.added):
            return self._whole(text)
        first, *others = text.split(" ")
        try:
            return b"".join([self._whole(first), *map(self.words.__getitem__, others)])
        except _Spaces:
            return self._whole(text)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in a column. Words that its texts share are looked up only once."""
        if not self.by_word:
            yield from (self._whole(text) if text else b"" for text in texts.to_pylist())
            return
        texts = texts.fill_null("")
        before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER_BYTES
        ends = [*(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
        for start, end in zip([0, *ends], ends, strict=False):
            yield from self._encode_together(texts.slice(start, end - start))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        known, spaced = [], np.zeros(len(words.dictionary), bool)
        for place, word in enumerate(words.dictionary.to_pylist()):
            try:
                known.append(self.words[word])
            except _Spaces:
                known.append(b"")
                spaced[place] = True
        # Taking every word's ids in turn puts them next to each other in one buffer.
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        data, ends = memoryview(ids.buffers()[2] or b""), np.frombuffer(ids.buffers()[1], np.int64)
        spaces = np.concatenate([[0], np.cumsum(spaced[words.indices.to_numpy()])])
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        whole = spaces[edges[1:]] > spaces[np.minimum(edges[:-1] + 1, edges[1:])]
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for place, (first, last) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            if whole[place]:
                yield self._whole(texts[place].as_py())
            else:  # the first word has no space before it
                start = words.dictionary[words.indices[first].as_py()].as_py()
                yield self._whole(start) + data[ends[first + 1]:ends[last]]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str, lead: str = " ") -> bytes:
        if plain := _PLAIN(word):
            letters, marks = plain.groups()
            units = self.units[lead + letters]
            return units + self.units[marks] if marks else units
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaces
        before, newline, after = word.partition("\n")
        if newline and not before[-1].isspace() and not after[0].isspace():
            return self._word(before, lead) + self.units["\n"] + self._word(after, "")
        return self._whole(lead + word)

    def _unit(self, unit: str) -> bytes:
        if unit.isascii() and unit.isprintable():
            shown = unit.replace(" ", self.space)
        else:
            shown = unit.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.tokenize(shown)]
        return pack(f"<{len(ids)}I", *ids)


class _Spaces(Exception):
    """The text has white space beside a single space, so its words can't be cut apart."""


class _Cache(dict):
    """Recent results of ``make``. When full, it hands its entries on and starts anew; those that
    are asked for again come back, so frequent words stay and memory is bounded."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make = make
        self.limit = limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this Python process; tasks that follow each other share its words."""
    return Encoder(definition)


def ship_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text, sent to every executor; a file of a few megabytes.

    ``path`` is read where the Spark application runs and defaults to ``byte_bpe_50k.json`` in the
    folder named by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())

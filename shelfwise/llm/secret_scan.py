"""Secret scanning that links the parts of multipart credentials.

Some strings are secrets by themselves: an assigned password, an access key, a long hex string.
Others mean nothing alone: a user id, a random-looking string, a server address. Together, close to
each other, they open a door. So weak parts are reported only where they complete each other: a
secret part with an identifier, or a secret part with an endpoint and an identifier or assignment.

A scope is a run of lines without an empty line between them. Within a scope the parts are joined
by interval: each secret part with the identifiers and endpoints that begin or end at most
``REACH`` characters away. Parts never belong to two documents, so no rows are shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.texts import map_texts, small_batches

#: The order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "credential", "endpoint")
BASE_KINDS = KINDS[:3]
REACH = 200

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Weak parts. An identifier or endpoint is rare, so random strings are only looked for in texts with one.
# A user name may also stand before the password in an address.
_IDENTIFIER = re.compile(
    r"\b(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?(?:key_?)?id)[\"']?"
    r"\x20{0,4}[:=]\x20{0,4}[\"']?([A-Za-z0-9@._-]{3,})", re.ASCII | re.IGNORECASE)
_LOGIN = re.compile(r"://([A-Za-z0-9._-]{2,}):[^\s/@:]+@", re.ASCII)
_ENDPOINT = re.compile(
    r"\b(?:https?|ftp|s3|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>|]{4,}",
    re.ASCII)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def base_spans(text: str) -> list[Span]:
    """Secrets that stand by themselves, by start and kind; positions are code points."""
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _looks_random(word: str) -> bool:
    """At least two digits, capitals and small letters each: no word of a language has that."""
    digits, upper = sum(map(str.isdigit, word)), sum(map(str.isupper, word))
    return digits >= 2 and upper >= 2 and sum(map(str.islower, word)) >= 2


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts of credentials that complete each other within a scope."""
    identifiers = [Span(m.start(1), 3, m.end(1)) for m in _IDENTIFIER.finditer(text)]
    endpoints = []
    if "://" in text:
        endpoints = [Span(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
        identifiers = sorted({*identifiers, *(Span(m.start(1), 3, m.end(1)) for m in _LOGIN.finditer(text))})
    keys = [span for span in base if span.kind == 1]
    if not (identifiers or endpoints or keys):
        return []
    breaks = [m.start() for m in _SCOPE_END.finditer(text)]
    # An address may hold a secret, so it doesn't hide one.
    taken = sorted(base + identifiers)
    ends = list(accumulate((span.end for span in taken), max))
    secrets = [span for span in base if span.kind != 1]
    # Whole words are matched, however long; how near they are is for the join to say.
    for match in _RANDOM.finditer(text):
        span = Span(match.start(), 4, match.end())
        if _looks_random(match[0]) and not _overlaps(span, taken, ends):
            secrets.append(span)
    return _join(sorted(secrets), identifiers, endpoints, keys, breaks)


def _overlaps(span: Span, taken: list[Span], ends: list[int]) -> bool:
    """Whether any taken span overlaps this one; ``ends`` has the furthest end up to each of them."""
    before = bisect_left(taken, (span.end,))
    return before > 0 and ends[before - 1] > span.start


def _join(secrets: list[Span], identifiers: list[Span], endpoints: list[Span], keys: list[Span],
          breaks: list[int]) -> list[Span]:
    found: set[Span] = set()
    for secret in secrets:
        scope = bisect_right(breaks, secret.start)

        def near(parts: list[Span], secret=secret, scope=scope) -> list[Span]:
            # Parts of a kind never overlap, so they are in order of their ends too.
            first = bisect_left(parts, secret.start - REACH, key=lambda part: part.end)
            last = bisect_left(parts, (secret.end + REACH + 1,))
            return [part for part in parts[first:last] if bisect_right(breaks, part.start) == scope]

        names, places, owners = near(identifiers), near(endpoints), near(keys)
        complete = bool(names or owners) if secret.kind == 4 else bool(names or places)
        if complete:
            found.update(names, places, [secret])
    return sorted(span for span in found if span.kind > 2)


def all_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Base spans and, with them, the linked parts; both by start, then kind. Null has none."""
    base = base_spans(text or "")
    return base, sorted(base + linked_spans(text or "", base))


def _worker() -> Callable[[str | None], tuple]:
    def scan(text: str | None) -> tuple:
        base, spans = all_spans(text)
        counts = [sum(span.kind == kind for span in base) for kind in range(3)]
        return (*counts, ",".join(map(str, base)), ",".join(map(str, spans)))
    return scan


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document the numbers of base secrets and the places of all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_spans, spans``. A span reads
    ``kind:start:end``; spans are sorted by start, then kind, and joined by commas. Null and empty
    texts have none. Whole texts are read, repeated rows are scanned alike, and an empty table gives none.
    """
    return map_texts(docs, _worker, "n_assign long, n_access long, n_hex long, base_spans string, spans string")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the name of the first. All rows and columns
    stay; endpoints stay readable but for the secrets in them, as an address alone opens nothing.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [mask(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def mask(text: str | None) -> str | None:
    if not text:
        return text
    parts, end = [], 0
    for span in all_spans(text)[1]:
        if KINDS[span.kind] == "endpoint":
            continue
        if span.start >= end:
            parts += [text[end:span.start], f"<{KINDS[span.kind]}>"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]]) if parts else text

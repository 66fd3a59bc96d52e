"""Secrets in texts: credentials that stand alone, and credentials made of several parts.

Some strings are secrets by their form: assignments to a password or key name,
cloud access identifiers and long hexadecimal runs. Others, such as a mixed
run of letters and digits or the address of a service, mean little alone.
These weak candidates are joined by position with the access identifiers of the
same text, and reported only within the scope of one: an identifier with a
secret beside it, and the endpoints near such a pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCOPE_CHARS = 400

ASSIGN, ACCESS, HEX, LINKED, ENDPOINT = KINDS = ("assign", "access", "hex", "linked", "endpoint")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Weak candidates: a base64-like run of a key's length, and a URL or host with a port.
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,88}={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"""https?://[^\s"'<>]+|(?<![\w.-])(?:[a-z0-9-]+\.)+[a-z]{2,}:[0-9]{2,5}(?![0-9])""")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Secrets by form alone, in order of start and kind."""
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _in_scope(candidates: list[Span], anchors: list[Span], scope: int) -> list[Span]:
    """Candidates that begin at most `scope` characters from an anchor: an interval join over sorted starts."""
    if not candidates or not anchors:
        return []
    starts = np.sort([a.start for a in anchors])
    at = np.array([c.start for c in candidates])
    near = np.searchsorted(starts, at + scope, side="right") > np.searchsorted(starts, at - scope)
    return [c for c, yes in zip(candidates, near) if yes]


def linked_spans(text: str, base: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak candidates whose complementary parts stand within `scope` characters.

    A mixed run counts beside an access identifier; an endpoint counts beside
    an identifier that has a secret in its own scope. Candidates that overlap a
    span found by form are not repeated.
    """
    identifiers = [s for s in base if s.kind == 1]
    if not identifiers:
        return []
    mixed = []
    for m in _MIXED.finditer(text):
        run = m[0]
        varied = re.search("[a-z]", run) and re.search("[A-Z]", run) and re.search("[0-9]", run)
        if varied and not any(s.start < m.end() and m.start() < s.end for s in base):
            mixed.append(Span(m.start(), 3, m.end()))
    linked = _in_scope(mixed, identifiers, scope)
    secrets = [s for s in base if s.kind != 1] + linked
    complete = _in_scope(identifiers, secrets, scope)
    endpoints = [Span(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)]
    return linked + _in_scope(endpoints, complete, scope)


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """(spans by form, all spans) of a text, each in order of start and kind; a null text has none."""
    base = base_spans(text or "")
    return base, sorted(base + linked_spans(text, base)) if base else base


def spans_text(spans: list[Span]) -> str:
    """kind:start:end of each span, comma-joined; positions are code points, the end exclusive."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_spans, spans) of every row, over its whole text."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(t.as_py()) for t in batch.column("text")]
            counts = {f"n_{KINDS[k]}": pa.array([sum(s.kind == k for s in base) for base, _ in found], pa.int64())
                      for k in range(3)}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **counts,
                                   "base_spans": pa.array([spans_text(base) for base, _ in found], pa.string()),
                                   "spans": pa.array([spans_text(every) for _, every in found], pa.string())})

    return (docs.select(docs.doc_id.cast("long").alias("doc_id"), "text")
            .mapInArrow(scanned, "doc_id long, n_assign long, n_access long, n_hex long, "
                                 "base_spans string, spans string"))


def redact(text: str | None) -> str | None:
    """The text with every found span replaced by its kind in square brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for span in find(text)[1]:
        if span.start >= at:
            parts += [text[at:span.start], f"[{KINDS[span.kind]}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if parts else text


def redacted(docs: DataFrame) -> DataFrame:
    """Every row, its text redacted and `n_chars`, if there, counted anew; other columns as they were."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, columns = batch.schema.names, list(batch.columns)
            before = batch.column("text").to_pylist()
            after = [redact(t) for t in before]
            changed = [a != b for a, b in zip(before, after)]
            if any(changed):
                columns[names.index("text")] = pa.array(after, batch.schema.field("text").type)
                if "n_chars" in names:
                    at = names.index("n_chars")
                    columns[at] = pa.array([len(t) if new else old for t, new, old in
                                            zip(after, changed, columns[at].to_pylist())], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(cleaned, docs.schema)

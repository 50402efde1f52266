"""Secrets in texts: fixed patterns, and long strings whose characters look random.

The patterns find assignments to names like ``password``, access key ids and long hexadecimal strings. Elsewhere,
every long string of key characters is scanned with a sliding window: the Shannon entropy of its characters, kept up
to date from the counts of the one that enters and the one that leaves, must pass the limit of the string's character
class. UUIDs, path segments with a placeholder, and windows of numbers or of words are left alone; the rest of their
string is scanned.

Null and empty texts have no spans. Rows are treated one by one, so repeated rows and extra columns make no
difference, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.personal_data import SPANS, Span

KINDS = ("assign", "access", "hex")
WINDOW = 20
#: Least entropy in bits of a window, by the characters a string consists of. Random strings of 20 characters have
#: about 3.4, 4.0 and 4.1 bits; words and numbered names have less.
LIMITS = {"hex": 3.0, "alphanumeric": 3.7, "base64": 3.8}

_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
_UUID = re.compile(r"(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])", re.IGNORECASE)
_SEGMENT = re.compile(r"[^/=]+")
_PLACEHOLDER = re.compile(r"example|sample|placeholder|changeme|dummy|x{6}|123456789|abcdefgh", re.IGNORECASE)
_NUMBERS, _LETTERS = re.compile(r"[0-9+/_=-]+"), re.compile(r"[A-Za-z/_=-]+")
#: Parts of names such as ``readTimeout``, and consonants in a row that words hardly have; ``sch`` or ``th`` is one.
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSPEAKABLE = re.compile(r"(?:sch|[cpstg]h|ck|ng|[b-df-hj-np-tv-xz]){6}", re.IGNORECASE)
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def character_class(string: str) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return "hex"
    return "alphanumeric" if string.isalnum() else "base64"


def plain(window: str) -> bool:
    """Whether a window holds numbers and dates only, or letters that form words and paths."""
    if _NUMBERS.fullmatch(window):
        return True
    if not _LETTERS.fullmatch(window):
        return False
    parts = _PART.findall(window)
    return sum(map(len, parts)) >= 3 * len(parts) and not _UNSPEAKABLE.search(window)


def random_part(string: str) -> tuple[int, int] | None:
    """From the first to the last window that is too random for the string's character class."""
    limit = LIMITS[character_class(string)]
    counts = Counter(string[:WINDOW])
    spread = sum(_TERM[n] for n in counts.values())
    hits = []
    for at in range(len(string) - WINDOW + 1):
        if at:
            for char, change in ((string[at - 1], -1), (string[at + WINDOW - 1], 1)):
                spread -= _TERM[counts[char]]
                counts[char] += change
                spread += _TERM[counts[char]]
        if math.log2(WINDOW) - spread / WINDOW >= limit and not plain(string[at : at + WINDOW]):
            hits.append(at)
    return (hits[0], hits[-1] + WINDOW) if hits else None


def _free(string: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, str]]:
    """(start, part) for what base spans, UUIDs and path segments with a placeholder leave of a string."""
    taken = taken + [m.span() for m in _UUID.finditer(string)]
    if _PLACEHOLDER.search(string):
        taken += [m.span() for m in _SEGMENT.finditer(string) if _PLACEHOLDER.search(m[0])]
    at = 0
    for start, end in [*sorted(taken), (len(string), len(string))]:
        if start - at >= WINDOW:
            yield at, string[at:start]
        at = max(at, end)


def all_spans(text: str) -> list[Span]:
    """Base spans and, where they leave room, random-looking strings, by start and then kind."""
    found = base_spans(text)
    base = list(found)
    for m in _STRING.finditer(text):
        taken = [(s.start - m.start(), s.end - m.start()) for s in base if s.start < m.end() and m.start() < s.end]
        for at, free in _free(m[0], taken):
            if part := random_part(free):
                kind = "hex" if character_class(free) == "hex" else "access"
                found.append(Span(kind, m.start() + at + part[0], m.start() + at + part[1], False))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` per row of ``docs (doc_id, text)``; spans are in code points, by start and kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for b in batches:
            spans = [[s._asdict() for s in all_spans(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")

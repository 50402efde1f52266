"""Personal data: fixed patterns, and a linear-chain conditional random field that finds forms they do not cover.

The patterns find e-mail addresses, IPv4 addresses, card numbers that pass their checksum and international phone
numbers. The random field tags the words around every word with a digit, ``@`` or ``+`` by their shapes and adds
what it finds elsewhere: addresses on bare hosts, IPv6, shorter card numbers, phone numbers without a country code.
It is trained from the labelled lines in ``personal_data_examples`` each time, which takes about a second, and
decodes many stretches of text at once in NumPy.

Null and empty texts have no spans. Rows are treated one by one, so repeated rows and extra columns make no
difference, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.personal_data_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@+]")
_TOKEN = re.compile(r"\S+")
_HEX = re.compile(r"[0-9A-Fa-f]{0,4}")
_CONTEXT = 2


class Span(NamedTuple):
    """Code points from ``start`` up to ``end``; ``base`` if a fixed pattern found it."""

    kind: str
    start: int
    end: int
    base: bool


def passes_checksum(digits: str) -> bool:
    """The Luhn check of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(2 * v - 9 * (v > 4) for v in values[1::2]) % 10


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found at each ``@`` in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (done := domain.end())
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    if not _SIGN.search(text):
        return []
    found = [Span("email", a, b, True) for a, b in _emails(text)]
    found += [Span("ip", *m.span(), True) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_checksum(digits):
            found.append(Span("card", *m.span(), True))
    return found + [Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


@lru_cache(maxsize=1 << 14)
def _features(token: str) -> tuple[str, ...]:
    """Word-shape features: letters and digits by runs, how many digits, the marks in between, and checksums."""
    core = token.strip(".,;:!?\"'")[:64]
    digits = re.sub(r"\D", "", core)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "0", core))
    marks = "".join(sorted(set(re.sub(r"[\w]", "", core))))
    size = "many" if len(digits) > 19 else str(len(digits))
    check = f"check={passes_checksum(digits)}" if len(digits) >= 13 else "check=no"
    groups = core.split(":")
    colons = "none" if len(groups) == 1 else f"{min(len(groups), 9)}{'::' in core}{all(_HEX.fullmatch(g) for g in groups)}"
    return ("any", f"colons={colons}", f"ends={core[:1] == '0'}/{size}", f"shape={shape[:24]}", f"marks={marks}", f"digits={size}/{len(groups) > 1}", f"{marks}/{size}", check, f"{check}/{shape[:24]}")


class Tagger(NamedTuple):
    """Weights of a trained field; label 0 is ordinary text, the others are ``KINDS``."""

    names: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def scores(self, tokens: list[str]) -> np.ndarray:
        out = np.zeros((len(tokens), len(KINDS) + 1))
        for i, token in enumerate(tokens):
            out[i] = self.emit[[self.names[f] for f in _features(token) if f in self.names]].sum(axis=0)
        return out

    def decode(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The most probable labels of each stretch of tokens (Viterbi), many stretches of like length at a time."""
        labels: list[np.ndarray] = [np.zeros(0, np.int64)] * len(stretches)
        order = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
        while order:
            size = len(stretches[order[-1]])
            batch = order[-max(1, (1 << 16) // max(1, size)) :]
            del order[-len(batch) :]
            lengths = np.array([len(stretches[i]) for i in batch])
            score = np.zeros((len(batch), size, len(KINDS) + 1))
            for row, i in enumerate(batch):
                score[row, : lengths[row]] = self.scores(stretches[i])
            back = np.zeros(score.shape, np.int64)
            best = score[:, 0]
            for t in range(1, size):
                ways = best[:, :, None] + self.step
                back[:, t] = ways.argmax(axis=1)
                best = np.where((t < lengths)[:, None], ways.max(axis=1) + score[:, t], best)
            path = np.zeros((len(batch), size), np.int64)
            now = best.argmax(axis=1)
            for t in range(size - 1, -1, -1):
                path[:, t] = now
                now = np.where((0 < t) & (t < lengths), back[np.arange(len(batch)), t, now], now)
            for row, i in enumerate(batch):
                labels[i] = path[row, : lengths[row]]
        return labels


def read_examples(lines: str = EXAMPLES) -> list[tuple[list[str], list[int]]]:
    """Tokens and labels of each labelled line."""
    out = []
    for line in lines.strip().splitlines():
        tokens, labels = [], []
        for part in re.split(r"(\{\w+:[^}]*\}\S*)", line):
            marked = re.fullmatch(r"\{(\w+):([^}]*)\}(\S*)", part)
            words = ((marked[2] + marked[3]) if marked else part).split()
            tokens += words
            labels += [KINDS.index(marked[1]) + 1 if marked else 0] * len(words)
        out.append((tokens, labels))
    return out


def train(examples: list[tuple[list[str], list[int]]], rounds: int = 300, rate: float = 0.2, decay: float = 0.002) -> Tagger:
    """Maximum likelihood by gradient ascent; forward and backward sums run over all lines at once."""
    names = {f: i for i, f in enumerate(sorted({f for tokens, _ in examples for t in tokens for f in _features(t)}))}
    rows, size, kinds = len(examples), max(len(t) for t, _ in examples), len(KINDS) + 1
    seen, gold, real = np.zeros((rows, size, len(names))), np.zeros((rows, size, kinds)), np.zeros((rows, size), bool)
    for r, (tokens, labels) in enumerate(examples):
        for t, (token, label) in enumerate(zip(tokens, labels, strict=True)):
            seen[r, t, [names[f] for f in _features(token)]] = 1
            gold[r, t, label], real[r, t] = 1, True
    emit, step = np.zeros((len(names), kinds)), np.zeros((kinds, kinds))
    sums = [np.full_like(emit, 1e-8), np.full_like(step, 1e-8)]
    gold_steps = np.einsum("rti,rtj->ij", gold[:, :-1], gold[:, 1:])

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for _ in range(rounds):
        score = seen @ emit
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, size):
            ahead[:, t] = np.where(real[:, t, None], log_sum(ahead[:, t - 1, :, None] + step, 1) + score[:, t], ahead[:, t - 1])
            u = size - t - 1
            behind[:, u] = np.where(real[:, u + 1, None], log_sum(step + (score[:, u + 1] + behind[:, u + 1])[:, None, :], 2), 0)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        here = np.exp(ahead + behind - total) * real[:, :, None]
        pairs = ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[..., None]
        both = np.einsum("rtij->ij", np.exp(np.where(real[:, 1:, None, None], pairs, -np.inf)))
        for weights, gradient, past in ((emit, np.einsum("rtf,rtk->fk", seen, gold - here) - decay * emit, sums[0]), (step, gold_steps - both - decay * step, sums[1])):
            past += gradient**2
            weights += rate * gradient / np.sqrt(past)
    return Tagger(names, emit, step)


def _stretches(text: str) -> Iterator[list[re.Match]]:
    """Tokens with a digit, ``@`` or ``+`` and their neighbours, as runs without gaps."""
    run: list[re.Match] = []
    recent: list[re.Match] = []
    left = 0
    for m in _TOKEN.finditer(text):
        if _SIGN.search(m[0]):
            run, recent, left = [*run, *recent, m] if not left else run + [m], [], _CONTEXT + 1
        elif left > 1:
            run.append(m)
        else:
            if run:
                yield run
                run = []
            recent = [*recent, m][-_CONTEXT:]
        left = max(0, left - 1)
    if run:
        yield run


def all_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Base spans and, where they leave room, the tagger's, by kind and start."""
    found = [base_spans(t) for t in texts]
    where = [(i, run) for i, t in enumerate(texts) if _SIGN.search(t) for run in _stretches(t)]
    for (i, run), labels in zip(where, tagger.decode([[m[0] for m in run] for _, run in where]), strict=True):
        at = 0
        while at < len(run):
            end = at + 1
            while labels[at] > 2 and end < len(run) and labels[end] == labels[at]:  # cards and phone numbers may hold spaces
                end += 1
            if labels[at]:
                start, stop = run[at].start(), run[end - 1].end()
                core = texts[i][start:stop].strip(".,;:!?\"'")
                start = texts[i].index(core, start)
                if _SIGN.search(core) and all(s.end <= start or start + len(core) <= s.start for s in found[i]):
                    found[i].append(Span(KINDS[labels[at] - 1], start, start + len(core), False))
            at = end
    return [sorted(f, key=lambda s: (KINDS.index(s.kind), s.start)) for f in found]


def _blank(texts: pd.Series) -> list[str]:
    return [t if isinstance(t, str) else "" for t in texts]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` per row of ``docs (doc_id, text)``; spans are in code points, by kind and start."""
    tagger = train(read_examples())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for b in batches:
            spans = [[s._asdict() for s in found] for found in all_spans([t or "" for t in b.column(1).to_pylist()], tagger)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[EMAIL]``, and ``n_chars`` brought up to date.

    Overlapping spans are replaced as one, by the kind of the first. Texts without personal data stay as they are.
    """
    tagger = train(read_examples())

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = texts.astype(object).copy()
        for i, spans in enumerate(all_spans(_blank(texts), tagger)):
            text, parts, done = texts.iloc[i], [], 0
            for s in sorted(spans, key=lambda s: s.start):
                if s.start >= done:
                    parts += [text[done : s.start], f"[{s.kind.upper()}]"]
                done = max(done, s.end)
            if spans:
                out.iloc[i] = "".join(parts) + text[done:]
        return out

    clean = docs.withColumn("text", redact("text"))
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))

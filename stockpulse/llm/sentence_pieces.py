"""SentencePiece encoding that knows where every piece comes from, and decoding.

A text is first normalised as the model says: at each place the longest entry of the model's compiled character map
is replaced, spaces become visible marks, and every byte of the result remembers the byte of the text it came from.
Pieces are parts of the normalised text, so their ends lead back to byte offsets in the text itself.

Null and empty texts have only the begin and end ids. Repeated rows are encoded alike, extra columns make no
difference, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stockpulse.llm.tokens import ids_by_word, pieces

MARK = "▁"  # stands for a space
_MARK = MARK.encode()
#: Bytes of text whose words are merged together. A longer text is still taken whole.
BATCH = 1 << 21


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """Source and replacement of each entry of a compiled character map.

    The map is a double-array trie of 32-bit units, behind its size in bytes, and then the replacements, each ended
    by a zero byte. A leaf holds where its replacement starts.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, values = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    labels = np.arange(1, 256)

    def below(at: int) -> int:
        unit = int(units[at])
        return at ^ ((unit >> 10) << ((unit & 1 << 9) >> 6))

    found, todo = {}, [(below(0), b"")]
    while todo:
        node, key = todo.pop()
        children = np.minimum(node ^ labels, len(units) - 1)
        for label in labels[units[children] & 0x800000FF == labels].tolist():
            child, longer = node ^ label, key + bytes([label])
            if units[child] >> 8 & 1:
                start = int(units[below(child)]) & 0x7FFFFFFF
                found[longer] = values[start : values.index(0, start)]
            todo.append((below(child), longer))
    return found


class Encoder:
    """One model: its normalisation, and the library's merges on normalised text."""

    def __init__(self, file: str) -> None:
        data = Path(file).read_bytes()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        model = ModelProto.FromString(data)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces behind words are not supported")
        spec = model.normalizer_spec
        self.map = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        names = [p.piece for p in model.pieces]
        self.by_word = not self.map and self.prefix and not self.squeeze and not any(MARK in n.lstrip(MARK) for n in names)
        kinds = [p.type for p in model.pieces]
        self.size = np.array([1 if k == 6 else 0 if k == 3 else len(n.encode()) for n, k in zip(names, kinds, strict=True)])
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = b"", False, False, False
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def _replaced(self, data: bytes) -> Iterator[tuple[bytes, int]]:
        """(normalised bytes, bytes of the text they stand for) from left to right, the longest map entry first."""
        at = 0
        while at < len(data):
            for n in range(min(self.longest, len(data) - at), 0, -1):
                if data[at : at + n] in self.map:
                    yield self.map[data[at : at + n]], n
                    break
            else:
                first = data[at]
                n = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                yield data[at : at + n], n
            at += n

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the offset in the UTF-8 text it came from."""
        data = text.encode()
        if not data:
            return b"", np.zeros(1, np.int32)
        if not self.map and not self.squeeze:
            width = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
            source = np.append(np.repeat(np.arange(len(data), dtype=np.int32), width), np.int32(len(data)))
            return _MARK * self.prefix + data.replace(b" ", _MARK), np.concatenate([np.zeros(3 * self.prefix, np.int32), source])
        out, source, at = bytearray(), [], 0
        spaced = self.squeeze
        for new, n in self._replaced(data):
            for byte in new:
                if byte == 32 and spaced and self.squeeze:
                    continue
                if not out and self.prefix:
                    out += _MARK
                    source += [at] * 3
                spaced = byte == 32
                part = _MARK if spaced else bytes([byte])
                out += part
                source += [at] * len(part)
            at += n
        if self.squeeze and out.endswith(_MARK):
            at = source[-3]
            del out[-3:], source[-3:]
        return bytes(out), np.array([*source, at], np.int32)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.merges.encode([MARK + w for w in words])
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the byte offsets where its pieces start, with the last one's end.

        Where no piece has a space mark behind other characters, merges never cross the start of a word. Then each
        distinct word of a batch is merged once; texts with leading, trailing or double spaces go as a whole.
        """
        words = ids_by_word(pc.split_pattern(texts, " "), self._merged) if self.by_word else None
        for text in texts.to_pylist():
            by_word = next(words) if words else None
            normal, source = self.normalised(text)
            if by_word is None or not text or text[0] == " " or text[-1] == " " or "  " in text:
                by_word = np.array(self.merges.encode(normal.decode()), np.uint32)
            size = self.size[by_word]
            if (unknown := by_word == self.library.unk_id()).any():
                parts = self.merges.encode(normal.decode(), return_type="proto").pieces
                size = np.where(unknown, [len(p.surface.encode()) for p in parts], size)
            yield by_word, source[np.concatenate([[0], np.cumsum(size)]).astype(np.int64)]


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    return Encoder(file)


def encoded(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids, offsets`` per row of ``docs (doc_id, text)``, with begin and end ids.

    Both are little-endian 32-bit integers in binary. Id ``i`` stands for the bytes of the UTF-8 text from
    ``offsets[i]`` up to ``offsets[i + 1]``, none for the begin and end ids. With ``decode``, ``text`` follows: what
    the ids decode to, found in the same pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_file)
        begin, end = (np.array([i], np.uint32) for i in (own.library.bos_id(), own.library.eos_id()))
        for b in batches:
            texts = b.column(1).cast(pa.large_string()).fill_null("")
            for at, _, starts in pieces(texts, BATCH):
                all_ids, all_offsets, back = [], [], []
                for ids, offsets in own.encode(texts[at : at + len(starts) - 1]):
                    ids = np.concatenate([begin, ids, end]).astype("<u4")
                    all_ids.append(ids.tobytes())
                    all_offsets.append(np.concatenate([offsets[:1] * 0, offsets, offsets[-1:]]).astype("<i4").tobytes())
                    if decode:
                        back.append(own.library.decode(ids.tolist()))
                columns = [b.column(0)[at : at + len(all_ids)], pa.array(all_ids, pa.binary()), pa.array(all_offsets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(back, pa.string())] * decode, ["doc_id", "ids", "offsets", "text"][: 3 + decode])

    schema = "doc_id long, ids binary, offsets binary" + ", text string" * decode
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` of :func:`encoded` with the decoded ``text`` in place of ``offsets``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model_file).library
        for b in batches:
            texts = [library.decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")

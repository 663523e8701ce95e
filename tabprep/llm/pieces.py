"""SentencePiece encoding that knows where in the original text each piece comes from, and its decoding.

A text is first normalised: at every place the longest entry of the model's
compiled character map is replaced, and the source byte of each result byte is
kept. Pieces are then projected back through that alignment.

Pieces only hold a space at their start, so what lies between two spaces is
encoded on its own, once for each distinct word of a batch and not once for each
use. The library does that encoding; models that have other pieces are given whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import sha256_of, table, type_of
from tabprep.llm.rolling import RunHasher, blocks, byte_values

BLANK = "▁"
_MARK = BLANK.encode()
#: A worker remembers the pieces of words until they take so many bytes, and then starts anew.
HELD_BYTES = 16 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields of a protocol buffer message, by number."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


class Normaliser:
    """Applies a model's normaliser settings: character map, first space, surplus spaces."""

    def __init__(self, model: bytes):
        spec = dict(_fields(next((v for f, v in _fields(model) if f == 3), b"")))
        self.first_space, self.trim = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        table = spec.get(2, b"")
        size = int.from_bytes(table[:4], "little")
        self.units = np.frombuffer(table[4 : 4 + size], np.uint32).tolist()
        self.results = table[4 + size :]

    @property
    def keeps_text(self) -> bool:
        return not self.units and not self.trim and self.first_space

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest map entry at this place and its replacement, by a walk through the double array."""
        units, node, found = self.units, 0, (0, b"")
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node ^= step(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                begin = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.results[begin : self.results.index(b"\0", begin)]
        return found

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, with plain spaces, and for each of its bytes the source byte (and one for its end)."""
        out, source, at = bytearray(), [], 0
        while at < len(text):
            length, new = self._longest(text, at) if self.units else (0, b"")
            if not length:
                length = next((n for n in range(1, 4) if at + n >= len(text) or text[at + n] & 0xC0 != 0x80), 4)
                new = text[at : at + length]
            for byte in new:
                if self.trim and byte == 32 and (not out or out[-1] == 32):
                    continue
                out.append(byte)
                source.append(at)
            at += length
        while self.trim and out and out[-1] == 32:
            out.pop()
            at = source.pop()
        if self.first_space and out:
            out.insert(0, 32)
            source.insert(0, source[0])
        return bytes(out), np.array([*source, at], np.int64)


class Codec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, model_path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        with open(model_path, "rb") as f:
            model = f.read()
        self.normaliser = Normaliser(model)
        self.unknown = self.library.unk_id()
        pieces = [dict(_fields(v)) for f, v in _fields(model) if f == 1]
        names = [p[1].decode() for p in pieces]
        self.by_word = self.normaliser.first_space and not any(BLANK in n.lstrip(BLANK) for n in names)
        self.named = [n.replace(BLANK, " ").encode() for n in names]
        for i, p in enumerate(pieces):
            kind = p.get(3, 1)
            if kind == 6:
                self.named[i] = bytes([int(names[i][3:5], 16)])
            elif kind == 3:
                self.named[i] = b""
            elif kind == 2:
                self.named[i] = " ⁇ ".encode()
        self.sizes = np.array([len(n) for n in self.named], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.letters = np.frombuffer(b"".join(self.named), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.widths = np.zeros(0, np.int32)
        self.begin = np.zeros(1, np.int64)

    def _source_widths(self, word: str, ids: list[int]) -> list[int]:
        """Bytes of the normalised text that each piece stands for; a space can have been written as a blank mark."""
        text, at, out = word.encode(), 0, []
        mark = BLANK.encode()
        for piece in ids:
            begin = at
            if piece == self.unknown:
                nxt = ids.index(piece) + 1
                at = len(text) if nxt >= len(ids) else max(text.find(self.named[ids[nxt]], at), at + 1)
            else:
                for byte in self.named[piece]:
                    at += 3 if byte == 32 and text.startswith(mark, at) else 1
            out.append(at - begin)
        return out

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        encoded = self.library.encode([w[self.normaliser.first_space :] for w in words], num_threads=1)
        for k, word in enumerate(words):
            if word in (" ", BLANK):  # the library adds no first space to an empty text
                encoded[k] = [self.library.piece_to_id(BLANK)]
        counts = np.array([len(x) for x in encoded], np.int64)
        ids = np.fromiter((i for x in encoded for i in x), np.int32, int(counts.sum()))
        widths = self.sizes[ids].astype(np.int32)
        begin = np.concatenate([[0], np.cumsum(counts)])
        odd = {k for k, word in enumerate(words) if BLANK in word} | set((np.searchsorted(begin, np.flatnonzero(ids == self.unknown), "right") - 1).tolist())
        for k in odd:
            widths[begin[k] : begin[k + 1]] = self._source_widths(words[k], encoded[k])
        place = np.searchsorted(self.known, keys)
        self.entry = np.insert(self.entry, place, np.arange(len(self.known), len(self.known) + len(keys)))
        self.known = np.insert(self.known, place, keys)
        self.ids, self.widths = np.concatenate([self.ids, ids]), np.concatenate([self.widths, widths])
        self.begin = np.concatenate([self.begin, self.begin[-1] + begin[1:]])

    def encode(self, data: np.ndarray, bounds: np.ndarray, by_word: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts of a block, the source byte at which each piece ends, and where each text's ids start.

        Words are remembered by hash; :meth:`spelled` finds a text where two of them had the same."""
        docs = len(bounds) - 1
        if self.normaliser.keeps_text:
            filled = np.diff(bounds) > 0
            shifted = bounds + np.concatenate([[0], np.cumsum(filled)])
            text = np.full(shifted[-1], 32, np.uint8)
            body = np.ones(len(text), bool)
            body[shifted[:-1][filled]] = False
            text[body] = data
            source = None
        else:
            parts = [self.normaliser(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            shifted = np.concatenate([[0], np.cumsum([len(p) for p, _ in parts])]).astype(np.int64)
            text = np.frombuffer(b"".join(p for p, _ in parts), np.uint8)
            source = [a for _, a in parts]
        cut = np.zeros(len(text) + 1, bool)
        if self.by_word and by_word:
            blank = text == 32
            # a blank mark in a text is a space to the library, so it belongs to the spaces around it
            marks = np.flatnonzero(text[:-2] == _MARK[0])
            marks = marks[(text[marks + 1] == _MARK[1]) & (text[marks + 2] == _MARK[2])]
            blank[marks] = blank[marks + 1] = blank[marks + 2] = True
            cut[:-1] = blank
            cut[1:-1] &= ~blank[:-1]
        cut[shifted] = True
        edges = np.flatnonzero(cut)
        if len(edges) < 2:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(docs + 1, np.int64)
        keys, sample, use = np.unique(RunHasher(byte_values(text))(edges[:-1], edges[1:]), return_index=True, return_inverse=True)
        if sum(x.nbytes for x in (self.known, self.entry, self.begin, self.ids, self.widths)) > HELD_BYTES:
            self._forget()
        new = np.isin(keys, self.known, assume_unique=True, invert=True)
        if new.any():
            self._learn(keys[new], [text[edges[k] : edges[k + 1]].tobytes().decode() for k in sample[new]])
        entry = self.entry[np.searchsorted(self.known, keys)][use]
        begin, counts = self.begin[entry], self.begin[entry + 1] - self.begin[entry]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(begin - offsets[:-1], counts) + np.arange(offsets[-1])
        ids, ends = self.ids[at], np.cumsum(self.widths[at])
        first = offsets[np.searchsorted(edges, shifted)]
        doc = np.repeat(np.arange(docs), np.diff(first))
        ends = ends - shifted[doc]
        if source is None:
            return ids, ends - 1, first
        return ids, np.concatenate([s[ends[a:b]] for s, a, b in zip(source, first[:-1], first[1:], strict=True)]), first

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts that these ids spell, and where each text starts."""
        sizes = self.sizes[ids]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        text = self.letters[np.repeat(self.starts[ids] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        bounds = offsets[first]
        keep = np.ones(len(text), bool)
        if self.normaliser.first_space:
            heads = bounds[:-1][np.diff(bounds) > 0]
            keep[heads] = text[heads] != 32
        return text[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]

    def spelled(self, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, starts: np.ndarray) -> bool:
        """Whether the decoded texts are those that were encoded, but for blank marks, which become spaces."""
        if not self.normaliser.keeps_text or np.array_equal(data, text):
            return True
        mark = BLANK.encode()
        return all(data[a:b].tobytes().replace(mark, b" ") == text[c:d].tobytes() for a, b, c, d in zip(bounds, bounds[1:], starts, starts[1:]))


@lru_cache(maxsize=2)
def codec(model_path: str) -> Codec:
    return Codec(model_path)


def _encode(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    model = codec(model_path)
    for batch in batches:
        for first_doc, data, bounds in blocks(batch.column(1)):
            ids, ends, first = model.encode(data, bounds)
            text, starts = model.decode(ids, first)
            if not model.spelled(data, bounds, text, starts):
                ids, ends, first = model.encode(data, bounds, by_word=False)
                text, starts = model.decode(ids, first)
            lists = lambda x: pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x.astype(np.int32)))
            decoded = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first_doc, len(bounds) - 1), lists(ids), lists(ends), decoded.cast(pa.string())], ["id", "ids", "ends", "decoded"])


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``ids``, ``ends`` and ``decoded``.

    ``ids`` are the library's own, without begin or end ids. Piece k covers the bytes of the original text from
    ``ends[k - 1]`` (0 for the first) to ``ends[k]``. ``decoded`` is what the ids spell.

    A null or empty text has no pieces and decodes to an empty text. Every row is encoded by itself, so null or
    repeated ids and repeated rows don't matter. ``model_path`` has to be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(partial(_encode, model_path=model_path), f"id {type_of(docs, id_col)}, ids array<int>, ends array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)


def piece_report(spark, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of pieces of each document, with digests of its ids and of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, tables_dir, "documents"), model_path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256_of(ids).alias("ids_sha256"), sha256_of("decoded").alias("decoded_sha256"), F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"))

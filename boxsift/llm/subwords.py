"""Encode texts with a subword model and know which source bytes each piece covers.

The text is normalised by the longest match in the model's compiled character
map, which notes for every output byte where it came from. Pieces are merged
over the normalised text and projected back through those notes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space inside pieces
_MARK = SPACE.encode()
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: text bytes encoded at a time, and words remembered per worker
BATCH, REMEMBERED = 512 << 10, 200_000


class CharacterMap:
    """The compiled map of replacements: a double-array trie, then the replacement texts."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.texts = blob[4 + size:]

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` has at ``start``."""
        if not self.units:
            return None
        units, found = self.units, None
        node = self._jump(units[0])
        for at in range(start, len(data)):
            node ^= data[at]
            unit = units[node]
            if unit & 0x800000FF != data[at]:
                break
            node ^= self._jump(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, units[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])]


class SubwordModel:
    """A subword model file: our normalisation with source offsets, the library's merging and decoding.

    The library gets a copy of the model that takes normalised text as it is.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(data)
        spec, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if not spec.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix \
                or not model.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{path}: only models with byte fallback, leading space marks and no user-defined pieces")
        self.dummy_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.map = CharacterMap(spec.precompiled_charsmap)
        #: bytes of normalised text that each id covers
        self.covers = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        # unless some piece goes on past the start of a next word, each word has its ids by itself
        self.by_word = not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        self.words: dict[str, bytes] = {}
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it came from."""
        data = text.encode()
        if not self.map.units and not self.squeeze:  # nothing is replaced but spaces
            wide = np.where(np.frombuffer(data, np.uint8) == 32, len(_MARK), 1)
            mark = SPACE if self.dummy_prefix and data else ""
            origin = np.repeat(np.arange(len(data) + 1, dtype=np.int32), np.append(wide, 1))
            return mark + text.replace(" ", SPACE), np.concatenate([np.zeros(len(mark.encode()), np.int32), origin])
        parts: list[tuple[bytes, int]] = []
        at, end, spaced = 0, len(data), self.squeeze
        while at < len(data):
            length, piece = self.map.longest(data, at) or (0, b"")
            if not length:
                length = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                piece = data[at:at + length]
            if self.squeeze and spaced:
                piece = piece.lstrip(b" ")
            if piece:
                parts.append((piece.replace(b" ", _MARK), at))
                spaced = piece.endswith(b" ")
            at += length
        while self.squeeze and parts and parts[-1][0].endswith(_MARK):
            piece, end = parts.pop()
            if piece := piece.removesuffix(_MARK):
                parts.append((piece, end))
        if parts and self.dummy_prefix:
            parts.insert(0, (_MARK, parts[0][1]))
        origin = np.repeat(np.array([source for _, source in parts] + [end], np.int32), [len(p) for p, _ in parts] + [1])
        return b"".join(p for p, _ in parts).decode(), origin

    def _merged(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of normalised texts; a word seen before is not merged again."""
        if not self.by_word or not self.dummy_prefix:
            return [np.array(row, np.int32) for row in self.merger.encode(texts, num_threads=1)]
        # a text starts with a mark, so its words are what stands between marks, with further marks in front
        split = [[w[1:] for w in _WORD.findall(t)] if SPACE * 2 in t or t.endswith(SPACE) else t[1:].split(SPACE) if t else []
                 for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = set().union(*split)
        new = list(new)
        for word, row in zip(new, self.merger.encode([SPACE + w for w in new], num_threads=1)):
            self.words[word] = array("i", row).tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[str]]:
        """Per text: ids, the source byte at which each piece ends, and the text that the ids decode to."""
        normal = [self.normalise(text) for text in texts]
        ids = self._merged([text for text, _ in normal])
        ends = [origin[np.cumsum(self.covers[row])] for row, (_, origin) in zip(ids, normal)]
        return ids, ends, self.library.decode([row.tolist() for row in ids], num_threads=1)


@lru_cache(maxsize=2)
def subwords(path: str) -> SubwordModel:
    return SubwordModel(path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, ends, decoded)`` of every whole text, one row per input row.

    ``ends`` has the UTF-8 byte of the text at which each piece ends; it begins
    where the one before ends. A null or empty text has no ids and decodes to
    an empty text. ``model`` is a path that every worker can read. Other
    columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = subwords(model)
        names = ["key", "ids", "ends", "decoded"]
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // BATCH, append=-1)) + 1
            for start, end in zip([0, *cuts], cuts):
                ids, ends, decoded = pieces.encode([t or "" for t in batch.column(1)[start:end].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], _lists(ids), _lists(ends), pa.array(decoded, pa.string())], names=names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, ends array<int>, decoded string").withColumnRenamed("key", key)

"""Identify languages by compression.

A text is shortest when compressed with a dictionary of its own language. Each
language's dictionary is raw sample text; no model is fitted beyond that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: a text is compressed in pieces of this size, so that long texts keep leaning on the dictionary
PIECE = 2048


def sample_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                        documents: int = 100, document_bytes: int = 1000) -> dict[str, bytes]:
    """Sample text per language: the first ``document_bytes`` of ``documents`` texts chosen by hash.

    That bound holds per language at any input size; only the chosen keys'
    texts are read. Rows without a language or text are left out.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    mixed = F.xxhash64(F.lit(17), F.col(key))
    chosen = (rows.select(F.col(lang).alias("lang"), F.col(key).alias("key"), mixed.alias("mixed"),
                          F.substring(text, 1, document_bytes).alias("text"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("mixed", "key", "text")))
              .where(F.col("n") <= documents).orderBy("lang", "n"))
    parts: dict[str, list[bytes]] = {}
    for row in chosen.collect():
        parts.setdefault(row["lang"], []).append(row["text"].lower().encode()[:document_bytes])
    joined = {name: b"\n".join(texts) for name, texts in parts.items()}
    shortest = min((len(d) for d in joined.values() if len(d) >= 8 * document_bytes), default=None)
    return {name: d[:shortest] for name, d in joined.items()}  # equal sizes, so that none has an advantage


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.names = sorted(dictionaries)
        self.compressors = []
        for name in self.names:
            own = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=own, write_content_size=False))

    def classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Per text the language and by what share it beats the next one; ties go to the first by name."""
        pieces = []
        for text in texts:
            data = text.lower().encode() if text and self.names and any(map(str.isalpha, text)) else b""
            pieces.append([data[i:i + PIECE] for i in range(0, len(data), PIECE)])
        # one dictionary after the other, so that its tables stay in the processor's cache
        sizes = zip(*[[sum(map(len, map(c.compress, own))) for own in pieces] for c in self.compressors])
        out = []
        for own, size in zip(pieces, sizes if self.names else pieces):
            best, *others = sorted(size) or [0]
            out.append((self.names[size.index(best)], 1 - best / others[0] if others else 1.0) if own else (UNKNOWN, 0.0))
        return out


@lru_cache(maxsize=2)
def _classifier(items: tuple[tuple[str, bytes], ...]) -> CompressionClassifier:
    return CompressionClassifier(dict(items))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", narrow: float = 0.002) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from every whole text.

    ``score`` (0 to 1) is the share of bytes that the best language saves over
    the next. ``rejected`` is true where it is below ``narrow`` or where a text
    is null or has no letter (``lang_pred`` is then ``und``). Like-named input
    columns are replaced. Without dictionaries every text is ``und``.
    """
    items = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _classifier(items)
        for batch in batches:
            found = [row for i in range(0, len(batch), 256) for row in model.classify(batch[i:i + 256])]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # else a filter on the result is pushed below and every text is classified twice
    predict = predict.asNondeterministic()
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    names = [F.col(f"`{c}`") for c in kept]
    found = docs.select(*names, predict(F.col(text)).alias("found"))
    return found.select(*names, "found.lang_pred", "found.score",
                        ((F.col("found.lang_pred") == UNKNOWN) | (F.col("found.score") < narrow)).alias("rejected"))

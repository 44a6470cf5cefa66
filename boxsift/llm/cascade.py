"""Quality rules as a short-circuit cascade.

A document must pass every rule, and most that fail one need not be tried
against the others. What each rule costs and how much it rejects is measured
on a sample; rules that reject much for little time run first. The order
changes the time spent, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm.words import groups_of_texts, mix, windows, word_hashes

def _table(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte whether it lies in one of the ranges, ends included."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


_SOLID = _table((0, 8), (14, 31), (33, 127), (192, 255))  # starts a character other than white space
_CAPITAL = _table((65, 90))
_LETTER = _table((65, 90), (97, 122), (192, 255))
_SYMBOL = _table(*((b, b) for b in b"#*$%&|<>"))


class Measures:
    """What rules ask of some texts: one array per measure, computed when first asked for."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts

    def keep(self, chosen: np.ndarray) -> Measures:
        """The chosen texts, with what is known of them."""
        out = Measures([self.texts[i] for i in np.flatnonzero(chosen)])
        out.__dict__ |= {k: v[chosen] for k, v in self.__dict__.items() if isinstance(v, np.ndarray)}
        return out

    def _count(self, wanted: np.ndarray) -> np.ndarray:
        """Bytes of each text for which the table ``wanted`` is true."""
        found = wanted[np.frombuffer(b"".join(self.texts), np.uint8)]
        bounds = np.append(0, np.cumsum([len(text) for text in self.texts], dtype=np.int64))
        return np.array([np.count_nonzero(found[i:j]) for i, j in zip(bounds[:-1], bounds[1:])], np.int64)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[1])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters in words."""
        return self._count(_SOLID)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_SYMBOL)

    @cached_property
    def letters(self) -> np.ndarray:
        """ASCII letters and all characters beyond ASCII."""
        return self._count(_LETTER)

    @cached_property
    def capitals(self) -> np.ndarray:
        return self._count(_CAPITAL)

    @cached_property
    def _lines(self) -> np.ndarray:
        """Lines that hold a word, and how many of them differ."""
        out = []
        for text in self.texts:
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            out.append((len(lines), len(set(lines))))
        return np.array(out, np.int64).reshape(-1, 2)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines[:, 0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[:, 0] - self._lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside some three-word window that the text has more than once."""
        words, bounds = self._words
        text = np.repeat(np.arange(len(self.texts)), np.diff(bounds))
        inside = np.flatnonzero(text[2:] == text[:-2])  # windows that don't reach into the next text
        runs = windows(words, 3)[inside] + mix(text[inside].astype(np.uint64))
        order = np.argsort(runs)
        same = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
        found = np.zeros(len(words) + 2, bool)
        for at in (inside[order[same]], inside[order[same + 1]]):
            found[at] = found[at + 1] = found[at + 2] = True
        return np.diff(np.append(0, np.cumsum(found))[bounds])


@dataclass(frozen=True)
class Rule:
    """``passes`` says of each text whether it may stay."""

    name: str
    passes: Callable[[Measures], np.ndarray]


RULES = (
    Rule("too_short", lambda m: m.n_words >= 50),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words <= 50 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols <= 3 * m.n_words),
    Rule("word_length", lambda m: (2 * m.n_words <= m.word_chars) & (m.word_chars <= 15 * m.n_words)),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines <= 3 * m.n_lines),
    Rule("few_letters", lambda m: 10 * m.letters >= 6 * m.word_chars),
    Rule("shouting", lambda m: 10 * m.capitals <= 5 * m.word_chars),
)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample: int = 500) -> list[str]:
    """Rule names by rejections per second, the highest first, from at most ``sample`` texts.

    Each rule is timed with measures of its own, as if it ran alone. An empty
    table keeps the given order.
    """
    texts = [bytes(row[0] or b"") for row in docs.select(F.col(text).cast("binary")).limit(sample).collect()]
    worth = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = int((~rule.passes(Measures(texts))).sum()) if texts else 0
        worth[rule.name] = rejected / (time.perf_counter() - start + 1e-9)
    return sorted(worth, key=lambda name: -worth[name])


def _run(rules: list[Rule], measures: Measures) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text passes all rules, and how many ran on it; a text that fails one leaves."""
    kept, ran = np.ones(len(measures.texts), bool), np.zeros(len(measures.texts), np.int32)
    for rule in rules:
        left = np.flatnonzero(kept)
        if not len(left):
            break
        ran[left] += 1
        passed = rule.passes(measures)
        if not passed.all():
            kept[left[~passed]] = False
            measures = measures.keep(passed)
    return kept, ran


def apply_rules(docs: DataFrame, order: list[str], rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                text: str = "text", measures: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *measures, kept, rules_run)`` for every whole text, one row per input row.

    Rules run in ``order`` until one fails. ``measures`` names measures to
    return as well; those are computed for every text. A null text counts as
    empty. Other columns are ignored.
    """
    by_name = {rule.name: rule for rule in rules}
    ordered = [by_name[name] for name in order]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                own = Measures(texts[part])
                columns = {name: getattr(own, name) for name in measures}
                kept, ran = _run(ordered, own)
                yield pd.DataFrame({"key": batch["key"].iloc[part].to_numpy(), **columns, "kept": kept, "rules_run": ran})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    extra = "".join(f"{m} long, " for m in measures)
    return rows.mapInPandas(run, f"key {kind}, {extra}kept boolean, rules_run int").withColumnRenamed("key", key)

"""Quality rules for documents, run as a cascade that stops at the first rule that rejects.

Which rules reject often and which are cheap depends on the data. Each task tries all rules on its first documents,
measures what each costs and how often it rejects, and then runs them in the order of rejections per second. A
document is kept if no rule rejects it, so the order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\f"
SYMBOLS = "#*$%&|<>"


class Measures:
    """What rules look at in one text. Each figure is computed when a rule first asks for it, and kept."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of anything but the six ASCII white-space characters, as UTF-8."""
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text has more than once."""
        if self.n_words < 4:
            return 0
        codes: dict[bytes, int] = {}
        code = np.array([codes.setdefault(w, len(codes)) for w in self.words], np.int64)
        _, pair = np.unique(code[:-1] * len(codes) + code[1:], return_inverse=True)
        _, window, times = np.unique(pair[:-1] * len(codes) + code[2:], return_inverse=True, return_counts=True)
        repeated = times[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift : shift + len(repeated)] |= repeated
        return int(inside.sum())

    @cached_property
    def top_word_share(self) -> float:
        return Counter(self.words).most_common(1)[0][1] / self.n_words if self.words else 0.0

    @cached_property
    def upper_share(self) -> float:
        """Capitals among the ASCII letters."""
        data = np.frombuffer(self.text.encode(), np.uint8)
        upper = np.count_nonzero((data >= 65) & (data <= 90))
        lower = np.count_nonzero((data >= 97) & (data <= 122))
        return upper / (upper + lower) if upper + lower else 0.0


@dataclass(frozen=True)
class Rule:
    """`rejects` is true for a text that should go."""

    name: str
    rejects: Callable[[Measures], bool]


RULES = (
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("exclamations", lambda m: m.text.count("!") > 0.1 * m.n_words),
    Rule("capitals", lambda m: m.upper_share > 0.4),
    Rule("repeated lines", lambda m: m.n_dup_lines > 0.4 * (m.text.count("\n") + 1)),
    Rule("one word", lambda m: m.top_word_share > 0.2),
    Rule("word length", lambda m: not 2 <= m.word_chars / max(m.n_words, 1) <= 20),
)


class Cascade:
    """Runs rules until one rejects, after trying all of them on the first `trial` texts to find the best order."""

    def __init__(self, rules: tuple[Rule, ...], trial: int):
        self.rules = list(rules)
        self.left = trial
        self.seconds = dict.fromkeys(rules, 1e-9)
        self.rejected = dict.fromkeys(rules, 0)

    def keeps(self, text: str) -> bool:
        measures = Measures(text)
        if self.left <= 0:
            return not any(rule.rejects(measures) for rule in self.rules)
        for rule in self.rules:
            began = time.perf_counter()
            self.rejected[rule] += rule.rejects(Measures(text))
            self.seconds[rule] += time.perf_counter() - began
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda rule: -self.rejected[rule] / self.seconds[rule])
        return not any(rule.rejects(measures) for rule in self.rules)


def keep_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, trial: int = 200) -> DataFrame:
    """Add `kept` to `docs`: whether all `rules` pass its `text`. A null text counts as empty.

    All columns and rows stay, repeated ones too; an earlier column `kept` is replaced.
    """

    @F.pandas_udf("boolean")
    def kept(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cascade = Cascade(rules, trial)
        for batch in texts:
            yield pd.Series([cascade.keeps(x or "") for x in batch], dtype="bool")

    return docs.withColumn("kept", kept("text"))


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, trial: int = 200) -> DataFrame:
    """Measure every document of `docs` (`doc_id`, `text`) and decide whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than `min_words`
    words, or more than half of them in repeated windows) and kept (no rule rejects either). A null text has no
    words. Repeated rows and rows without an id are measured like all others.
    """
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cascade = Cascade(rules, trial)
        for batch in batches:
            found = []
            for text in batch["text"]:
                m = Measures(text or "")
                failed = m.n_words < min_words or 100 * m.n_repeat_words > 50 * m.n_words
                found.append((*(getattr(m, f) for f in figures), failed, not failed and cascade.keeps(m.text)))
            out = pd.DataFrame(found, columns=[*figures, "base_failed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    # Ids travel as text: next to a null, pandas would round large integers.
    schema = "doc_id string, " + ", ".join(f"{f} long" for f in figures) + ", base_failed boolean, kept boolean"
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(measure, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))

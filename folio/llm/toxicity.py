"""Toxicity of texts from a support vector machine over a subsequence string kernel.

Two words are alike in this kernel when they share triples of letters in the same order. A triple may have gaps, at a
price for each letter skipped, so a word with letters put in between stays close to the word it hides. Signs other
than letters and digits are skipped. The machine is trained on words: labels belong to texts, so the word that speaks
most for a toxic text stands for it, and is chosen again after each round of training.

The Nystroem method expresses every word by its similarity to some landmark words. A linear machine over these is a
sum over landmarks, and each of them a sum over triples; added up in advance, it is one weight for each triple.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources import storage

SYMBOLS = 48
TRIPLES = SYMBOLS**3
GAP = 0.5
# Second and third letter of a triple, counted from its first, and the triple's weight.
SHAPES = [(b, c, GAP ** (c - 2)) for c in (2, 3, 4) for b in range(1, c)]

# 0: white space. 1 to 26: letters in either case. 27: digits. 28 to 47: letters of other alphabets, by the last bits of
# their UTF-8 bytes, which are the same for both cases of accented Latin letters.
_SYMBOL = bytearray(27 if b < 128 else 28 + (b & 31) % 20 for b in range(256))
for _i in range(26):
    _SYMBOL[65 + _i] = _SYMBOL[97 + _i] = _i + 1
for _b in b" \t\n\r\x0b\f":
    _SYMBOL[_b] = 0
# Signs, and the first of two bytes, which tells little about a letter.
_SKIPPED = bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in " \t\n\r\x0b\f") + bytes(range(0xC2, 0xE0))


def symbols(text: str) -> bytes:
    return text.encode().translate(bytes(_SYMBOL), _SKIPPED)


@dataclass
class Words:
    """The words of a text in symbols: where each starts, and the triples that start at each place."""

    starts: np.ndarray
    codes: np.ndarray  # shape x place
    weights: np.ndarray  # 0 where a triple would reach into another word

    @classmethod
    def of(cls, data: bytes) -> Words:
        s = np.frombuffer(b"\0" + data + b"\0\0\0\0\0", np.uint8).astype(np.int32)
        n = len(data) + 1
        letter = s > 0
        starts = np.flatnonzero(~letter[:n] & letter[1 : n + 1])
        inner = {2: letter[1 : n + 1]}
        inner[3] = inner[2] & letter[2 : n + 2]
        inner[4] = inner[3] & letter[3 : n + 3]
        codes = np.stack([(s[:n] * SYMBOLS + s[b : b + n]) * SYMBOLS + s[c : c + n] for b, c, _ in SHAPES])
        weights = np.stack([inner[c] * np.float32(w) for _, c, w in SHAPES])
        return cls(starts, codes, weights)

    def lengths(self) -> np.ndarray:
        """The length of each word in the space of triples, taking all its triples as different."""
        return np.sqrt(np.maximum(np.add.reduceat((self.weights**2).sum(0), self.starts), 1e-9))


@dataclass(frozen=True)
class ToxicityModel:
    triples: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of some symbols starts, and its side and distance from the boundary."""
        words = Words.of(data)
        if not len(words.starts):
            return words.starts, np.empty(0)
        sums = np.add.reduceat((self.triples[words.codes] * words.weights).sum(0), words.starts)
        return words.starts, sums / words.lengths() + self.bias

    def worst_word(self, text: str, at_once: int = 400_000) -> tuple[float, str]:
        """The highest margin of a word, and that word in symbols. A text without words has the margin -2.

        Long texts are taken in pieces that end at white space.
        """
        data, best = symbols(text), (-2.0, b"")
        while data:
            cut = len(data) if len(data) <= at_once else data.find(b"\0", at_once)
            piece, data = (data, b"") if cut < 0 else (data[:cut], data[cut:])
            starts, margins = self.margins(piece)
            if len(starts) and margins.max() > best[0]:
                at = starts[margins.argmax()]
                best = float(margins.max()), piece[at:].lstrip(b"\0").split(b"\0", 1)[0]
        return best[0], "".join(map(chr, best[1]))

    def score(self, text: str) -> float:
        """From 0 to 1, higher for toxic texts."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst_word(text)[0] + self.shift, -50, 50))))


def _landmark_table(words: list[bytes]) -> np.ndarray:
    """Triples x landmarks, each landmark of length one."""
    table = np.zeros((TRIPLES, len(words)), np.float32)
    for j, word in enumerate(words):
        w = Words.of(word)
        np.add.at(table[:, j], w.codes.ravel(), w.weights.ravel())
        table[:, j] /= w.lengths()[0]
    return table


def _similarities(words: list[bytes], table: np.ndarray) -> np.ndarray:
    found = []
    for i in range(0, len(words), 200):
        w = Words.of(b"\0".join(words[i : i + 200]))
        rows = sum(table[codes] * weights[:, None] for codes, weights in zip(w.codes, w.weights, strict=True))
        found.append(np.add.reduceat(rows, w.starts) / w.lengths()[:, None])
    return np.concatenate(found)


def train_machine(positive: list[bytes], negative: list[bytes], n_landmarks: int = 300, ridge: float = 0.01) -> ToxicityModel:
    """A machine that tells two lists of words in symbols apart; both classes weigh the same."""
    said = [Counter(positive), Counter(negative)]
    # The most frequent words of either class; among equals, those that came first.
    landmarks = list(dict.fromkeys(w for words in said for w, _ in words.most_common(n_landmarks // 2)))
    table = _landmark_table(landmarks)
    values, vectors = np.linalg.eigh(_similarities(landmarks, table).astype(np.float64))
    kept = values > 1e-4
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = _similarities([*said[0], *said[1]], table) @ whiten
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, -1.0], [len(said[0]), len(said[1])])
    cost = np.concatenate([np.array([*words.values()]) / (2 * words.total()) for words in said])
    penalty = np.diag([ridge * 0.1] * (x.shape[1] - 1) + [1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        wrong = y * (x @ w) < 1
        a, c = x[wrong], cost[wrong]
        new = np.linalg.solve(penalty + (a * c[:, None]).T @ a, a.T @ (c * y[wrong]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return ToxicityModel((table @ (whiten @ w[:-1]).astype(np.float32)).astype(np.float32), float(w[-1]))


def _calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Turn margins into the probability of the label by logistic regression."""
    x, w = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        gradient = x.T @ (weight * (p - toxic)) + 1e-4 * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, gradient), -3, 3)
    return ToxicityModel(model.triples, model.bias, float(max(w[0], 1e-3)), float(w[1]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, n_toxic: int = 4000, n_clean: int = 8000, rounds: int = 3,
    n_telling: int = 500, n_plain: int = 4000,
) -> ToxicityModel:
    """Learn from at most `n_toxic` toxic and `n_clean` other documents, chosen by a hash of `doc_id`.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic` (1, 0 or null, which teaches nothing). Training
    starts from at most `n_telling` words that toxic documents have much more often than others, and `n_plain` words of
    clean ones, chosen by a hash. Without examples of both kinds, or without a telling word, the model calls every text
    clean.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    total = {x["toxic"]: x["count"] for x in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), -1.0, 1.0, -5.0)
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(n_toxic).union(known.where("toxic = 0").orderBy(*order).limit(n_clean))
    path = storage.scratch_path(spark, "toxicity-sample")
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample.write.parquet(path)
    sample = spark.read.parquet(path).repartition(spark.sparkContext.defaultParallelism)

    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    words = words.where("word != ''").groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    share = min(total[1], n_toxic) / (min(total[1], n_toxic) + min(total[0], n_clean))
    expected = share * (F.col("in_toxic") + F.col("in_clean"))
    surplus = (F.col("in_toxic") - expected) / F.sqrt(expected)  # in standard deviations
    telling = words.where("in_toxic >= 3").withColumn("surplus", surplus).where("surplus > 4")
    telling = telling.orderBy(F.col("surplus").desc(), "word").limit(n_telling)
    plain = words.where("in_clean > 0").orderBy(F.xxhash64("word"), "word").limit(n_plain)
    unsigned = lambda rows: [s for x in rows.collect() if (s := symbols(x["word"]).replace(b"\0", b""))]
    positive, negative = unsigned(telling), unsigned(plain)
    if not positive or not negative:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), -1.0, 1.0, -5.0)
    model = train_machine(positive, negative)
    for _ in range(rounds):  # the words found in each round teach in all later ones
        margins, said, toxic = _spokesmen(sample, model)
        positive += [w for w, t in zip(said, toxic, strict=True) if t]
        negative += [w for w, t in zip(said, toxic, strict=True) if not t]
        model = train_machine(positive, negative)
    margins, _, toxic = _spokesmen(sample, model)
    weight = np.where(toxic, total[1] / max(toxic.sum(), 1), total[0] / max((~toxic).sum(), 1))
    return _calibrated(model, margins, toxic.astype(float), weight)


def _spokesmen(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The highest margin in each text of the sample, the word that has it, and whether the text is toxic."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def speak(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            worst = [shared.value.worst_word(x) for x in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "margin": [m for m, _ in worst], "word": [w for _, w in worst]})

    # One short row for each document of the sample, whose size is bounded.
    rows = sample.select("toxic", "text").mapInPandas(speak, "toxic int, margin double, word string")
    rows = rows.where("word != ''").toPandas().sort_values(["word", "margin", "toxic"])
    return rows["margin"].to_numpy(), [w.encode("latin-1") for w in rows["word"]], rows["toxic"].to_numpy() == 1


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that column `text` is toxic, to `docs`.

    Nothing but the text counts. A null, an empty text and one without words get the score of the lowest margin. All
    rows and columns stay; an earlier column `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x or "") for x in texts], dtype="float64")

    return docs.withColumn("score", score("text"))

"""Text quality from learned word and character n-gram vectors.

Every word gives features: itself, its character n-grams with the word's borders, and,
if it repeats the word before it, one more. Features are hashed to rows of a vector
table. A text is the mean of its features' vectors, and a softmax layer turns the mean
into class shares. Stochastic gradient descent learns table and layer from labelled texts.

Both are linear, so a learned feature has one number for its pull between the two
classes. A text's score needs only the sum of these numbers over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import extended, slices
from fondolake.llm.shingles import mix
from fondolake.llm.words import WordNumbers

# Labelled texts to learn from, at most.
TRAINING_TEXTS = 2000
BUCKETS = 1 << 17
DIMENSIONS = 12
GRAMS = (3, 4, 5)
EPOCHS = 5
RATE = 5.0
REPEATED = 0  # the bucket of a word that repeats the one before it


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a position in ``words`` and a feature bucket."""
    text = "\n" + "\n".join(words) + "\n"
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    border = characters == 10
    word = np.cumsum(border) - 1
    owners, hashes = [], []
    for n in GRAMS:
        count = len(characters) - n + 1
        if count <= 0:
            continue
        total = np.full(count, n, np.uint64)
        for i in range(n):
            total = mix(total + characters[i:count + i])
        inside = word[n - 2:n - 2 + count] == word[:count]
        owners.append(word[:count][inside]), hashes.append(total[inside])
    starts = np.flatnonzero(border)[:-1]
    place = (np.arange(len(characters)) - starts[np.minimum(word, len(starts) - 1)]).astype(np.uint64)
    whole = np.add.reduceat(mix(characters + (place << np.uint64(32))), starts)
    owners.append(np.arange(len(words))), hashes.append(mix(whole))
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _repeats(words: list[str]) -> int:
    return sum(map(str.__eq__, words[1:], words))


class QualityModel:
    """The chance that a text has label 1."""

    def __init__(self, labelled: list[tuple[str, int]], seed: int = 0):
        random = np.random.default_rng(seed)
        table = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
        layer, offset = np.zeros((DIMENSIONS, 2)), np.zeros(2)
        bags = []
        for text, label in labelled:
            words = text.split()
            if words:
                buckets = np.append(word_features(words)[1], np.full(_repeats(words), REPEATED))
                bags.append((*np.unique(buckets, return_counts=True), len(buckets), int(label)))
        steps, step = EPOCHS * len(bags), 0
        for _ in range(EPOCHS):
            for i in random.permutation(len(bags)):
                buckets, counts, n, label = bags[i]
                share = counts / n
                mean = share @ table[buckets]
                guess = np.exp(mean @ layer + offset)
                error = guess / guess.sum()
                error[label] -= 1
                rate = RATE * (1 - step / steps)
                table[buckets] -= rate * share[:, None] * (layer @ error)
                layer -= rate * np.outer(mean, error)
                offset -= rate * error
                step += 1
        self.pull = (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        self.offset = float(offset[1] - offset[0])

    def score(self, texts: list[str | None]) -> list[float]:
        """The share of label 1 for each text; a text without words has the share that the layer gives to nothing."""
        split = [text.split() if text else [] for text in texts]
        words = self.__dict__.setdefault("_words", WordNumbers(self._of_words, 2))
        words.learn(split)
        found = []
        for text in split:
            pull, n = words.of(text).sum(0) if text else (0.0, 0)
            again = _repeats(text)
            mean = (pull + again * self.pull[REPEATED]) / max(n + again, 1)
            found.append(float(1 / (1 + np.exp(-np.clip(mean + self.offset, -500, 500)))))
        return found

    def _of_words(self, words: list[str]) -> np.ndarray:
        """Per word the summed pull of its features, and their number."""
        owner, buckets = word_features(words)
        return np.column_stack([np.bincount(owner, self.pull[buckets], len(words)), np.bincount(owner, minlength=len(words))])


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> QualityModel:
    """A model of ``labels.quality`` (0 or 1) from at most about ``texts`` labelled texts.

    Joins on ``doc_id``; null texts and labels are left out. The choice depends on ``doc_id`` alone.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.filter(chance < F.lit(texts / max(known.count(), 1)))
    rows = (docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "quality").collect())  # at most about ``texts`` rows
    return QualityModel(sorted((row["text"], row["quality"]) for row in rows))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on).

    The whole text alone decides. Null and empty texts are scored like a text without
    words. Repeated rows are scored one by one, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array(shared.value.score(batch.column("text").to_pylist()))
            yield (batch.append_column("score", pa.array(found, pa.float64()))
                   .append_column("predicted", pa.array(found >= threshold).cast(pa.int32())))

    rows = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
    return rows.mapInArrow(score, extended(rows.schema, "score double, predicted int"))

"""Language of whole texts, from piece probabilities summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass along
the word gives. Expectation-maximisation learns the probabilities from labelled texts.
A text's languages are compared by the product over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import extended, slices
from fondolake.llm.words import WordNumbers

# Labelled texts of each language to learn from, at most.
TRAINING_TEXTS = 300
ROUNDS = 3
# Longer words are scored in parts of this many characters.
PART = 20
UNKNOWN = 1e-7
LETTERS = regex.compile(r"\p{L}+")


class Pieces:
    """Finds every vocabulary piece inside many words at once."""

    def __init__(self, vocabulary: list[str]):
        self.longest = max(map(len, vocabulary))
        hashes = np.array([self._hash(np.array([ord(c) for c in piece], np.uint64)) for piece in vocabulary])
        self.order = np.argsort(hashes)
        self.hashes, self.size = hashes[self.order], len(vocabulary)

    @staticmethod
    def _hash(characters: np.ndarray) -> np.uint64:
        total = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in characters:
                total = (total ^ c) * np.uint64(0x100000001B3) + np.uint64(0x9E3779B97F4A7C15)
        return total

    def inside(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of ``words``, and piece numbers by (length - 1, word, start); ``size`` where there is none."""
        lengths = np.array([len(w) for w in words])
        wide = int(lengths.max(initial=1))
        text = "".join(w.ljust(wide, "\0") for w in words)
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, wide).astype(np.uint64)
        found = np.full((min(self.longest, wide), len(words), wide), self.size, np.int32)
        total = np.zeros_like(characters)
        for n in range(len(found)):
            inside = wide - n
            total = (total[:, :inside] ^ characters[:, n:]) * np.uint64(0x100000001B3) + np.uint64(0x9E3779B97F4A7C15)
            at = np.minimum(np.searchsorted(self.hashes, total), self.size - 1)
            found[n, :, :inside] = np.where(self.hashes[at] == total, self.order[at], self.size)
        return lengths, found


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """By (position, word, language): the summed chance of all segmentations up to there.

    ``chances`` has a row per piece and a last row for characters outside the vocabulary.
    """
    _, words, wide = found.shape
    total = np.zeros((wide + 1, words, chances.shape[1]))
    total[0] = 1
    none = len(chances) - 1
    for end in range(1, wide + 1):
        for n in range(min(len(found), end)):
            piece = found[n, :, end - n - 1]
            chance = chances[piece]
            if n:
                chance = np.where((piece == none)[:, None], 0, chance)
            total[end] += total[end - n - 1] * chance
    return total


def _learn(words: Counter, pieces: Pieces, rounds: int) -> np.ndarray:
    """Piece probabilities of one language from its counted words."""
    listed = sorted(words)
    weights = np.array([words[w] for w in listed], float)
    lengths, found = pieces.inside(listed)
    chances = np.full((pieces.size + 1, 1), 1 / pieces.size)
    chances[-1] = UNKNOWN
    rows = np.arange(len(listed))
    for _ in range(rounds):
        ahead = forward(found, chances)[..., 0]
        whole = ahead[lengths, rows]
        behind = np.zeros_like(ahead)
        behind[lengths, rows] = 1
        counts = np.zeros(pieces.size + 1)
        for start in range(found.shape[2] - 1, -1, -1):
            for n in range(min(len(found), found.shape[2] - start)):
                piece = found[n, :, start]
                chance = np.where((piece == pieces.size) & (n > 0), 0, chances[piece, 0])
                through = chance * behind[start + n + 1]
                behind[start] += through
                counts += np.bincount(piece, weights * ahead[start] * through / whole, len(counts))
        chances[:-1, 0] = (counts[:-1] + 0.01) / (counts[:-1] + 0.01).sum()
    return chances[:, 0]


class LanguageModel:
    """Log probabilities of words by language."""

    def __init__(self, labelled: list[tuple[str, str]], vocabulary: list[str], rounds: int = ROUNDS):
        self.pieces = Pieces(vocabulary)
        counted: dict[str, Counter] = {}
        for text, language in labelled:
            counted.setdefault(language, Counter()).update(parts(text))
        counted = {language: words for language, words in counted.items() if words}
        self.languages = sorted(counted)
        learned = [_learn(counted[language], self.pieces, rounds) for language in self.languages]
        self.chances = np.stack(learned, 1) if learned else np.zeros((self.pieces.size + 1, 0))

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text with its share of the evidence."""
        split = [text.split() if text else [] for text in texts]
        words = self.__dict__.setdefault("_words", WordNumbers(self._of_words, len(self.languages) + 1))
        words.learn(split)
        found = []
        for text in split:
            *evidence, letters = words.of(text).sum(0) if text else np.zeros(len(self.languages) + 1)
            if not letters or not self.languages:
                found.append(("und", 0.0))
                continue
            best = int(np.argmax(evidence))
            found.append((self.languages[best], float(1 / np.exp(np.array(evidence) - evidence[best]).sum())))
        return found

    def _of_words(self, words: list[str]) -> np.ndarray:
        """Per word its log probability in each language, and its number of letters."""
        result = np.zeros((len(words), len(self.languages) + 1))
        owner, listed = [], []
        for i, word in enumerate(words):
            for part in parts(word):
                owner.append(i), listed.append(part)
        order = sorted(range(len(listed)), key=lambda i: len(listed[i]))
        for start in range(0, len(order), 5000):
            some = order[start:start + 5000]
            lengths, found = self.pieces.inside([listed[i] for i in some])
            total = forward(found, self.chances)[lengths, np.arange(len(some))]
            np.add.at(result, [owner[i] for i in some], np.column_stack([np.log(total), lengths]))
        return result


def parts(text: str) -> list[str]:
    """The lower-cased runs of letters in ``text``, long ones in parts."""
    runs = LETTERS.findall(text.lower())
    return [run[i:i + PART] for run in runs for i in range(0, len(run), PART)]


def learn_languages(labelled: DataFrame, vocabulary: list[str], texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages in ``lang``, from at most ``texts`` of the texts of each.

    Rows with a null ``text`` or ``lang`` are left out. The choice depends on ``doc_id`` alone.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("lang")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.lit(False)
    for language, n in counts.items():
        chosen = chosen | ((F.col("lang") == language) & (chance < texts / n))
    rows = usable.filter(chosen).select("text", "lang").collect()
    return LanguageModel([(row["text"], row["lang"]) for row in sorted(rows)], vocabulary)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    Texts that are null or have no letter get ``und`` and 0; any other text gets the nearest of
    the model's languages. Repeated rows are scored one by one, very long texts whole, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shared.value.score(batch.column("text").to_pylist())
            yield (batch.append_column("lang_pred", pa.array([x for x, _ in found], pa.string()))
                   .append_column("score", pa.array([x for _, x in found], pa.float64())))

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*names)
    return rows.mapInArrow(predict, extended(rows.schema, "lang_pred string, score double"))

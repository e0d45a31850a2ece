"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton runs once along the text. At each position it lists the pieces that end
there, longest first, and each relaxes the best score of the position (Viterbi). A
piece's score counts as its log probability, as in unigram models. Characters without a
piece fall back to their bytes.

Pieces hold no space mark after another character, so no piece spans the start of a
word, and every distinct word is cut once per worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.llm.batches import slices
from fondolake.llm.words import WordValues

SPACE = "▁"
WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
# How much less than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0

Vocabulary = tuple[tuple[str, float, str], ...]  # piece, score and kind by id


def read_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file; kinds are ``piece``, ``byte`` and ``control``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kinds = ("byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "piece"
             for i in range(model.vocab_size()))
    return tuple((model.id_to_piece(i), model.get_score(i), kind) for i, kind in enumerate(kinds))


def piece_file(folder: str | None = None) -> str:
    """The 32k-piece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def letter_pieces(model_file: str | None = None) -> list[str]:
    """The distinct pieces of letters alone, in lower case and without space marks."""
    pieces = {piece.strip(SPACE).lower() for piece, _, kind in read_vocabulary(model_file or piece_file()) if kind == "piece"}
    return sorted(piece for piece in pieces if piece.isalpha())


class PieceCoder:
    """Encodes texts to piece ids and back."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for number, (piece, score, kind) in enumerate(vocabulary):
            if kind == "piece":
                self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(vocabulary) if kind == "byte"}
        self.unknown_score = min(score for _, score, kind in vocabulary if kind == "piece") - UNKNOWN_PENALTY
        self.unknown_id = next(i for i, (_, _, kind) in enumerate(vocabulary) if kind == "control")
        self.raw = [bytes([int(piece[3:5], 16)]) if kind == "byte" else piece.encode() if kind == "piece" else b""
                    for piece, _, kind in vocabulary]
        whole = any(WORD_START.search(piece) for piece, _, kind in vocabulary if kind == "piece")
        self.whole = whole
        self.words = WordValues(lambda new: [np.array(self.best(word), "<i4").tobytes() for word in new],
                                limit=1_000_000)

    def best(self, text: str) -> list[int]:
        """The ids of the best cut of ``text``; of equal ones, the one whose last pieces are longest."""
        scores = [0.0] + [-np.inf] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        done = 0

        def fill(upto: int) -> None:
            # Positions where no piece ends, or none of one character, can be reached over an unknown one.
            for end in range(done + 1, upto + 1):
                score = scores[end - 1] + self.unknown_score
                if score > scores[end]:
                    scores[end], back[end] = score, (1, -1)

        for last, (length, number, score) in self.automaton.iter(text):
            end = last + 1
            if end > done + 1:
                fill(end - 1)
                done = end - 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], back[end] = total, (length, number)
        fill(len(text))
        ids, end = [], len(text)
        while end:
            length, number = back[end]
            if number >= 0:
                ids.append(number)
            else:
                raw = text[end - 1].encode("utf-8", "surrogatepass")
                ids += [self.bytes[b] for b in reversed(raw)] if self.bytes else [self.unknown_id]
            end -= length
        return ids[::-1]

    def split(self, text: str) -> list[str]:
        """``text`` with space marks, cut where no piece can span."""
        if "  " in text or SPACE in text or "\0" in text or text[0] == " " or self.whole:
            marked = SPACE + text.replace(" ", SPACE)
            return [marked] if self.whole else WORD_START.split(marked)
        return (SPACE + text.replace(" ", "\0" + SPACE)).split("\0")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each whole text; null and empty texts have none."""
        cut = [self.split(text) if text else [] for text in texts]
        self.words.learn(cut)
        return [np.frombuffer(b"".join(map(self.words.known.__getitem__, c)), "<i4") for c in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. It equals the encoded one unless that held the space mark itself."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def coder(vocabulary: Vocabulary) -> PieceCoder:
    """One coder for all tasks of a Python worker, with the words that it knows by then."""
    return PieceCoder(vocabulary)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids``, ``n_pieces`` and whether the ids decode to the text again (``restored``).

    Takes ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no
    ids. Repeated rows are encoded one by one, and an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, own = batch.column(1).to_pylist(), coder(vocabulary)
            ids = own.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array(np.diff(ends)).cast(pa.int64()),
                 pa.array([own.decode(x) == (text or "") for x, text in zip(ids, texts)])],
                ["doc_id", "ids", "n_pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, n_pieces long, restored boolean")

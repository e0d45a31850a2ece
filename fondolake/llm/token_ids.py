"""Token ids of whole texts with a public byte-level tokenizer.

The tokenizer's split rule starts a new piece at a space that has no other white
space beside it, so a text can be cut there and each part encoded by itself. Parts
repeat, and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import regex
from tokenizers import Tokenizer

from fondolake.llm.words import WordValues

# The split rule of the byte-level vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PART_START = re.compile(r"(?<=\S)(?= \S)")
# Where none of these occurs, every space stands between two characters that are no white space.
BESIDE_SPACE = ("\0", "  ", *(pair for c in "\t\n\v\f\r" for pair in (c + " ", " " + c)),
                *filter(str.isspace, map(chr, (*range(0x1C, 0x20), *range(0x80, 0x3001)))))
END_ID = 0
# Words whose ids a worker keeps, at about 200 bytes each.
KNOWN_WORDS = 700_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def parts(text: str | None) -> list[str]:
    """``text`` cut before its single spaces; joined again they are the text."""
    if not text:
        return []
    if any(map(text.__contains__, BESIDE_SPACE)):
        return PART_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


class TextEncoder:
    """Encodes texts as the tokenizers library does without adding special tokens.

    A text that spells out a special token is left to the library, which gives that token's id.
    """

    def __init__(self, tokenizer_json: str, known_words: int = KNOWN_WORDS):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.whole, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.markers = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.parts = WordValues(lambda new: map(self._encode, new), limit=known_words)
        self.pieces: dict[str, list[int]] = {}

    def _encode(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in (part,) if part[1:].isalpha() and part[0] == " " else PIECE.findall(part):
            known = self.pieces.get(piece)
            if known is None:
                as_letters = piece.encode().decode("latin-1").translate(self.letters)
                known = [token.id for token in self.tokenize(as_letters)]
                if len(piece) < 8:  # punctuation and short words, which stand in many parts
                    self.pieces[piece] = known
            ids += known
        return np.array(ids, self.dtype).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, closed by the end id; a null text counts as empty."""
        if len(self.pieces) > self.parts.limit // 4:
            self.pieces.clear()
        marked = {i: self.whole.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)
                  if text and any(map(text.__contains__, self.markers))}
        cut = [parts(text) if i not in marked else [] for i, text in enumerate(texts)]
        self.parts.learn(cut)
        end = np.array([END_ID], self.dtype).tobytes()
        return [np.frombuffer(b"".join(map(self.parts.known.__getitem__, c)) + end, self.dtype) if i not in marked
                else np.array([*marked[i], END_ID], self.dtype) for i, c in enumerate(cut)]


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; the default is the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str, known_words: int = KNOWN_WORDS) -> TextEncoder:
    """One encoder for all tasks of a Python worker, with the words that it knows by then."""
    return TextEncoder(tokenizer, known_words)

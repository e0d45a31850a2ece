"""Word shingles of whole texts as 64-bit hashes, and their similarity sketches."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, as sorted hashes.

    A-Z count as a-z, and words are what stands between white space of the ASCII
    range. A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _ODD + hashes[i:len(found) - width + 1 + i])
    return np.unique(total)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a set of hashes: two sets agree in a coordinate about as often as they overlap.

    In each round every item is hashed to a place and a value. The first ``size`` rounds
    hash the place as well, the next ``size`` rounds fill one place each, so that every
    coordinate is filled. Values of later rounds are larger and never replace earlier
    ones, so rounds beyond the first full sketch change nothing and several can be made at once.
    """
    filled = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done, at_once = 0, max(1, min(size, int(size * np.log(size) / max(len(items), 1)) + 1))
    while len(items) and done < 2 * size and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + at_once, 2 * size if done >= size else size), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] + (rounds + np.uint64(1)) * _ODD)
        place = hashed % np.uint64(size) if done < size else np.broadcast_to(rounds - np.uint64(size), hashed.shape)
        value = (rounds << np.uint64(52)) | (mix(hashed) >> np.uint64(12))
        np.minimum.at(filled, place.ravel().astype(np.int64), value.ravel())
        done += len(rounds)
    return filled


def bands(sketched: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` coordinates, each different by its position."""
    grouped = sketched.reshape(-1, rows)
    total = np.arange(len(grouped), dtype=np.uint64)
    for i in range(rows):
        total = mix(total * _ODD + grouped[:, i])
    return total

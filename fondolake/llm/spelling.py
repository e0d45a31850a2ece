"""Groups a vocabulary's spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The words stand in two sorted lists, one spelt forwards and one backwards, because two words
that are one edit apart share their first half or their last half. A word is compared
with the stretch of the list that shares its half. Neighbours in a sorted list share a
prefix, and the edit-distance rows of that prefix are computed once for all of them; where a
prefix is already two edits away, all words behind it are skipped. Only the three cells around
the diagonal can stay within one edit.

The lists are cut into blocks of bounded size, so a frequent prefix spreads over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.session import materialize

LETTERS = "a-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words of one list that one task compares.
BLOCK_WORDS = 100_000
QUERY_WORDS = 20_000
LAST = 0x10FFFF


def words(texts: DataFrame) -> DataFrame:
    """``word`` for every run of letters in ``text``, beside the other columns; only A-Z are lower-cased.

    Null texts give no word. Texts are read whole, however long.
    """
    plain = F.translate("text", CAPITALS, CAPITALS.lower())
    return texts.withColumn("word", F.explode(F.regexp_extract_all(plain, F.lit(f"[{LETTERS}]+"), F.lit(0)))).drop("text")


def letters_of(spelt: np.ndarray, width: int) -> np.ndarray:
    """The code points of each word in one row, closed by zeros."""
    return spelt.astype(f"U{width}").view(np.uint32).reshape(len(spelt), width)


def one_edit_apart(listed: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``asked`` and ``listed`` of words one edit apart that share the first half of the asked word.

    ``listed`` is sorted and has no repeated word.
    """
    width = max(listed.dtype.itemsize, asked.dtype.itemsize) // 4 + 3
    table, wanted = letters_of(listed, width), letters_of(asked, width)
    length = np.char.str_len(asked)
    half = length // 2
    column = np.arange(width)
    prefix = np.where(column < half[:, None], wanted, 0).astype(np.uint32)
    beyond = np.where(column == half[:, None], LAST, prefix).astype(np.uint32)
    spelt = listed.astype(f"U{width}")
    first = np.searchsorted(spelt, prefix.view(f"U{width}").ravel())
    end = np.searchsorted(spelt, beyond.view(f"U{width}").ravel())
    common = np.concatenate([[-1], np.argmin(np.c_[table[1:] == table[:-1]], axis=1)]) if len(table) else np.zeros(0, int)

    found_asked, found_listed = [], []
    who, low, high, rows = (np.zeros(0, np.int64),) * 3 + (np.zeros((0, 3), np.int8),)
    for depth in range(width - 2):
        new = np.flatnonzero((half == depth) & (first < end))
        who, low, high = (np.concatenate(pair) for pair in ((who, new), (low, first[new]), (high, end[new])))
        rows = np.concatenate([rows, np.tile(np.array([1, 0, 1], np.int8), (len(new), 1))])
        if not len(who):
            continue
        # Each state opens into the stretches that also share the next letter.
        starts = np.flatnonzero(common <= depth)
        a, b = np.searchsorted(starts, low), np.searchsorted(starts, high)
        state = np.repeat(np.arange(len(who)), b - a)
        branch = np.arange(len(state)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[state]
        low, high = starts[branch], np.append(starts, len(table))[branch + 1]
        who, old = who[state], rows[state]
        letter = table[low, depth]

        ended = letter == 0
        offset = length[who] - depth + 1
        close = ended & (offset >= 0) & (offset <= 2)
        close[close] = old[close, offset[close]] == 1
        found_asked.append(who[close])
        found_listed.append(low[close])

        left = np.minimum(old[:, 0] + (letter != wanted[who, depth - 1]), old[:, 1] + 1)
        middle = np.minimum(np.minimum(old[:, 1] + (letter != wanted[who, depth]), old[:, 2] + 1), left + 1)
        right = np.minimum(old[:, 2] + (letter != wanted[who, depth + 1]), middle + 1)
        rows = np.stack([left, middle, right], axis=1).astype(np.int8)
        near = ~ended & (rows.min(axis=1) <= 1)
        who, low, high, rows = who[near], low[near], high[near], rows[near]
    return (np.concatenate([np.zeros(0, np.int64), *found_asked]), np.concatenate([np.zeros(0, np.int64), *found_listed]))


def _nearest(block: pa.Table) -> pa.Table:
    """For each asked word of a block: how many listed words are near, and the most frequent of them."""
    block = block.sort_by("spelt")
    backward = block["backward"][0].as_py()
    spelt, count = np.array(block["spelt"].to_pylist()), block["n"].to_numpy()
    member = block["member"].to_numpy()
    listed, listed_count = spelt[member], count[member]
    plain = np.array([w[::-1] for w in listed.tolist()]) if backward else listed
    order = np.empty(len(listed), np.int64)
    order[np.argsort(plain)] = np.arange(len(listed))
    out = []
    for start in range(0, len(spelt) if len(listed) else 0, QUERY_WORDS):
        asked = spelt[start:start + QUERY_WORDS]
        who, which = one_edit_apart(listed, asked)
        if backward and len(who):  # the list of forward spellings has those that also share the first half
            mine = np.array([w[::-1] for w in asked.tolist()])
            width = max(mine.dtype.itemsize, plain.dtype.itemsize) // 4
            differ = letters_of(mine, width)[who] != letters_of(plain, width)[which]
            rest = (differ & (np.arange(width) < (np.char.str_len(mine) // 2)[who][:, None])).any(axis=1)
            who, which = who[rest], which[rest]
        best = np.lexsort((order[which], -listed_count[which], who))
        who, which = who[best], which[best]
        ids, at, near = np.unique(who, return_index=True, return_counts=True)
        names = asked[ids].tolist()
        out.append(pa.table({"word": pa.array([w[::-1] for w in names] if backward else names, pa.string()),
                             "n_near": near.astype(np.int64), "form_n": listed_count[which[at]],
                             "form": pa.array(plain[which[at]].tolist(), pa.string())}))
    return pa.concat_tables(out) if out else pa.table(
        {"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "form_n": pa.array([], pa.int64()),
         "form": pa.array([], pa.string())})


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``form``, ``form_n``), for words that have one."""
    blocks = -(-counts.count() // BLOCK_WORDS) * 2 or 1
    spellings = F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelt")),
                                  F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelt"))))
    listed = materialize(counts.select(spellings.alias("s"), "n").select("s.*", "n")
                         .repartitionByRange(blocks, "backward", "spelt")
                         .withColumn("block", F.spark_partition_id()))
    borders = (listed.groupBy("backward", "block").agg(F.min("spelt").alias("low"), F.max("spelt").alias("high"))
               .orderBy("backward", "low").collect())  # a few words for each block of 100,000

    def visit(batches):
        """Every word with the blocks that hold words sharing its half."""
        sides = {side: [b for b in borders if b["backward"] == side] for side in (False, True)}
        edges = {side: (np.array([b["low"] for b in own]), np.array([b["high"] for b in own]),
                        np.array([b["block"] for b in own])) for side, own in sides.items()}
        for batch in batches:
            spelt = batch["spelt"].to_pylist()
            side = batch["backward"].to_numpy(zero_copy_only=False)
            half = np.array([w[:len(w) // 2] for w in spelt])
            beyond = np.array([w[:len(w) // 2] + chr(LAST) for w in spelt])
            first, last = np.zeros(len(spelt), np.int64), np.zeros(len(spelt), np.int64)
            for backward, (low, high, _) in edges.items():
                mine = side == backward
                if mine.any():
                    first[mine] = np.searchsorted(high, half[mine])
                    last[mine] = np.searchsorted(low, beyond[mine])
            row = np.repeat(np.arange(len(spelt)), last - first)
            step = np.arange(len(row)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[row]
            target = np.zeros(len(row), np.int32)
            for backward, (_, _, block) in edges.items():
                mine = side[row] == backward
                target[mine] = block[step[mine]]
            moved = batch.select(["backward", "spelt", "n"]).take(pa.array(row))
            home = batch["block"].to_numpy()[row]
            yield moved.append_column("block", pa.array(target)).append_column("member", pa.array(home == target))

    return (listed.mapInArrow(visit, "backward boolean, spelt string, n long, block int, member boolean")
            .groupBy("backward", "block").applyInArrow(_nearest, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its established form: ``word, form, root, n, n_near, form_n``.

    ``counts`` holds each word once, with its number of occurrences ``n``; null words are left
    out, and so are other columns. ``form`` is the most frequent word one edit away (the first in
    code-point order among equals), if it is at least ``ratio`` times as frequent, else null.
    ``root`` is where following the forms ends, the word itself if it has none. ``ratio`` must be
    over 1, so that forms can't lead in a circle. An empty table gives an empty result.
    """
    counts = counts.filter("word is not null").select("word", F.col("n").cast("long").alias("n"))
    near = counts.join(near_words(counts), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    words = materialize(near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    # Each pass doubles the steps followed; counts grow by the ratio with every step, so few passes do.
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Text operators against brute force, public tokenizers, exact round trips and held-out rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fondolake.llm import queries
from fondolake.llm.language import learn_languages, predict_languages
from fondolake.llm.near_texts import linked_parts, near_texts
from fondolake.llm.packing import pack, plan_sequences, token_pieces
from fondolake.llm.pieces import PieceCoder, encode_pieces, letter_pieces, piece_file, read_vocabulary
from fondolake.llm.quality import learn_quality, score_quality
from fondolake.llm.sharding import communication_matrix, shuffle_into_shards
from fondolake.llm.shingles import bands, shingles, sketch
from fondolake.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from fondolake.session import materialize, scratch_dir

# Made up for these tests: blank, odd-spaced, mixed-script, very long and repeated texts.
ODD_TEXTS = [None, "", " ", "one", "two words", "a  b\n\n c ", "\x1c a \x85 b　c", "it's we'll 've", "日本語 テキスト é́ 😀",
             "<|endoftext|> <s>", "word " * 5000, "x" * 3000, "same text here", "same text here"]
SCHEMA = "doc_id long, text string, score string, shard string, lang string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "own", None, "en") for i, text in enumerate(ODD_TEXTS)]
    return materialize(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in ODD_TEXTS]


def _components(n: int, linked) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    low[i] = low[j] = min(low[i], low[j])
    return low


def test_token_files_hold_every_id(spark, odd, empty, expected_ids):
    path = scratch_dir(spark, "test-tokens")
    write_token_files(odd, path)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [list(r["ids"]) for r in rows] == [ids.tolist() for ids in expected_ids]
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(ids.tobytes()) for ids in expected_ids]
    lengths = [len(ids) for ids in expected_ids]
    assert [r["start"] for r in rows] == [sum(lengths[:i]) for i in range(len(lengths))]
    nothing = scratch_dir(spark, "test-tokens")
    write_token_files(empty, nothing)
    assert read_token_files(spark, nothing).count() == 0


def test_rank_codes_of_all_widths():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert decode_ranks(*encode_ranks(values[:n]), n).tolist() == values[:n].tolist()


def test_packing_is_gapless_and_whole(odd, empty, expected_ids):
    pieces = materialize(token_pieces(odd, with_ids=True))
    rows = pack(pieces).toPandas()
    whole = rows.sort_values("piece").groupby("doc_id")["ids"].apply(lambda ids: np.concatenate(list(ids)))
    assert [x.tolist() for x in whole.sort_index()] == [x.tolist() for x in expected_ids]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert ends.iloc[-1] <= 2048 and (sequence["offset"] == ends - sequence["length"]).all()
    cut = rows[rows.groupby("doc_id")["piece"].transform("max") > 0]
    assert (cut[cut["piece"] > 0]["length"] == 2048).all()
    assert pack(materialize(token_pieces(empty))).count() == 0


def test_plans_hold_each_piece_once_and_come_near_the_bound():
    chance = random.Random(5)
    for _ in range(30):
        capacity = chance.randint(5, 60)
        counts = {chance.randint(1, capacity): chance.randint(1, 40) for _ in range(12)}
        plan, placed = plan_sequences(counts, capacity), {}
        for pattern, n in plan:
            assert sum(length * each for length, each in pattern) <= capacity
            for length, each in pattern:
                placed[length] = placed.get(length, 0) + n * each
        assert placed == counts
        bound = -(-sum(length * n for length, n in counts.items()) // capacity)
        assert sum(n for _, n in plan) <= 1.23 * max(bound, sum(n for length, n in counts.items() if 2 * length > capacity)) + 1


def test_near_texts_equal_all_pairs(spark, odd, empty):
    chance = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):  # a text with copies that have more and more words changed
        base = [chance.choice(words) for _ in range(chance.choice([3, 40, 120]))]
        for _ in range(6):
            base = [w if chance.random() > 0.03 else chance.choice(words) for w in base]
            texts.append(" ".join(base).upper() if chance.random() < 0.3 else "\t".join(base))
    texts += ODD_TEXTS
    got = {r["doc_id"]: r for r in near_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()}
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found)} if len(found) == 1 else set(zip(found, found[1:])))
    low = _components(len(texts), lambda i, j: i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == low
    assert all(got[i]["kept"] == (low[i] == i) for i in range(len(texts)))
    assert near_texts(empty).count() == 0


def test_sketches_estimate_similarity_and_fill():
    items = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = sketch(items[:1500], 512), sketch(items[500:], 512)
    assert abs((a == b).mean() - 0.5) < 0.08
    single = sketch(items[:1], 120)
    assert single.max() < np.iinfo(np.uint64).max and len(bands(single, 5)) == 24
    assert len(shingles("A b a B a b", 2)) == 2


def test_linked_parts_follow_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 20, 2)] + [np.arange(900, 905, dtype=np.uint64)]
    assert linked_parts(sets, 80).tolist() == [0] * 10 + [10]


def test_pieces_score_best_of_all_cuts(odd, empty):
    vocabulary = read_vocabulary(piece_file())
    coder = PieceCoder(vocabulary)
    scores = {piece: score for piece, score, kind in vocabulary if kind == "piece"}
    worst = min(scores.values()) - 10
    for text in [t for t in ODD_TEXTS if t and len(t) < 100] + ["The quick brown fox, and the lazy dog; naïve café."]:
        marked = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[start] + scores.get(marked[start:end], worst if end - start == 1 else -np.inf)
                            for start in range(end)))
        ids = coder.encode([text])[0].tolist()
        unknown = sum(c not in scores for c in marked)
        assert sum(vocabulary[i][1] for i in ids if vocabulary[i][2] == "piece") + unknown * worst == pytest.approx(best[-1])
        assert coder.decode(np.array(ids)) == text
    rows = encode_pieces(odd, vocabulary).orderBy("doc_id").collect()
    assert all(r["restored"] for r in rows) and [r["n_pieces"] > 0 for r in rows] == [bool(t) for t in ODD_TEXTS]
    assert encode_pieces(empty, vocabulary).count() == 0


def test_shards_are_even_and_lose_nothing(odd, empty):
    rows = shuffle_into_shards(odd, shards=5, seed=1).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(ODD_TEXTS)))
    sizes = rows.groupby("shard")["slot"].apply(lambda s: len(s) if sorted(s) == list(range(len(s))) else -1)
    assert sizes.max() - sizes.min() <= 1 and sizes.min() > 0
    assert shuffle_into_shards(empty, shards=5).count() == 0
    matrix = communication_matrix([10, 0, 7], [6, 6, 5], np.random.default_rng(0))
    assert matrix.sum(0).tolist() == [6, 6, 5] and matrix.sum(1).tolist() == [10, 0, 7]


def test_held_out_languages(spark, sf001, odd, empty):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").toPandas()
    held_out = found[found["held_out"] & found["lang"].notna()]
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97
    model = learn_languages(odd, letter_pieces())
    rows = predict_languages(odd, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["und", "und", "und", "en"] and rows[0]["score"] == 0
    assert predict_languages(odd, learn_languages(empty, letter_pieces())).filter("lang_pred <> 'und'").count() == 0


def test_held_out_quality(spark, sf001, odd, empty):
    found = queries.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    kept = found[found["held_out"]].groupby("quality")["predicted"].mean()
    assert kept[1] > 0.97 and kept[0] < 0.1
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, quality int")
    rows = score_quality(odd, learn_quality(odd, labels)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(empty, learn_quality(empty, labels)).count() == 0

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seasonflow.llm import resampling
from seasonflow.llm.resampling import joined_crcs, resample, run_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def by_hand(docs, target, longest, buckets=10_000, percent=10):
    """doc_id to (n_features, weight, score, rank)."""
    bags = {i: Counter(zlib.crc32(x.encode()) % buckets for x in runs(text, longest)[1]) for i, text in docs}
    ours = sum(bags.values(), Counter())
    wanted = Counter(zlib.crc32(x.encode()) % buckets for text in target for x in runs(text, longest)[1])
    size, other = sum(ours.values()), sum(wanted.values())
    gain = lambda b: math.floor(
        1000 * math.log((wanted[b] + 1) * (size + buckets) / ((ours[b] + 1) * (other + buckets)))
    )
    scores = {}
    for i, bag in bags.items():
        weight = sum(gain(b) * n for b, n in bag.items())
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    long = [i for i, text in docs if len(runs(text, 1)[0]) >= 20]
    order = sorted(long, key=lambda i: (-scores[i][1], i))[: len(long) * percent // 100]
    rank = {i: n for n, i in enumerate(order, 1)}
    return {i: (sum(bags[i].values()), *scores[i], rank.get(i)) for i, _ in docs}


def test_crcs_of_joined_texts():
    rnd = random.Random(2)
    pairs = [(rnd.randbytes(rnd.randrange(40)), rnd.randbytes(rnd.choice([0, 1, 7, 300, 70_000]))) for _ in range(60)]
    one, other = (np.array([zlib.crc32(pair[i]) for pair in pairs], np.uint32) for i in (0, 1))
    got = joined_crcs(one, other, np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_runs_of_words_across_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 40)
    rnd = random.Random(3)
    texts = ["", "  ", "one", "One, one; ONE", "naïve\x85çé\xa0x", "a" * 300 + " b"]
    texts += ["".join(rnd.choice(["ab", "C", " ", ", ", "é", "-", "9"]) for _ in range(rnd.randrange(200))) for _ in range(40)]
    words, owner, crc = run_crcs([t.encode() for t in texts], 3)
    for i, text in enumerate(texts):
        plain, features = runs(text, 3)
        assert words[i] == len(plain)
        assert sorted(crc[owner == i].tolist()) == sorted(zlib.crc32(x.encode()) for x in features), text


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_one(spark, documents, longest):
    rnd = random.Random(longest)
    pick = lambda words, n: " ".join(f"{rnd.choice('wW')}{int(rnd.paretovariate(0.7)) % words}" for _ in range(n))
    docs = [(i, pick(3000 if i % 3 else 60, rnd.randrange(1, 120))) for i in range(1, 300)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, docs[0][1]), (404, docs[0][1])]
    target = [pick(60, 80) for _ in range(10)] + [None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = resample(documents(*docs), table, longest=longest).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == by_hand(docs, target, longest)
    assert sum(r["rank"] is not None for r in got) > 20


def test_odd_rows(documents):
    text = "these words are many enough to count as a document of at least twenty words in all since we go on"
    rows = [(7, text), (7, text), (None, text), *[(i, text) for i in range(10, 28)]]
    docs = documents(*rows).withColumnsRenamed({"lang": "weight", "source": "part"})
    got = resample(docs, docs).collect()
    assert len(got) == len(rows)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert resample(docs.filter("false"), docs).count() == 0
    assert all(r.weight < 0 for r in resample(docs, docs.filter("false")).collect())

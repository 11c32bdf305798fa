import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from seasonflow.llm import simhash
from seasonflow.llm.simhash import fingerprint, key_masks, linked_fingerprints, near_in_runs, ring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    """doc_id to the smallest id reached, from comparing all pairs of (doc_id, fingerprint)."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, x), (b, y) in itertools.combinations(prints, 2):
        if (x ^ y).bit_count() <= most:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in root}


def test_fingerprints_match_a_plain_count():
    rnd = random.Random(1)
    texts = ["", " \n", "One", "one two\tTHREE", "É\xa0b É c d", "a b c d " * 300, "x" * 5000]
    texts += [" ".join(rnd.choices(["Ab", "c", "ß", "DE-f"], k=rnd.randrange(1, 90))) for _ in range(50)]
    for text in texts:
        assert fingerprint(text.encode()) == by_hand(text), text[:50]


@pytest.mark.parametrize("most", [0, 1, 3, 4, 7])
def test_near_fingerprints_share_a_key_and_keep_its_budgets(most):
    rnd = random.Random(most)
    chains = ring(most)
    for _ in range(2000):
        apart = sum(1 << b for b in rnd.sample(range(64), rnd.randrange(most + 1)))
        kept = [i for i, chain in enumerate(chains) if all((apart & m).bit_count() <= n for n, m in enumerate(chain))]
        assert any(i in kept and not apart & mask for i, mask in key_masks(chains))


def test_links_within_a_key_connect_all_near_pairs():
    rnd = random.Random(5)
    centres = [rnd.getrandbits(64) for _ in range(6)]
    bits = list({c ^ sum(1 << b for b in rnd.sample(range(20, 64), rnd.randrange(5))) for c in centres for _ in range(60)})
    low = (1 << 13) - 1  # the first chain starts with the lowest bits
    bits.sort(key=lambda x: x & low)
    key = np.array([x & low for x in bits], np.int64)
    a, b = near_in_runs(key, np.zeros(len(bits), np.int64), np.array(bits, np.uint64), 4)
    assert len(a) < len(bits)
    root = list(range(len(bits)))
    for x, y in zip(a, b, strict=True):
        assert (bits[x] ^ bits[y]).bit_count() <= 4
        root = [root[x] if r == root[y] else r for r in root]
    chain = ring(4)[0]
    for x, y in itertools.combinations(range(len(bits)), 2):
        if all(((bits[x] ^ bits[y]) & m).bit_count() <= n for n, m in enumerate(chain)):
            assert root[x] == root[y]


@pytest.mark.parametrize("key_rows", [8192, 12])
def test_components_match_comparing_all_pairs(documents, monkeypatch, key_rows):
    monkeypatch.setattr(simhash, "KEY_ROWS", key_rows)
    rnd = random.Random(7)
    texts = [None, "", " ", "two words", "Two  Words", "two words more"]
    for _ in range(12):
        words = [f"w{rnd.randrange(900)}" for _ in range(150)]
        for _ in range(25):
            changed = list(words)
            for _ in range(rnd.randrange(4)):
                changed[rnd.randrange(150)] = f"n{rnd.randrange(10**6)}"
            texts.append(" ".join(changed))
    rnd.shuffle(texts)
    prints = [(i + 1, by_hand(text)) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in linked_fingerprints(documents(*enumerate(texts, 1))).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{x:016x}" for i, x in prints}
    expected = components(prints, 4)
    assert 12 < len(set(expected.values())) < len(texts)
    assert {i: r.component_id for i, r in got.items()} == expected


def test_odd_rows(spark, documents):
    docs = documents((5, "a b c"), (5, "a b c"), (5, "quite another text"), (None, "a b c"), (None, "alone here"), (9, None))
    docs = docs.withColumnsRenamed({"lang": "bits", "source": "component"})
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in linked_fingerprints(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (9, 9)]
    assert linked_fingerprints(docs.filter("false")).count() == 0

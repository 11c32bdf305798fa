import itertools
import random

import numpy as np

from seasonflow.llm import near_duplicates
from seasonflow.llm.near_duplicates import (
    common_shingles,
    keep_one_of_each,
    near_duplicate_classes,
    shingles,
    signatures,
    similarity,
    spanning_links,
)


def made_up(rnd, words):
    return [f"w{rnd.randrange(5000)}" for _ in range(words)]


def edited(rnd, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return words


def brute_force(texts, threshold=0.8):
    bags = {i: shingles((t or "").encode()) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(texts), 2):
        if len(bags[a]) and len(bags[b]) and similarity(bags[a], bags[b]) >= threshold:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in texts}


def test_classes_match_comparing_all_pairs(documents):
    rnd = random.Random(8)
    passage = made_up(rnd, 60)  # shared by many texts that are otherwise unlike
    texts = {i: " ".join(made_up(rnd, 80) + passage) for i in range(40)}
    original = made_up(rnd, 150)
    texts |= {100 + i: " ".join(edited(rnd, original, i % 6)) for i in range(60)}
    texts |= {200: " ".join(original), 201: "\n".join(original), 202: None, 203: "", 204: " ", 205: "two words", 206: "two  words"}
    texts |= {207: "two other", 208: "again and " * 400, 209: "again and " * 390}
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(*texts.items())).collect()}
    assert got == brute_force(texts)


def test_similar_pairs_in_a_family_of_almost_similar_pages(documents, monkeypatch):
    # Pages of one template are 0.77 similar; 60 of 300 have an edited copy that is 0.81 similar.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 70)
    rnd = random.Random(5)
    template = made_up(rnd, 400)
    texts = {i: template + made_up(rnd, 58) for i in range(300)}
    texts |= {1000 + i: texts[i][:-46] + made_up(rnd, 46) for i in range(60)}
    texts = {i: " ".join(words) for i, words in texts.items()}
    expected = brute_force(texts)
    assert len(set(expected.values())) == 300
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(*texts.items())).collect()}
    assert got == expected


def test_common_shingles_and_spanning_links():
    rnd = random.Random(3)
    bags = [np.array([rnd.randrange(30) for _ in range(rnd.randrange(1, 60))], np.uint64) for _ in range(12)]
    common = common_shingles(bags[:5], bags[5:])
    for i, j in itertools.product(range(5), range(7)):
        a, b = bags[i], bags[5 + j]
        assert common[i, j] / (len(a) + len(b) - common[i, j]) == similarity(a, b)
    marked = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 0, 1]], bool)
    links = spanning_links(marked)
    assert len(links) == 4 and all(marked[x] for x in links) and {i for i, _ in links} == {0, 1, 2}


def test_signatures_agree_as_often_as_texts_are_similar():
    rnd = random.Random(1)
    original = made_up(rnd, 400)
    pairs = [(original, edited(rnd, original, n)) for n in (2, 8, 20, 60)] + [(["a", "b"] * 300, ["a", "b"] * 200)]
    for a, b in pairs:
        bags = [shingles(" ".join(x).encode()) for x in (a, b)]
        one, other = signatures(bags, coordinates=4000)
        assert abs(np.mean(one == other) - similarity(*bags)) < 0.04


def test_one_of_each_stays(documents):
    text = " ".join(made_up(random.Random(2), 50))
    docs = documents((3, text), (1, text), (2, "something else"), (4, None), (1, text))
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 1, 2, 4]
    assert near_duplicate_classes(docs.filter("false")).count() == 0

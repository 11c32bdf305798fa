import os
import random
import struct
from bisect import bisect_right

import pytest
from tokenizers import Tokenizer

from seasonflow.llm.bpe import TokenAutomaton, compile_merges, encode_documents

ODD = ["a", "aa", "A", " ", "\t", "\x1c", "\x85", "é", "é", "Σ", "İ", "<|endoftext|>", "'s", "'S", "1", "½", "!", "!!"]
ODD += ["🙂", "日本", "ß", "\xa0", "\0", "'", "ing", "the", "_", "́", "<|startoftext|>"]


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


def by_library(tokenizer, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, skip_special_tokens=False)


def test_automaton_encodes_like_the_library(vocabulary):
    automaton, tokenizer, rnd = TokenAutomaton(vocabulary), Tokenizer.from_file(vocabulary), random.Random(2)
    texts = ["".join(rnd.choices(ODD, k=rnd.randint(0, 12))) for _ in range(5000)]
    texts += ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randint(1, 25))) for _ in range(5000)]
    texts += [part * n for part in ("a", "ha", "!") for n in range(1, 120)]
    for text in texts:
        ids, decoded = automaton.encode(text)
        assert (ids, decoded) == by_library(tokenizer, text), repr(text)
        assert automaton.decode(ids) == decoded


def merged(text, merges):
    """Byte-pair merging as it is defined: each merge in turn, from left to right."""
    tokens = list(text)
    for u, v in merges:
        out = []
        for token in tokens:
            if out and (out[-1], token) == (u, v):
                out[-1] = u + v + "|"  # closed, so that it takes no part in this merge again
            else:
                out.append(token)
        tokens = [token.rstrip("|") for token in out]
    return tokens


def test_transitions_are_the_pairs_that_merging_leaves():
    rnd = random.Random(5)
    for _ in range(200):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            u, v = rnd.choice(tokens), rnd.choice(tokens)
            # As in training: a new token, from parts that stand side by side after all earlier merges.
            if u + v not in tokens and merged(u + v, merges) == [u, v]:
                tokens.append(u + v)
                merges.append((u, v))
        ids = {token: i for i, token in enumerate(tokens)}
        barred, number = compile_merges(len(ids), [(ids[u], ids[v], ids[u + v]) for u, v in merges])
        for x in tokens:
            for y in tokens:
                follows = bisect_right(barred[ids[x]], number[ids[y]]) % 2 == 0
                assert follows == (merged(x + y, merges) == [x, y]), (merges, x, y)


def test_documents(documents, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = {1: "Two words", 2: None, 3: "", 4: "long " * 30_000, 5: " \n"}
    got = {r.doc_id: r for r in encode_documents(documents(*texts.items()), vocabulary).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts.items():
        ids, decoded = by_library(tokenizer, text or "")
        assert (bytes(got[doc_id].ids), got[doc_id].decoded, got[doc_id].n_tokens) == (ids, decoded, len(ids) // 4)
    assert encode_documents(documents((1, "x")).filter("false"), vocabulary).count() == 0

import random
import re
from collections import Counter

from seasonflow.llm.host_rules import judge_by_host, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(documents):
    rnd = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a a", "é\xa0b c", "x\n" * 50, "1 2 3 4 5 " * 400]
    texts += ["".join(w + rnd.choice(" \n\t") for w in rnd.choices("ab&|<#", k=rnd.randint(1, 60))) for _ in range(150)]
    got = {r.doc_id: r for r in measured(documents(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), repr(text)


def test_small_hosts_are_shrunk_and_bad_hosts_dropped(documents):
    good = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    rows = [(i, good(i), "fine") for i in range(100)]
    rows += [(200 + i, good(i) if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(400 + i, good(i), f"host {i}") for i in range(8)] + [(500, "one bad text", "tiny"), (501, good(1), None)]
    got = {r.doc_id: r for r in judge_by_host(documents(*rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(100))
    assert not any(got[200 + i].kept for i in range(100))
    assert not got[200].base_failed
    assert 0 < got[500].host_rate < 1
    assert got[501].kept and got[501].host is None


def test_empty_table(documents):
    assert judge_by_host(documents((1, "x")).filter("false")).count() == 0

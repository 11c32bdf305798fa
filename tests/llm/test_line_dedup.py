import random

from seasonflow.llm.line_dedup import LineRuns, drop_repeated_lines, line_keys
from seasonflow.llm.tables import scratch_folder

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def expected(rows):
    """What stays of each text, line by line."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    owner = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), doc_id)
    return {
        doc_id: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or owner[key(x)] == doc_id)
        for doc_id, text in rows
    }


def test_matches_brute_force(spark, documents):
    rnd = random.Random(3)
    lines = ["", " ", "short", "A line that repeats", "  a LINE that repeats\t", "Élan vital même", "élan vital même", "x" * 5000]
    lines += [f"line number {i}" for i in range(30)] + ["ÀÀÀÀÀÀÀÀÀ", "ÀÀÀÀÀÀÀÀÀÀ", "tail\rinside a line"]
    rows = [(i * 7 - 20, "\n".join(rnd.choices(lines, k=rnd.randint(1, 8)))) for i in range(60)] + [(1000, None), (1001, "")]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(*rows)).collect()}
    want = expected(rows)
    assert {i: r.text for i, r in got.items()} == want
    for doc_id, text in rows:
        assert got[doc_id].n_lines == (text or "").count("\n") + 1
        assert got[doc_id].n_dropped <= got[doc_id].n_lines


def test_runs_are_compacted_and_keep_every_key(spark, documents):
    runs = LineRuns(spark, scratch_folder(spark, "test-runs"))
    batches = [documents((i, f"shared by all batches\nonly in document {i}")) for i in range(7)]
    dropped = [runs.add(line_keys(batch)).count() for batch in batches]
    assert dropped == [0, 1, 1, 1, 1, 1, 1]
    assert all(len(level) <= runs.fanout for level in runs.levels)
    assert sum(spark.table(name).count() for level in runs.levels for name in level) == 8
    runs.close()


def test_rows_that_share_an_id_and_clashing_columns(spark, documents):
    docs = documents((1, "the same long line"), (1, "the same long line"), (2, "the same long line"), (None, "the same long line"))
    docs = docs.selectExpr("*", "'mine' AS n_lines", "'kept' AS key", "'kept' AS batch")
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.key, r.batch) for r in drop_repeated_lines(docs).collect())
    kept = "the same long line"
    assert got == [(0, kept, 1, "kept", "kept"), (1, kept, 1, "kept", "kept"), (1, kept, 1, "kept", "kept"), (2, "", 1, "kept", "kept")]


def test_empty_table(documents):
    assert drop_repeated_lines(documents((1, "x")).filter("false")).count() == 0

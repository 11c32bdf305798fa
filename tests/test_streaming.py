"""Every stream gives the same result however badly it is stopped."""

import datetime as dt

import pytest
from builders import frame, movie_g2, weekly_g1
from oracle import normalized

from seasonflow.params import RunParams
from seasonflow.sources import files
from seasonflow.sources.published import PublishedRollup
from seasonflow.streaming import facts as streams

P = RunParams(run_date=dt.date(2024, 2, 1))


def _dedup(stream, root):
    return [streams.start_fact_dedup(stream, f"{root}/sink", f"{root}/state")], lambda s: streams.deduplicated_facts(s, f"{root}/sink")


def _starters(stream, root):
    queries = streams.start_window_starters(stream, P, f"{root}/sink", f"{root}/state")
    return queries, lambda s: streams.window_starters_result(s, f"{root}/sink")


def _rollup(stream, root):
    query = streams.start_completion_rollup(stream, P, f"{root}/facts", f"{root}/rollup", f"{root}/state")
    return [query], lambda s: PublishedRollup(s, f"{root}/rollup").read()


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    rows = weekly_g1()
    for part in (rows[:9], rows[5:] + movie_g2()):  # some rows are delivered twice
        frame(spark, part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run(spark, landing, start, root):
    """Run the stream over all files; None if it was stopped."""
    stream = streams.read_fact_stream(spark, landing)
    queries, result = start(stream, root)
    for query in queries:
        try:
            query.awaitTermination()
        except Exception:
            return None
    return normalized(result(spark).collect())


@pytest.mark.parametrize("start", [_dedup, _starters, _rollup])
def test_stops_at_any_point(spark, landing, tmp_path, monkeypatch, start):
    undisturbed = _run(spark, landing, start, f"{tmp_path}/undisturbed")
    assert undisturbed
    write, mark = streams.BatchLog.write, streams.write_marker
    root = f"{tmp_path}/stopped"

    def stop(*args):
        raise KeyError("stopped for the test")

    def cut_off(spark, name, text):
        path, fs = files.file_system(spark, name)
        stream = fs.create(path, True)
        stream.write(bytearray(text[:9].encode()))
        stream.close()
        stop()

    def write_then_stop(log, batch_id, rows):
        write(log, batch_id, rows)
        stop()

    for target, name, replacement in (
        (streams, "write_marker", stop),  # the data are written, but no marker
        (streams, "write_marker", cut_off),
        (streams.BatchLog, "write", write_then_stop),
    ):
        with monkeypatch.context() as patch:
            patch.setattr(target, name, replacement)
            assert _run(spark, landing, start, root) is None
    assert streams.write_marker is mark
    assert _run(spark, landing, start, root) == undisturbed
    assert _run(spark, landing, start, root) == undisturbed


def test_starters_hold_nothing_between_batches(spark, landing, tmp_path):
    """Viewers that were counted lie in files, not in the memory of the stream, which would grow with them."""
    queries = streams.start_window_starters(streams.read_fact_stream(spark, landing), P, f"{tmp_path}/sink", f"{tmp_path}/state")
    for query in queries:
        query.awaitTermination()
    assert len(queries) == 1 and not queries[0].lastProgress["stateOperators"]
    # Some rows are delivered in both batches: each counts as a row, its viewer once.
    seen = {r.season_display_title: (r.starters, r.rows_seen) for r in streams.window_starters_result(spark, f"{tmp_path}/sink").collect()}
    assert seen == {"G1 S1": (4, len(weekly_g1()) + 4), "G2": (2, 3)}

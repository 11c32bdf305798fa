"""Refreshing the published rollup: reruns, retained history, vanished premieres."""

import datetime as dt
import tempfile
from seasonflow.params import RunParams
from seasonflow.sources.storage import storage_root

P = RunParams(run_date=dt.date(2024, 2, 1))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_same_folder_by_another_name(spark, monkeypatch, tmp_path):
    (tmp_path / "data").mkdir()
    monkeypatch.chdir(tmp_path)
    roots = {storage_root(spark, name, "rollup") for name in (f"{tmp_path}/data", f"file://{tmp_path}/data/")}
    assert len(roots) == 1

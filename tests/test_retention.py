"""The purge of expired sessions: what stays, a stop halfway and a second run."""

import os

import pytest

from sheetwise.plans.retention import OWNERS, expired_data_purge
from sheetwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_removed_and_remaining_rows_add_up(spark, folder, tmp_path, request):
    source, out = request.getfixturevalue(folder), str(tmp_path / "kept")
    report = expired_data_purge(spark, source, out).toPandas()
    assert len(report)
    for name in OWNERS:
        assert read_table(spark, source, name).count() == read_table(spark, out, name).count() + report[name].sum()
    assert expired_data_purge(spark, out, str(tmp_path / "again")).count() == 0


def test_a_stopped_purge_is_finished(spark, sf001, tmp_path, monkeypatch):
    import sheetwise.plans.retention as retention

    out, publish, finished = str(tmp_path / "kept"), retention.publish, []

    def stop_after_two(spark, written, path):
        if len(finished) == 2:
            raise KeyboardInterrupt
        finished.append(path)
        publish(spark, written, path)

    monkeypatch.setattr(retention, "publish", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        expired_data_purge(spark, sf001, out)
    monkeypatch.setattr(retention, "publish", publish)
    before = {path: os.stat(path).st_mtime_ns for path in finished}
    resumed = expired_data_purge(spark, sf001, out)
    assert {path: os.stat(path).st_mtime_ns for path in finished} == before
    whole = expired_data_purge(spark, sf001, str(tmp_path / "whole"))
    assert sorted(resumed.collect()) == sorted(whole.collect())
    for name in OWNERS:
        assert read_table(spark, out, name).count() == read_table(spark, str(tmp_path / "whole"), name).count()

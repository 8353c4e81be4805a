"""Test how the stateful operator chunks its output when every build produces a change record."""

from pyspark.sql import GroupedData
from pyspark.sql.functions import count

from buildtally.streaming import changes
from buildtally.streaming.landing import read_landing_stream
from buildtally.streaming.restating import LiveStats
from tests.support import land, record, rows


def test_state_entry_emits_changes_in_bounded_chunks(spark, tmp_path, monkeypatch):
    original_apply = GroupedData.applyInPandasWithState
    monkeypatch.setattr(changes, "STATE_ENTRIES", 1)
    monkeypatch.setattr(
        GroupedData,
        "applyInPandasWithState",
        lambda *args: original_apply(*args).observe("returned", count("*")),
    )
    land(
        f"{tmp_path}/in",
        "build_history",
        [record(n, seconds=60 * n) for n in range(2501)],
    )
    job = LiveStats(spark, f"{tmp_path}/out")
    query = job.start(
        read_landing_stream(spark, f"{tmp_path}/in", "build_history"), every=None
    )
    query.awaitTermination()
    columns = (
        "success",
        "duration_sec_max",
        "success_duration_min_50th",
        "success_duration_min_90th",
    )
    assert rows(job.read(), *columns) == [(2501, 150_000, 1250.0, 2250.0)]
    assert tuple(query.recentProgress[0].observedMetrics["returned"]) == (3,)

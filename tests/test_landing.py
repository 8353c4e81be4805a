"""Tests for limiting per-task memory use in the listings stream."""

import pyarrow.parquet as pq

from buildtally.plans.streams import stream_listed_details
from buildtally.streaming import landing
from buildtally.streaming.collection import LiveListedDetails
from tests.support import fetch, listing, rows, write_tables


def test_large_listings_land_in_separate_files_and_use_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    listings = [listing(every=range(1000), job=f"job-{n}") for n in range(6)]
    monkeypatch.setattr(landing, "BODY_BYTES_PER_FILE", len(listings[0]["body"]))
    input_dir = write_tables(
        tmp_path / "in", job_listings=listings, build_details=[fetch(7, job="job-5")]
    )
    original_conf = {
        name: spark.conf.get(name, None) for name in LiveListedDetails.settings
    }

    assert rows(
        stream_listed_details(spark, input_dir, f"{tmp_path}/out"), "job", "number"
    ) == [("job-5", 7)]
    files = tmp_path.glob("out/landing/job_listings/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [1] * 6
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "out/_stream/offsets/0").read_text()
    )
    assert {name: spark.conf.get(name, None) for name in original_conf} == original_conf

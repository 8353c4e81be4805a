"""Tests for the range index of stored build numbers: set membership and persistence in a history table."""

from random import Random

import pyarrow as pa

from buildtally.operators.number_ranges import (
    NUMBER_COUNT_EXPR,
    mark_stored,
    build_range_index,
)
from buildtally.plans.collection import ingest_incremental
from buildtally.sinks.history_table import HistoryTable
from tests.support import (
    fetch,
    make_history_df,
    land,
    listing,
    record,
    rows,
    corrupt_files,
)


def builds(spark, keys):
    return spark.createDataFrame(pa.table(list(zip(*keys)), ["job", "number"]))


def test_consecutive_numbers_form_one_range_per_block_and_filling_gap_merges_ranges(
    spark,
):
    index_df = build_range_index(
        builds(
            spark,
            [("job", number) for number in [*range(1, 5000), 3, 3] if number != 70],
        )
    )
    assert rows(index_df.selectExpr("inline(ranges)")) == [
        (1, 69),
        (71, 4095),
        (4096, 4999),
    ]
    merged_index_df = build_range_index(builds(spark, [("job", 70)]), index_df)
    assert rows(merged_index_df.selectExpr("inline(ranges)")) == [
        (1, 4095),
        (4096, 4999),
    ]


def test_index_contains_exactly_the_input_builds(spark):
    rng = Random(1)
    density_by_job = {"dense": 0.97, "sparse": 0.02, "": 0.5, "new": 0}
    numbers = [*range(-50, 4200), -(2**63), 2**63 - 2, 2**63 - 1]
    lookup_keys = [
        (job, number) for job in [*density_by_job, "every other"] for number in numbers
    ]
    stored_keys = [
        (job, number)
        for job, number in lookup_keys
        if rng.random() < density_by_job.get(job, number % 2)
    ]
    rng.shuffle(stored_keys)
    index_df = build_range_index(
        builds(spark, stored_keys[3000:]),
        build_range_index(builds(spark, stored_keys[:4000])),
    )
    assert rows(
        mark_stored(builds(spark, lookup_keys), index_df).filter("stored"),
        "job",
        "number",
    ) == sorted(stored_keys)
    assert rows(index_df.selectExpr(f"sum({NUMBER_COUNT_EXPR})")) == [
        (len(stored_keys),)
    ]


def test_incremental_ingest_fills_gap_without_reading_stored_records(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    land(
        input_dir / "build_history.parquet",
        "build_history",
        [record(number) for number in (1, 2, 4)],
    )
    land(input_dir / "job_listings.parquet", "job_listings", [listing([1, 2, 3, 4, 5])])
    land(input_dir / "build_details.parquet", "build_details", [fetch(4), fetch(5)])
    assert rows(
        ingest_incremental(spark, str(input_dir), str(output_dir)), "number"
    ) == [(5,)]

    corrupt_files(
        [
            *input_dir.glob("build_history.parquet/*"),
            *output_dir.glob("history/records/**/*.parquet"),
        ]
    )
    land(input_dir / "build_details.parquet", "build_details", [fetch(2), fetch(3)])
    assert rows(
        ingest_incremental(spark, str(input_dir), str(output_dir)), "number"
    ) == [(3,)]


def test_persisted_index_updates_when_base_table_grows_or_is_replaced(spark, tmp_path):
    def persist_and_read_ranges(records, version):
        history = HistoryTable(
            spark, str(tmp_path), make_history_df(spark, records), version=version
        )
        history.keep_index()
        return rows(history.index().selectExpr("inline(ranges)"))

    base_records = [record(1), record(2), record(3)]
    assert persist_and_read_ranges(base_records[:2], "first") == [(1, 2)]
    assert persist_and_read_ranges(base_records, "grown") == [(1, 3)]
    assert persist_and_read_ranges(
        [base_records[0], base_records[1] | {"number": 9}, base_records[2]], "edited"
    ) == [(1, 1), (3, 3), (9, 9)]

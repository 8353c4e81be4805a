"""Tests for how much the ledger reprocesses when a build's raw responses are rejected on successive days."""

from buildtally.operators import ledger
from buildtally.plans.collection import ingest_ledger
from tests.support import fetch, listing, response, rows, write_tables


def test_only_builds_awaiting_a_response_are_reprocessed(spark, tmp_path, monkeypatch):
    input_counts, original_fn = [], ledger._with_fates

    def spy_input_counts(responses_df, listed_df):
        input_counts.append((responses_df.count(), listed_df.count()))
        return original_fn(responses_df, listed_df)

    monkeypatch.setattr(ledger, "_with_fates", spy_input_counts)
    input_dir = write_tables(
        tmp_path / "in",
        job_listings=[listing(range(21), time="2025-10-01")],
        build_details=[fetch(number, start="2025-10-01") for number in range(1, 21)],
        detail_responses=[
            response(fetch(0, None, "2025-10-02")),
            response(fetch(0, start="2025-10-03")),
        ],
    )
    outcomes = rows(
        ingest_ledger(spark, input_dir, f"{tmp_path}/out"), "number", "fate"
    )
    assert outcomes == [(0, "rejected"), *((number, "stored") for number in range(21))]
    assert input_counts == [(22, 21), (2, 1), (2, 1)]

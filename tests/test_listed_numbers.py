"""Tests for the listing index against a set-based reference implementation."""

from random import Random

import pytest

from buildtally.operators.listed_numbers import build_listing_index, filter_listed
from buildtally.sources.answers import get_valid_listings
from tests.support import make_input_df, listing, rows

JOBS = ["known", "Known", "", "new"]
NUMBERS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 2**32, 2**63 - 1]


@pytest.fixture
def index_of(spark):
    return lambda listings, earlier=None: build_listing_index(
        get_valid_listings(make_input_df(spark, "job_listings", listings)), earlier
    )


def test_known_jobs_use_latest_builds_and_new_jobs_use_all_builds(spark, index_of):
    rng, known_jobs = Random(3), {"known", ""}

    def sample_build_numbers():
        return rng.choice(
            [None, [], rng.sample([*NUMBERS, None], 3), rng.sample(NUMBERS, 2) * 2]
        )

    polls = [(job, sample_build_numbers(), sample_build_numbers()) for job in JOBS * 5]
    expected = set()
    for job, latest_builds, all_builds in polls:
        preferred, fallback = (
            (latest_builds, all_builds)
            if job in known_jobs
            else (all_builds, latest_builds)
        )
        selected = fallback if preferred is None else preferred
        expected |= {(job, number) for number in selected or [] if number is not None}

    listings = [
        listing(latest_builds, all_builds, job)
        for job, latest_builds, all_builds in polls
    ]
    merged_index_df = index_of(listings[7:], earlier=index_of(listings[:12]))
    assert rows(merged_index_df) == rows(index_of(listings))

    builds_df = spark.createDataFrame(
        [(job, number) for job in JOBS for number in NUMBERS],
        "job string, number bigint",
    )
    assert rows(
        filter_listed(
            builds_df, merged_index_df, builds_df.filter(builds_df.job.isin(known_jobs))
        )
    ) == sorted(expected)


def test_index_size_scales_with_builds_not_polls(index_of):
    listings = [listing(range(first, first + 100)) for first in range(157)]
    assert rows(index_of(listings)) == [("job", word, -1, -1) for word in range(4)]

"""Outlier and change point detection for build durations."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from buildtally.functions.clock import to_date
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.joins import salted_join
from buildtally.operators.percentiles import (
    compute_duration_percentiles,
    percentile,
    rank_histogram,
    rank_durations,
)
from buildtally.operators.stats import filter_successful_builds
from buildtally.workspace import checkpoint


def duration_outliers(
    builds: DataFrame, mad_threshold: float = 6, min_successes: int = 10
) -> DataFrame:
    """Find builds over `mad_threshold` median absolute deviations slower than their job's median successful build."""
    builds = checkpoint(
        builds.selectExpr("job", "number", "result", "agent", "duration_sec")
    )
    histogram = rank_durations(filter_successful_builds(builds), ["job"]).filter(
        f"population >= {min_successes:d}"
    )
    medians = summarize(histogram, ["job"], median_sec=percentile("duration_sec", 50))
    abs_deviations = histogram.join(medians, "job").selectExpr(
        "job", "median_sec", "builds", "abs(duration_sec - median_sec) AS distance"
    )
    job_stats = summarize(
        rank_histogram(abs_deviations, ["job"], "distance", "builds"),
        ["job", "median_sec"],
        mad_sec=percentile("distance", 50),
    )
    builds_with_stats = salted_join(
        builds, job_stats.filter("mad_sec > 0"), ["job"], "number"
    )
    return builds_with_stats.filter(
        f"duration_sec > median_sec + {mad_threshold:f} * mad_sec"
    )


def detect_duration_change_points(
    builds: DataFrame, min_days: int = 5, min_ratio: float = 1.25
) -> DataFrame:
    """Split each job's daily median durations into stable segments using binary segmentation.

    Spark first aggregates the builds to one exact median per job and day, so the length of each job's
    series is bounded by the number of calendar days.
    """
    builds_with_day = with_columns(
        filter_successful_builds(builds), day=to_date("start_time")
    )
    medians = compute_duration_percentiles(
        builds_with_day, ["job", "day"], median_sec=50
    )
    point_struct = "struct(day, bigint(2 * median_sec) AS halves)"
    series = summarize(
        medians, ["job"], points=f"sort_array(collect_list({point_struct}))"
    )
    return series.selectExpr(
        "job", "points.day AS days", "points.halves AS halves"
    ).mapInArrow(
        _make_segmenter(min_days, Fraction(str(min_ratio))),
        "job string, first_day date, last_day date, days bigint, level_sec double",
    )


def _make_segmenter(min_days: int, min_ratio: Fraction):
    """Create the `mapInArrow` function. Medians are integer half-seconds, so tie and ratio comparisons are exact."""

    def find_segments(prefix_sums: list[int]) -> Iterator[tuple[int, int]]:
        pending = [(0, len(prefix_sums) - 1)]
        while pending:
            start, stop = pending.pop()
            split = find_best_split(prefix_sums, start, stop)
            if split is None:
                yield start, stop
            else:
                pending += [(start, split), (split, stop)]

    def find_best_split(prefix_sums: list[int], start: int, stop: int) -> int | None:
        def scaled_means(split: int) -> tuple[int, int]:
            """Return the numerators of the left and right means over a common denominator."""
            return (prefix_sums[split] - prefix_sums[start]) * (stop - split), (
                prefix_sums[stop] - prefix_sums[split]
            ) * (split - start)

        def error_reduction(split: int) -> Fraction:
            left, right = scaled_means(split)
            return Fraction((left - right) ** 2, (split - start) * (stop - split))

        split = max(
            range(start + min_days, stop - min_days + 1),
            key=error_reduction,
            default=None,
        )
        return (
            split
            if split is not None
            and max(scaled_means(split)) > min_ratio * min(scaled_means(split))
            else None
        )

    def segment_jobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for job, days, medians_half_sec in zip(*batch.to_pydict().values()):
                prefix_sums = [0, *accumulate(medians_half_sec)]
                for start, stop in find_segments(prefix_sums):
                    mean_sec = (prefix_sums[stop] - prefix_sums[start]) / (
                        2 * (stop - start)
                    )
                    rows.append(
                        (job, days[start], days[stop - 1], stop - start, mean_sec)
                    )
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)),
                    names=["job", "first_day", "last_day", "days", "level_sec"],
                )

    return segment_jobs

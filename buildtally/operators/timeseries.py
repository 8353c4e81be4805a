"""Regular time series: bucketing, report ranges, gap filling and rounding."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from buildtally.functions.arithmetic import one_decimal
from buildtally.functions.clock import (
    DAY,
    HOUR,
    bucket_start,
    add_seconds,
    seconds_between,
)
from buildtally.functions.literals import timestamp_literal
from buildtally.operators.frames import with_columns, over
from buildtally.schemas import METRICS

# Reports cover two weeks by default. Ranges of up to one day use hourly buckets.
DEFAULT_RANGE_HOURS = 336
MAX_HOURLY_RANGE_HOURS = 24


def bucket_width(range_hours: int | str) -> str:
    """Return a SQL expression for the bucket width, in seconds, of a report spanning `range_hours`."""
    return f"IF({range_hours} <= {MAX_HOURLY_RANGE_HOURS}, {HOUR}, {DAY})"


@dataclass(frozen=True)
class ReportRange:
    """A lookback window of `hours` before `as_of`. With `hours=None`, each row's `range_hours` column is used.

    Most properties are SQL expressions, which Spark constant-folds when all rows share one range.
    """

    as_of: datetime
    hours: int | None = DEFAULT_RANGE_HOURS

    @property
    def columns(self) -> list[str]:
        """The input columns required to resolve the SQL expressions."""
        return ["range_hours"] if self.hours is None else []

    @property
    def start(self) -> datetime:
        """The cutoff as a datetime, for a range shared by all rows. No reported build starts before it."""
        return self.as_of - timedelta(
            hours=min(self.hours, (self.as_of - datetime.min) // timedelta(hours=1))
        )

    @property
    def length(self) -> str:
        """The range length in hours."""
        return "range_hours" if self.hours is None else f"{self.hours:d}"

    @property
    def hourly(self) -> str:
        """Whether the range is short enough for hourly buckets."""
        return f"{self.width} = {HOUR}"

    @property
    def width(self) -> str:
        """The bucket width in seconds."""
        return bucket_width(self.length)

    @property
    def cutoff(self) -> str:
        """The exclusive lower bound on the start time of reported buckets."""
        return add_seconds(timestamp_literal(self.as_of), f"-{HOUR}L * {self.length}")


def with_time_bucket(df: DataFrame, width: int | str) -> DataFrame:
    """Add a `bucket` column that assigns each build's start time to a bucket of `width` seconds."""
    return with_columns(df, bucket=bucket_start("start_time", width))


def fill_gaps(stats_df: DataFrame, keys: list[str], width: int | str) -> DataFrame:
    """Add rows for the missing buckets between each series' first and last, with null value columns.

    Each row is exploded to fill the gap after it, which avoids joining to a calendar table.
    """
    next_bucket = f"lead(bucket) {over(keys, 'bucket')}"
    steps_df = stats_df.selectExpr(
        "*",
        f"coalesce({seconds_between('bucket', next_bucket)} div {width}, 1) AS _steps",
    )
    value_cols = [name for name in stats_df.columns if name not in (*keys, "bucket")]
    return steps_df.selectExpr(
        "*", "explode(sequence(0, _steps - 1)) AS _step"
    ).selectExpr(
        *keys,
        f"{add_seconds('bucket', f'_step * {width}')} AS bucket",
        *(f"IF(_step = 0, {name}, NULL) AS {name}" for name in value_cols),
    )


def report_range(stats_df: DataFrame, report_range: ReportRange) -> DataFrame:
    """Keep buckets that start after the cutoff, with no upper bound. The bucket containing the cutoff is dropped."""
    return stats_df.filter(f"bucket > {report_range.cutoff}")


def round_metrics(df: DataFrame) -> DataFrame:
    """Round floating-point metrics to one decimal place, half to even."""
    return df.selectExpr(
        *(
            f"{one_decimal(name)} AS {name}" if METRICS.get(name) == "double" else name
            for name in df.columns
        )
    )


def fill_null_metrics(df: DataFrame) -> DataFrame:
    """Replace null metrics with 0."""
    return df.selectExpr(
        *(
            f"coalesce({name}, 0) AS {name}" if name in METRICS else name
            for name in df.columns
        )
    )


def sort_chronologically(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort rows by the series keys, then by time bucket."""
    return df.orderBy(*keys, "bucket")

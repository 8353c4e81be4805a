"""A bitmap index of the builds the server has listed: one bit per build, one row per job and 64 consecutive numbers.

Every poll repeats builds from earlier polls. Partial aggregation deduplicates them before the shuffle, so the index
grows with the number of builds rather than polls, and indexing a redelivered listing is idempotent.

Which array of a listing applies depends on whether its job has a history, which may change between runs. The
index therefore stores both variants: `if_known` for a job with a history, and `if_new` for one without.
"""

from pyspark.sql import DataFrame

from buildtally.functions.builds import BITMAP_BIT_MASK, BITMAP_WORD_INDEX
from buildtally.operators.frames import summarize
from buildtally.operators.joins import salted_join

LISTED_NUMBERS = {
    "job": "string",
    "word": "bigint",
    "if_known": "bigint",
    "if_new": "bigint",
}

# If either array is null, fall back to the other.
_LISTING_VARIANTS = """inline(array(
    named_struct('numbers', latest_numbers, 'if_known', true, 'if_new', all_numbers IS NULL),
    named_struct('numbers', all_numbers, 'if_known', latest_numbers IS NULL, 'if_new', true)))"""


def build_listing_index(
    listings: DataFrame, previous_index: DataFrame | None = None
) -> DataFrame:
    """Build the index from usable, decoded listings, merging in `previous_index` if given."""
    entries = listings.selectExpr("job", _LISTING_VARIANTS).selectExpr(
        "*", "explode(numbers) AS number"
    )
    mask_exprs = (
        f"IF({variant}, {BITMAP_BIT_MASK}, 0L) AS {variant}"
        for variant in ("if_known", "if_new")
    )
    masks = entries.selectExpr("job", f"{BITMAP_WORD_INDEX} AS word", *mask_exprs)
    combined = masks if previous_index is None else masks.unionByName(previous_index)
    return summarize(
        combined, ["job", "word"], if_known="bit_or(if_known)", if_new="bit_or(if_new)"
    )


def filter_listed(
    df: DataFrame, listing_index: DataFrame, history: DataFrame
) -> DataFrame:
    """Keep rows whose build is in `listing_index`. The `history`, or its index, determines which jobs are known."""
    known_jobs = history.selectExpr("job", "true AS known").distinct()
    bitmap = salted_join(listing_index, known_jobs, ["job"], "word", "left").selectExpr(
        "job", "word AS _word", "IF(known, if_known, if_new) AS _listed"
    )
    joined = df.selectExpr("*", f"{BITMAP_WORD_INDEX} AS _word").join(
        bitmap, ["job", "_word"]
    )
    return joined.filter(f"(_listed & {BITMAP_BIT_MASK}) <> 0").selectExpr(*df.columns)

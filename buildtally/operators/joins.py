"""Salted joins for skewed keys, and a bitmap filter that prunes a large table without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from buildtally.operators.frames import summarize

SALTS = 8

# Maximum number of rows in a bitmap filter, regardless of input size: two integers per row, 64 million filter bits.
SIEVE_WORDS = 1 << 20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: str,
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join a large DataFrame to a per-key lookup, salting the join key to mitigate skew.

    Spark broadcasts the lookup if it is small enough. Otherwise, each key's rows are distributed by a hash of
    `salt_by` across `salts` copies of its lookup row. The salt also gives the join dedicated shuffles that no
    adjacent operator depends on, which adaptive query execution requires to split remaining skewed partitions.
    This also applies with `salts=1`, which suits a lookup nearly as large as `df`.
    """
    salted = df.selectExpr("*", f"pmod(hash({salt_by}), {salts:d}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salts - 1:d})) AS _salt"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def bitmap_filter(
    df: DataFrame, lookup: DataFrame, keys: list[str], num_words: int = SIEVE_WORDS
) -> DataFrame:
    """Keep rows whose keys occur in `lookup`, plus possible false positives, without shuffling `df`.

    The lookup keys are hashed into a fixed-size bitmap, and only the bitmap is broadcast. Rows with the same
    key are kept or dropped together. Saturating the bitmap with many keys only raises the false positive rate.
    """
    return split_by_bitmap(df, lookup, keys, num_words)[0]


def split_by_bitmap(
    df: DataFrame, lookup: DataFrame, keys: list[str], num_words: int = SIEVE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that pass `bitmap_filter` and the rest, whose keys are definitely not in `lookup`."""
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words:d})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = broadcast(
        summarize(lookup, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})")
    )
    join_condition = expr(f"{word_index} = _word AND ({bit_mask} & _bits) <> 0")
    return df.join(bitmap, join_condition, "left_semi"), df.join(
        bitmap, join_condition, "left_anti"
    )

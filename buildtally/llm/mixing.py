"""Mix sources to target weights with a low-discrepancy schedule. Sizes are measured in words.

The mix is a sequence of slots, each holding one fixed-size block of words. A slot's van der Corput point
(its bit-reversed index) falls into one source's interval of the cumulative weights, and that source's n-th slot
is assigned its n-th block. Every contiguous range of the mix therefore contains each source's share of the blocks,
up to a logarithmic error. A source's blocks are built by concatenating its documents and splitting the result,
with a new pseudo-random document order for each epoch.

Only ids and sizes are shuffled until the texts are requested. Running totals within a source are computed in two
stages to tolerate any skew between sources; only the table with one row per source is sorted globally.
"""

from math import isqrt

from pyspark.sql import DataFrame

from buildtally.llm.documents import TEXT, with_document_struct
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    top_n_per_group,
    summarize,
)
from buildtally.operators.joins import salted_join
from buildtally.operators.ordered import running_sums
from buildtally.workspace import checkpoint

BLOCK_WORDS, MAX_PASSES = 2048, 3
# Assigns weights 1, 2, 3, 1, ... to the sources in code point order.
CYCLIC_WEIGHTS = "pmod(row_number() OVER (ORDER BY source NULLS LAST) - 1, 3) + 1"

_KEY = (
    f"named_struct('doc_id', doc_id, 'source', source, 'text_hash', xxhash64({TEXT}))"
)
_SPACE = r"[\x20\x09-\x0D]"
_VISIBLE = r"[^\x20\x09-\x0D]"
_POINTS_PER_CELL = 4096
_POSITIONS_PER_BUCKET = 1 << 32


class Mix:
    """A mixing schedule for documents with `doc_id`, `source` and `text`, deterministic given the input and `seed`.

    `weight` is a SQL expression over the per-source columns `source`, `n_docs` and `source_size`, for example
    `sqrt(source_size)` or `map('web', 1, 'books', 4)[source]`. Sources without a positive weight are not sampled.
    A budget of `scale` times the corpus word count is allocated by weight. Each target is capped at `max_passes`
    times the source's size, and the excess is redistributed among the other sources. Each source contributes its
    target, rounded to the nearest word.

    Null sources and ids are treated as ordinary values. A null or blank text has no words and is never sampled, and
    a long text spans multiple blocks. Rows are deduplicated by id, source and text. Empty input produces no slots.

    `sources` holds each source's `target`. `pieces` maps each word range (`first_word`, `n_words`) of a document
    (`key`) in an `epoch` to a `slot` and an `offset` within it. Slot numbers are not consecutive.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: str,
        scale: float = 1.0,
        max_passes: int = MAX_PASSES,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ):
        self._docs = docs
        doc_sizes = docs.selectExpr(
            f"{_KEY} AS key", f"bigint(regexp_count({TEXT}, r'{_VISIBLE}+')) AS size"
        ).distinct()
        doc_sizes = with_columns(checkpoint(doc_sizes), origin="struct(key.source)")
        sources = summarize(
            doc_sizes, ["origin"], n_docs="count(*)", source_size="sum(size)"
        )
        self.sources = checkpoint(
            _allocate_targets(
                with_columns(sources, source="origin.source"), weight, scale, max_passes
            )
        )
        self._sized = checkpoint(
            salted_join(doc_sizes, self.sources, ["origin"], "key")
        )
        blocks = _split_into_blocks(self._sized, block_words, seed)
        self.pieces = blocks.join(
            _assign_slots(self.sources, block_words), ["origin", "block"]
        ).drop("origin", "block")

    def usage(self) -> DataFrame:
        """Return each document's `size`, source size and `target`, scheduled word count (`taken`) and `first_slot`."""
        doc_usage = summarize(
            self.pieces, ["key"], taken="sum(n_words)", first_slot="min(slot)"
        )
        return self._sized.join(doc_usage, "key", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, once for each epoch that samples them.

        If a source reaches its target partway through a document, that copy is included in full when at least half
        of its words are scheduled, and dropped otherwise. Texts are never truncated, and each source deviates from
        its target by at most half a document.
        """
        copies = summarize(
            self.pieces,
            ["key", "epoch", "size"],
            taken="sum(n_words)",
            at="min(struct(slot, offset))",
        )
        selected_copies = checkpoint(copies.filter("2 * taken >= size"))
        scheduled_docs = top_n_per_group(
            with_document_struct(self._docs, key=_KEY), ["key"], "key"
        ).join(selected_copies, "key")
        return scheduled_docs.orderBy("at.slot", "at.offset").select("document.*")


def _allocate_targets(
    sources: DataFrame, weight: str, scale: float, max_passes: int
) -> DataFrame:
    """Add `target`, computed by water-filling, and `quota`, the target rounded to whole words.

    Sources saturate in order of their cap-to-weight ratio. Each row computes the remaining words per unit of weight
    assuming all preceding sources are saturated. This is an underestimate unless they really are, so the true water
    level is the maximum over all rows.
    """
    weighted = with_columns(sources, weight=f"greatest(double({weight}), 0D)")
    capped = with_columns(
        weighted, cap=f"if(weight > 0, source_size * {max_passes:d}, 0)"
    )
    preceding_caps_expr = f"sum(cap) OVER (ORDER BY try_divide(cap, weight), origin {ROWS_THROUGH_CURRENT}) - cap"
    remaining_words_expr = (
        f"sum(source_size) OVER () * {scale!r}D - ({preceding_caps_expr})"
    )
    remaining_weight_expr = f"sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, origin DESC {ROWS_THROUGH_CURRENT})"
    with_levels = with_columns(
        capped, level=f"try_divide({remaining_words_expr}, {remaining_weight_expr})"
    )
    targets = with_columns(
        with_levels, target="least(cap, weight * coalesce(max(level) OVER (), 0))"
    )
    return with_columns(targets, quota="bigint(rint(target))").drop("cap", "level")


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to every `block` of every source.

    The points of 2^k slots are a permutation of the integers below 2^k. Each source's interval of the cumulative
    weights is as long as its block count, so it gets exactly one slot per block. Slots whose point falls outside
    every interval are unused.
    """
    block_counts = sources.filter("quota > 0").selectExpr(
        "origin", f"(quota - 1) div {block_words:d} + 1 AS blocks"
    )
    n_bits = max(
        1,
        (
            block_counts.selectExpr("coalesce(sum(blocks), 1)").first()[0] - 1
        ).bit_length(),
    )
    cumulative = block_counts.selectExpr(
        "*", f"sum(blocks) OVER (ORDER BY origin {ROWS_THROUGH_CURRENT}) AS high"
    )
    intervals = with_columns(cumulative, low="high - blocks").selectExpr(
        "*",
        f"explode(sequence(low div {_POINTS_PER_CELL}, (high - 1) div {_POINTS_PER_CELL})) AS cell",
    )
    bit_reversal_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {n_bits - 1 - bit})"
        for bit in range(n_bits)
    )
    points = sources.sparkSession.range(1 << n_bits).selectExpr(
        "id AS slot", f"{bit_reversal_expr} AS point"
    )
    source_slots = with_columns(points, cell=f"point div {_POINTS_PER_CELL}").join(
        intervals, "cell"
    )
    source_slots = source_slots.filter("point >= low AND point < high").selectExpr(
        "origin", "slot", "1L AS slots"
    )
    ranked = running_sums(
        source_slots, ["origin"], "slot", ["slots"], block_size=isqrt(1 << n_bits)
    )
    return ranked.selectExpr("origin", "slots_so_far - 1 AS block", "slot")


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled documents across epochs up to its quota, and split the result into blocks."""
    copies = doc_sizes.filter("size > 0 AND quota > 0").selectExpr(
        "*", "explode(sequence(0, (quota - 1) div source_size)) AS epoch"
    )
    position_expr = f"pmod(xxhash64(key, epoch, {seed:d}), ceil(sqrt(n_docs)) * {_POSITIONS_PER_BUCKET}) AS position"
    shuffled = copies.selectExpr(
        "origin", "epoch", "key", "size", "source_size", "quota", position_expr
    )
    cumulative = running_sums(
        shuffled,
        ["origin", "epoch"],
        "position",
        ["size"],
        _POSITIONS_PER_BUCKET,
        ties="key",
    )
    with_offsets = with_columns(
        cumulative, start="epoch * source_size + size_so_far - size"
    ).filter("start < quota")
    doc_blocks = with_columns(
        with_offsets, stop="least(start + size, quota)"
    ).selectExpr(
        "*",
        f"explode(sequence(start div {block_words:d}, (stop - 1) div {block_words:d})) AS block",
    )
    return with_columns(
        doc_blocks, begin=f"greatest(start, block * {block_words:d})"
    ).selectExpr(
        "origin",
        "block",
        "key",
        "size",
        "epoch",
        "begin - start AS first_word",
        f"least(stop, (block + 1) * {block_words:d}) - begin AS n_words",
        f"begin % {block_words:d} AS offset",
    )

"""Deduplicate runs of lines across a corpus with content-defined chunking, using only SQL functions.

A rolling hash is computed over the hashes of the last few lines, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a passage is split the same way regardless of its position or of any
text inserted before it. Chunks are first counted by a 64-bit digest; only those with a repeated digest are
shuffled with their text, and they count as duplicates only if that text matches byte for byte.

Chunking misses short passages and the edges of long ones, so a second pass applies the same comparison to the pair
of lines starting at each line. Every passage consists of such pairs, so none is missed because of chunk boundaries.

Passages can overlap: the first occurrence of one may share lines with a later occurrence of another. Those lines
are kept, so every repeated pair of consecutive lines still appears intact at least once.
"""

from pyspark.sql import DataFrame

from buildtally.llm.documents import DOCUMENT_KEY
from buildtally.operators.frames import with_columns, over, summarize
from buildtally.operators.joins import salted_join, bitmap_filter, split_by_bitmap
from buildtally.workspace import checkpoint

WINDOW_LINES, MIN_LINES = 2, 2
COPIES_PER_TASK = 1024
_SPAN = ("key", "first_line", "n_lines")
_LINES = "split(text, chr(10))"
_VISIBLE = r"r'[^\x20\x09-\x0D]'"


def line_chunks(
    docs: DataFrame, window: int = WINDOW_LINES, min_lines: int = MIN_LINES
) -> DataFrame:
    """Split texts into chunks, each with its document `key`, zero-based `first_line`, `n_lines` and `lines`.

    The rolling hash covers `window` lines. A chunk has at least `min_lines` lines unless the whole text is shorter,
    and `2 * min_lines - 1` on average. Tied hashes create no boundary; `line_pairs` handles runs of identical lines.
    """
    if not 1 <= window <= 64 or min_lines < 2:
        raise ValueError("the window must be 1 to 64 lines, and a chunk at least 2")
    # Cyclic polynomial hash (buzhash): each line's hash is rotated by its distance from the current line.
    rolling_hash_expr = " ^ ".join(
        _rotate_left(f"coalesce(get(hashes, i - {lag}), 0L)", lag)
        for lag in range(window)
    )
    is_local_min = " AND ".join(
        f"h < get(rolled, i + {d}) AND h < get(rolled, i - {d})"
        for d in range(1, min_lines)
    )
    boundaries_expr = f"filter(transform(rolled, (h, i) -> if(i + {min_lines} < size(rolled) AND {is_local_min}, i + 1, 0)), e -> e > 0)"
    spans_expr = "transform(slice(cuts, 2, size(cuts) - 1), (stop, i) -> struct(cuts[i], stop - cuts[i]))"
    with_boundaries = (
        _split_lines(docs)
        .selectExpr(
            "*",
            _non_inlined_column("transform(lines, line -> xxhash64(line))", "hashes"),
        )
        .selectExpr(
            "key",
            "lines",
            _non_inlined_column(
                f"transform(hashes, (h, i) -> {rolling_hash_expr})", "rolled"
            ),
        )
        .selectExpr(
            "key",
            "lines",
            _non_inlined_column(
                f"concat(array(0), {boundaries_expr}, array(size(rolled)))", "cuts"
            ),
        )
    )
    return _extract_chunks(with_boundaries, spans_expr)


def line_pairs(docs: DataFrame) -> DataFrame:
    """Return each pair of consecutive non-blank lines, with any blank lines between them, as overlapping chunks."""
    non_blank_expr = f"filter(transform(lines, (line, i) -> if(line RLIKE {_VISIBLE}, i, -1)), i -> i >= 0)"
    spans_expr = "transform(slice(worded, 2, size(worded)), (next, i) -> struct(worded[i], next + 1 - worded[i]))"
    return _extract_chunks(
        _split_lines(docs).selectExpr(
            "*", _non_inlined_column(non_blank_expr, "worded")
        ),
        spans_expr,
    )


def find_repeated_chunks(
    chunks: DataFrame,
    keep_first: bool = True,
    digest_bits: int = 64,
    gone: DataFrame | None = None,
) -> DataFrame:
    """Return the `key`, `first_line` and `n_lines` of repeated chunks with at least two non-blank lines.

    `goes` flags the occurrences to remove. With `keep_first`, the earliest occurrence in the document with the
    smallest id is kept. Occurrences that overlap it are not duplicates. Later duplicates within the chunks already
    marked for removal (`gone`) may be omitted. To handle skew, occurrences are pre-aggregated before each shuffle
    or salted in proportion to their count, so a chunk may repeat any number of times.
    """
    occurrences = chunks.filter(
        f"size(filter(lines, line -> line RLIKE {_VISIBLE})) > 1"
    ).selectExpr(
        "struct(key.doc_id IS NULL, key, first_line, n_lines) AS place",
        f"shiftrightunsigned(xxhash64(lines), {64 - digest_bits:d}) AS digest",
        "binary(array_join(lines, chr(10))) AS bytes",
    )
    counts = (
        summarize(occurrences, ["digest"], copies="count(*)")
        if gone is None
        else _summarize_digests(occurrences, gone, keep_first)
    )
    counts = checkpoint(
        with_columns(
            counts.filter("copies > 1"), salts=f"ceil(copies / {COPIES_PER_TASK})"
        )
    )
    repeated_digests = (counts if gone is None else counts.filter("unsettled")).select(
        "digest", "salts"
    )
    candidates = checkpoint(
        salted_join(
            bitmap_filter(occurrences, repeated_digests, ["digest"]),
            repeated_digests,
            ["digest"],
            "place",
        )
    )

    text_groups = summarize(
        candidates,
        ["digest", "salts", "bytes"],
        earliest="min(place)",
        latest="max(place)",
    )
    salted_groups = text_groups.filter(_is_after_earliest("latest")).selectExpr(
        "bytes", "earliest", "explode(sequence(0, salts - 1)) AS salt"
    )
    verified = with_columns(candidates, salt="pmod(xxhash64(place), salts)").join(
        salted_groups, ["salt", "bytes"]
    )
    flagged = with_columns(
        verified, goes=_is_after_earliest("place") if keep_first else "true"
    ).filter("goes OR place = earliest")
    duplicates = flagged.select(
        "place.key", "place.first_line", "place.n_lines", "goes"
    )
    if gone is None or not keep_first:
        return duplicates
    # Keeping a line needs no byte comparison, so first occurrences of resolved digests are selected by digest alone.
    return duplicates.union(
        counts.filter("NOT unsettled").selectExpr(
            *(f"first_copy.{name}" for name in _SPAN), "false"
        )
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    min_lines: int = MIN_LINES,
    keep_first: bool = True,
    pairs: bool = True,
) -> DataFrame:
    """Return each row's `doc_id` and `text` without repeated chunks or, if `pairs` is set, repeated line pairs.

    `removed_lines` is the sum of `by_chunks` (lines in repeated chunks) and `by_pairs` (lines found only by the
    second pass). `keep_first` preserves the first occurrence of each repeated pair, or of each repeated chunk if
    `pairs` is disabled.

    Lines are delimited by line feeds, and retained lines keep their order and bytes. A null text stays null, and a
    text with all its lines removed becomes empty. Rows with the same id and text are treated as one document and
    get the same result; null ids sort last. Empty input produces empty output.
    """
    repeated_chunks = checkpoint(
        find_repeated_chunks(
            line_chunks(docs, window, min_lines), keep_first
        ).distinct()
    )
    duplicates = with_columns(repeated_chunks, is_chunk="true")
    if pairs:
        repeated_pairs = find_repeated_chunks(
            line_pairs(docs), keep_first, gone=repeated_chunks.filter("goes")
        )
        # Use the pairs to determine first occurrences: a chunk's text may also appear earlier with other boundaries.
        duplicates = duplicates.filter("goes").union(
            with_columns(repeated_pairs, is_chunk="false")
        )
    spans = summarize(
        duplicates,
        ["key"],
        spans="collect_set(struct(first_line, n_lines, goes, is_chunk))",
    )
    removed_lines_expr = f"array_except({_covered_line_numbers('span.goes')}, {_covered_line_numbers('NOT span.goes')})"
    by_chunks_expr = f"bigint(array_size(array_intersect(going, {_covered_line_numbers('span.goes AND span.is_chunk')}))) AS by_chunks"
    affected_docs = spans.selectExpr(
        "*", _non_inlined_column(removed_lines_expr, "going")
    ).filter("array_size(going) > 0")
    removals = checkpoint(affected_docs.selectExpr("key", "going", by_chunks_expr))
    candidates, unchanged = split_by_bitmap(
        docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text"), removals, ["key"]
    )

    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), going), i -> lines[i])"
    )
    with_lines = candidates.join(removals, "key", "left").selectExpr(
        "*", _non_inlined_column(_LINES, "lines")
    )
    rewritten = with_lines.selectExpr(
        "key.doc_id",
        f"if(going IS NULL, text, array_join({retained_lines_expr}, chr(10))) AS text",
        "bigint(coalesce(array_size(going), 0)) AS removed_lines",
        "coalesce(by_chunks, 0) AS by_chunks",
        "coalesce(array_size(going) - by_chunks, 0) AS by_pairs",
    )
    return rewritten.union(unchanged.selectExpr("key.doc_id", "text", "0L", "0L", "0L"))


def _covered_line_numbers(condition: str) -> str:
    """Build a SQL expression for the line numbers covered by a document's `spans` that match `condition`."""
    line_numbers_expr = "sequence(span.first_line, span.first_line + span.n_lines - 1)"
    return f"flatten(transform(filter(spans, span -> {condition}), span -> {line_numbers_expr}))"


def _split_lines(docs: DataFrame) -> DataFrame:
    return docs.filter("text IS NOT NULL").selectExpr(
        f"{DOCUMENT_KEY} AS key", f"{_LINES} AS lines"
    )


def _extract_chunks(texts: DataFrame, spans: str) -> DataFrame:
    """Return one chunk per element of `spans`, a SQL array of (first line, line count) structs."""
    chunks_expr = f"inline(transform({spans}, s -> struct(s.col1, s.col2, slice(lines, s.col1 + 1, s.col2))))"
    return texts.selectExpr("key", chunks_expr).toDF(
        "key", "first_line", "n_lines", "lines"
    )


def _summarize_digests(
    occurrences: DataFrame, gone: DataFrame, keep_first: bool
) -> DataFrame:
    """Compute each digest's `copies` and `first_copy`, and flag it `unsettled` if it may remove lines not in `gone`."""
    next_span_expr = f"lead(struct(first_line, n_lines)) {over(['key'], 'first_line')}"
    removed_lines = with_columns(
        gone, stop="first_line + n_lines", next=next_span_expr
    ).selectExpr(
        "key",
        "explode(sequence(first_line, stop - 1)) AS first_line",
        "stop + if(next.first_line = stop, next.n_lines, 0) AS gone_until",
    )
    spans = occurrences.select(
        "digest", "place.key", "place.first_line", "place.n_lines"
    )
    with_removals = spans.join(removed_lines, ["key", "first_line"], "left")
    counts = summarize(
        with_columns(
            with_removals, stays="first_line + n_lines > coalesce(gone_until, 0)"
        ),
        ["digest"],
        copies="count(*)",
        staying="count_if(stays)",
        first_copy="min(struct(key.doc_id IS NULL, key, first_line, n_lines, stays))",
    )
    return with_columns(
        counts, unsettled=f"staying > int({keep_first} AND first_copy.stays)"
    )


def _is_after_earliest(place: str) -> str:
    """Build a SQL predicate that checks whether an occurrence follows `earliest` without overlapping it."""
    return f"{place}.key <> earliest.key OR {place}.first_line >= earliest.first_line + earliest.n_lines"


def _rotate_left(value: str, bits: int) -> str:
    return (
        f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, {64 - bits}))"
        if bits
        else value
    )


def _non_inlined_column(value: str, name: str) -> str:
    """Build a column that the optimizer cannot inline into lambdas, where it would be recomputed for every line."""
    return f"explode(array({value})) AS {name}"

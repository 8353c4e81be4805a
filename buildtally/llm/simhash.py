"""Near-duplicate detection using SimHash fingerprints and a grid range join on per-segment popcounts.

Each fingerprint is split into equal segments whose popcounts form a point on an integer grid. Flipping a bit
moves the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Two points within `k` steps share a cell within `ceil(k / 2)` steps of both, which
turns the range join into an equi-join on cells. Candidate pairs are then verified by exact Hamming distance.

With 32 segments and `k` = 2, a fingerprint expands to 49 cells on average, and about one in 2^35 unrelated pairs
collides. Even with tens of billions of documents, the join therefore verifies about one pair per document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buildtally.llm.arrays import make_batched_udf
from buildtally.llm.documents import DOCUMENT_KEY, TEXT, with_document_struct
from buildtally.operators.components import connected_components, with_component
from buildtally.operators.frames import with_columns, top_n_per_group, summarize
from buildtally.operators.joins import salted_join, bitmap_filter, split_by_bitmap
from buildtally.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 32
HASH_SEED = 42
TILE_SIZE = 1024
_BITS = 64
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and repeated shingles count once per occurrence. Text with fewer than `shingle_words`
    words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while digest_batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    A pair appears once per shared cell. Cell sizes are counted first: singleton cells are dropped, and hot cells
    are split into tiles of about `tile_size` to distribute the comparisons across the cluster.
    For distances above 2, use fewer `segments` to limit the number of cells per fingerprint.
    """
    if segments < 2 or _BITS % segments:
        raise ValueError(f"{_BITS} bits cannot be cut into {segments} equal segments")
    neighbor_cells = _explode_neighbor_cells(
        fingerprints, _BITS // segments, radius=-(-max_distance // 2)
    )
    shared_cells = summarize(neighbor_cells, ["cell"], members="count(*)").filter(
        "members > 1"
    )
    shared_cells = checkpoint(
        shared_cells.selectExpr("cell", f"int(ceil(members / {tile_size:d})) AS tiles")
    )
    members = salted_join(
        bitmap_filter(neighbor_cells, shared_cells, ["cell"]),
        shared_cells,
        ["cell"],
        "fingerprint",
        salts=1,
    )
    tiled = checkpoint(members).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), tiles) AS own",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    left = tiled.selectExpr(
        "cell",
        "own AS tile_a",
        "other AS tile_b",
        "fingerprint AS a",
        "point AS point_a",
    )
    right = tiled.selectExpr(
        "cell",
        "other AS tile_a",
        "own AS tile_b",
        "fingerprint AS b",
        "point AS point_b",
    )
    coordinates = zip(
        *(
            _fields(point, _BITS // segments).values()
            for point in ("point_a", "point_b")
        )
    )
    manhattan_expr = " + ".join(
        f"abs({coord_a} - {coord_b})" for coord_a, coord_b in coordinates
    )
    candidates = left.join(right, ["cell", "tile_a", "tile_b"]).filter(
        f"a < b AND {manhattan_expr} <= {max_distance:d}"
    )
    return candidates.filter(f"bit_count(a ^ b) <= {max_distance:d}").select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `group_size` and `component_id` (the group's smallest id) for each row.

    Groups are connected components, so matches are transitive. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows are each returned and counted. Null ids sort last, so `component_id`
    is null only if every id in the group is null. Empty input gives empty output. Identical fingerprints are
    aggregated before the shuffle, so groups can be arbitrarily large.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, segments)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Ties on id are broken by a hash of the text. Among duplicate rows, an arbitrary one is kept.
    """
    duplicates = _assign_groups(docs, shingle_words, max_distance, segments).filter(
        "group_size > 1"
    )
    duplicate_keys = checkpoint(duplicates.selectExpr("key", "key = leader AS stays"))
    candidates, unique_docs = split_by_bitmap(
        with_document_struct(docs, key=DOCUMENT_KEY), duplicate_keys, ["key"]
    )
    deduplicated = top_n_per_group(candidates, ["key"], "key").join(
        duplicate_keys.filter("NOT stays").distinct(), "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("document.*")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_col = make_batched_udf(compute_fingerprints, "long")(
        expr(f"binary({TEXT})")
    )
    doc_fingerprints = checkpoint(
        docs.select(
            expr(f"{DOCUMENT_KEY} AS key"), fingerprint_col.alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(
        summarize(
            doc_fingerprints,
            ["fingerprint"],
            best="min(struct(key.doc_id IS NULL, key))",
            group_size="count(*)",
        )
    )
    components = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance, segments)
    )
    members = checkpoint(
        with_component(distinct_fingerprints, "fingerprint", components)
    )
    groups = summarize(
        members, ["component"], leader="min(best).key", group_size="sum(group_size)"
    )
    duplicate_groups = salted_join(
        members.select("fingerprint", "component"),
        groups.filter("group_size > 1"),
        ["component"],
        "fingerprint",
    )
    assignments = salted_join(
        doc_fingerprints, duplicate_groups, ["fingerprint"], "key", "left"
    )
    return with_columns(
        assignments,
        leader="coalesce(leader, key)",
        group_size="coalesce(group_size, 1L)",
    )


def _fields(column: str, width: int) -> dict[int, str]:
    return {
        shift: _extract_bits(column, shift, width) for shift in range(0, _BITS, width)
    }


def _extract_bits(column: str, shift: int | str, width: int) -> str:
    return f"(shiftrightunsigned({column}, {shift}) & {(1 << width) - 1})"


def _explode_neighbor_cells(
    fingerprints: DataFrame, width: int, radius: int
) -> DataFrame:
    """Explode each `fingerprint` into one row per `cell` within `radius` steps of its grid `point`.

    A segment's popcount fits in the segment's bit width, so a point also packs into one 64-bit integer.
    """
    fields = _fields("fingerprint", width)
    point_expr = " | ".join(
        f"shiftleft(bigint(bit_count({field})), {shift})"
        for shift, field in fields.items()
    )
    moves = [(0, 0), *((shift, step) for shift in fields for step in (-1, 1))]
    moves_expr = f"inline(array({', '.join(f'struct{move}' for move in moves)})) AS (shift, step)"
    cells = fingerprints.selectExpr("fingerprint", f"{point_expr} AS point").selectExpr(
        "*", "point AS cell"
    )
    for _ in range(radius):
        expanded = cells.selectExpr("*", moves_expr).selectExpr(
            "*", f"{_extract_bits('cell', 'shift', width)} AS ones"
        )
        cells = expanded.filter(f"ones + step BETWEEN 0 AND {width}").selectExpr(
            "fingerprint",
            "point",
            "cell ^ shiftleft(ones ^ (ones + step), shift) AS cell",
        )
    return cells.distinct() if radius > 1 else cells

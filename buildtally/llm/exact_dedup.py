"""Exact deduplication of a corpus ingested in incremental deliveries, using a stateful stream.

    <path>/content/delivery=N   the ingested documents; `(delivery, row)` is a permanent locator
    <path>/names                maps delivery names to the delivery numbers of their write attempts
    <path>/state                the streaming checkpoint: RocksDB state without a watermark, so nothing expires
    <path>/findings/N           the results of micro-batch N

The state holds one small entry per digest: the id and locator of its *original*, the first document with that digest.
Later documents with the same digest are candidate duplicates. To rule out hash collisions, both texts are fetched
by locator and compared byte for byte, and a candidate that differs is grouped by its full text instead.
"""

import uuid
from functools import reduce
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from buildtally.llm.documents import TEXT, with_document_struct
from buildtally.operators.frames import with_columns, over, summarize
from buildtally.operators.joins import salted_join, bitmap_filter, split_by_bitmap
from buildtally.schemas import Schema, to_ddl
from buildtally.session import ROCKSDB_STATE_SETTINGS
from buildtally.sinks.folders import Folder
from buildtally.sinks.lock import writer_lock
from buildtally.workspace import SHUFFLE_PARTITIONS, checkpoint, unique_temp_path

COMPARED_AT_ONCE = 256
# Each micro-batch scans the stored texts for its candidates' originals, so the number of micro-batches is capped.
FILES_PER_BATCH = 4096
FEWEST_BATCHES = 2
MOST_BATCHES = 16
_DIGEST_BYTES = 32
_LOCATOR = ["delivery", "row"]
_ARRIVAL = {
    "delivery": "int",
    "row": "bigint",
    "doc_id": "bigint",
    "n_chars": "int",
    "sha256": "binary",
}
_SIGHTING = {
    **_ARRIVAL,
    "original": "struct<delivery: int, doc_id: bigint, row: bigint>",
    "seen": "bigint",
}
_MISMATCH = {"delivery": "int", "row": "bigint", "variant": "string"}
_STREAM_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # An executor holds one state store per partition. Share one memory budget and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The file system already writes checksums; a second set would double the number of small files per commit.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def remove_whitespace(text: str) -> str:
    """Build a SQL expression that removes all ASCII whitespace. Texts are compared in this normalized form."""
    return reduce(
        lambda expr, code: f"replace({expr}, chr({code}), '')", b"\t\n\v\f\r ", text
    )


class ExactDeduplicator:
    """Store ingested documents in a folder and track their duplicates. Can be stopped and resumed.

    A null text is treated as empty, so it matches any blank text. Each row is a separate document, so exactly one
    of a set of duplicate rows is kept. Deliveries may be empty and use any column names, but all must have the
    same columns. Lowering `digest_bytes` shrinks the state and makes hash collisions more likely, but never changes
    the result; the value must stay the same for a given folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, digest_bytes: int = _DIGEST_BYTES
    ):
        self._spark = spark
        self._path = path
        self._digest_bytes = digest_bytes
        self._content = Folder(spark, f"{path}/content")
        self._folder = Folder(spark, path)

    def add(self, docs: DataFrame, name: str | None = None) -> None:
        """Store and process a delivery. If `name` is already stored, treat the call as a retry and skip the write."""
        records = with_document_struct(
            docs,
            row="monotonically_increasing_id()",
            doc_id="bigint(doc_id)",
            n_chars=f"char_length({TEXT})",
            sha256=f"unhex(sha2({remove_whitespace(TEXT)}, 256))",
        )
        names_dir = self._folder.subfolder("names")
        name_hash = sha256((name or uuid.uuid4().hex).encode()).hexdigest()
        with writer_lock(self._folder):
            attempts = [entry.split(".") for entry in names_dir.names()]
            success_markers = (
                self._content.subfolder(f"delivery={number}/_SUCCESS")
                for entry_hash, number in attempts
                if entry_hash == name_hash
            )
            if not any(marker.exists() for marker in success_markers):
                names_dir.touch(f"{name_hash}.{len(attempts)}")
                records.write.parquet(
                    f"{self._content.path}/delivery={len(attempts)}", compression="zstd"
                )
        self.catch_up()

    def catch_up(self) -> None:
        """Run the stream over all stored but unprocessed documents, for example after an interruption."""
        session = self._spark.newSession()
        for name, value in {
            SHUFFLE_PARTITIONS: self._spark.conf.get(SHUFFLE_PARTITIONS),
            **_STREAM_SETTINGS,
        }.items():
            session.conf.set(name, value)
        with writer_lock(self._folder):
            reader = session.readStream.schema(to_ddl(_ARRIVAL)).option(
                "maxFilesPerTrigger", self._files_per_batch()
            )
            digest_expr = f"substring(sha256, 1, {self._digest_bytes:d})"
            incoming = with_columns(
                reader.parquet(self._content.path),
                digest=digest_expr,
                met="current_timestamp()",
            )
            # Partial aggregation combines duplicates before the shuffle, so even a hot digest is one small update.
            # The micro-batch timestamp is stable across replays and keeps later documents from becoming the original.
            original_expr = "min(struct(met, delivery, doc_id, row))"
            state_entries = summarize(
                incoming, ["digest"], original=original_expr, seen="count(*)"
            )
            writer = incoming.unionByName(
                state_entries, allowMissingColumns=True
            ).writeStream.outputMode("update")
            batch_writer = writer.foreachBatch(self._record).trigger(availableNow=True)
            batch_writer.start(
                checkpointLocation=f"{self._path}/state"
            ).awaitTermination()

    def groups(self) -> DataFrame:
        """Return each document's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (whitespace removed).

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id (nulls last).
        """
        columns = (
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            "lower(hex(sha256)) AS text_sha256",
        )
        return self._verdicts().selectExpr(*columns)

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their input columns."""
        duplicates = checkpoint(self._verdicts().filter("NOT kept").select(*_LOCATOR))
        candidates, unmatched = split_by_bitmap(
            self._spark.read.parquet(self._content.path), duplicates, _LOCATOR
        )
        return unmatched.unionByName(
            candidates.join(duplicates, _LOCATOR, "left_anti")
        ).select("document.*")

    def _files_per_batch(self) -> int:
        latest_delivery = len(self._folder.subfolder("names").names()) - 1
        n_files = sum(
            name.endswith(".parquet")
            for name in self._content.subfolder(f"delivery={latest_delivery}").names()
        )
        return (
            ceil(
                n_files
                / min(max(n_files // FILES_PER_BATCH, FEWEST_BATCHES), MOST_BATCHES)
            )
            or FILES_PER_BATCH
        )

    def _record(self, rows: DataFrame, batch_id: int) -> None:
        """Write the `sightings` and `mismatches` tables from a micro-batch's new rows and updated state entries."""
        output_dir = self._folder.subfolder(f"findings/{batch_id}")
        staging_path = f"drafts/{uuid.uuid4().hex}"
        if output_dir.exists():
            # This batch is being replayed after a restart. It must still be evaluated to update the state store.
            rows.write.format("noop").mode("append").save()
            return

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(path := f"{self._path}/{staging_path}/{name}")
            return self._spark.read.schema(df.schema).parquet(path)

        updates = write_and_reload(rows, "updates")
        incoming = updates.filter("seen IS NULL").select("digest", *_ARRIVAL)
        locator_expr = (
            "struct(original.delivery, original.doc_id, original.row) AS original"
        )
        state_entries = updates.filter("seen > 1").selectExpr(
            "digest", locator_expr, "seen"
        )
        occurrences = write_and_reload(
            salted_join(incoming, state_entries, ["digest"], "row", "left").select(
                *_SIGHTING
            ),
            "sightings",
        )
        # Hash collisions are rare, so one write task per core is enough.
        write_and_reload(
            self._mismatches(occurrences).coalesce(
                self._spark.sparkContext.defaultParallelism
            ),
            "mismatches",
        )
        self._folder.move(staging_path, output_dir.path)

    def _found(self, name: str, schema: Schema) -> DataFrame:
        results_dir = self._folder.subfolder("findings")
        paths = [
            f"{results_dir.path}/{batch_id}/{name}" for batch_id in results_dir.names()
        ]
        return self._spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _mismatches(self, occurrences: DataFrame) -> DataFrame:
        """Find candidates whose bytes differ from their original, which is fetched once per bucket of a few hundred."""
        candidates = occurrences.filter(
            "original.delivery <> delivery OR original.row <> row"
        ).selectExpr(
            "original",
            f"pmod(xxhash64(delivery, row), ceil(seen / {COMPARED_AT_ONCE})) AS bundle",
            *_LOCATOR,
        )
        originals = candidates.select(
            "original", "bundle", "original.delivery", "original.row"
        )
        content = self._spark.read.parquet(self._content.path).select(
            *_LOCATOR, "document.text"
        )
        texts = bitmap_filter(content, candidates.union(originals), _LOCATOR)
        lookups = with_columns(candidates, hit="true").union(
            with_columns(originals.distinct(), hit="false")
        )
        normalized = with_columns(
            texts.join(lookups, _LOCATOR), variant=remove_whitespace(TEXT)
        ).drop("text")
        with_expected = with_columns(
            normalized, expected=f"first(variant) {over(['original', 'bundle'], 'hit')}"
        )
        return with_expected.filter("binary(variant) <> binary(expected)").select(
            *_MISMATCH
        )

    def _verdicts(self) -> DataFrame:
        occurrences = self._found("sightings", _SIGHTING)
        mismatches = self._found("mismatches", _MISMATCH)
        keyed = with_columns(
            occurrences.join(mismatches, _LOCATOR, "left"),
            text_class="struct(coalesce(original, struct(delivery, doc_id, row)), variant)",
            merit="struct(-n_chars, doc_id IS NULL, doc_id, delivery, row)",
        )
        duplicate_groups = summarize(
            keyed, ["text_class"], best="min(merit)", group_size="count(*)"
        ).filter("group_size > 1")
        return with_columns(
            salted_join(keyed, duplicate_groups, ["text_class"], "row", "left"),
            keep_id="coalesce(best, merit).doc_id",
            group_size="coalesce(group_size, 1L)",
            kept="coalesce(best = merit, true)",
        )


def deduplicate(
    docs: DataFrame, path: str | None = None, name: str | None = None
) -> ExactDeduplicator:
    """Add `docs` to the deduplicator at `path`, which defaults to a new path in the cluster's shared folder."""
    deduplicator = ExactDeduplicator(
        docs.sparkSession, path or unique_temp_path(docs.sparkSession, "exact-dedup")
    )
    deduplicator.add(docs, name)
    return deduplicator

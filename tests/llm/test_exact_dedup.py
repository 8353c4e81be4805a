"""Test streaming deduplication against an in-memory reference, across batches, restarts and hash collisions."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from buildtally.llm import exact_dedup, queries
from buildtally.llm.exact_dedup import ExactDeduplicator, deduplicate
from tests.llm.corpus import COLUMNS, documents, make_edge_case_rows
from tests.support import sort_rows, rows, stopping


def reference_groups(docs):
    groups, result = defaultdict(list), []
    for doc_id, text, *_ in docs:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    for normalized, members in groups.items():
        ids = [doc_id for _, doc_id in sort_rows(members)]
        result += [
            (doc_id, ids[0], len(ids), i == 0, sha256(normalized).hexdigest())
            for i, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


def test_edge_case_rows_match_reference(odd_docs):
    expected = reference_groups(make_edge_case_rows())
    deduplicator = deduplicate(odd_docs)
    assert rows(deduplicator.groups()) == expected
    deduped_df = deduplicator.kept_documents()
    assert (deduped_df.columns, rows(deduped_df, "doc_id")) == (
        COLUMNS,
        [row[:1] for row in expected if row[3]],
    )


def test_recovers_state_after_failures_and_resolves_hash_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "COMPARED_AT_ONCE", 8)
    first_batch = [(600 - n, f"text {n % 400}") for n in range(600)]
    second_batch = [(-n, f" text  {n % 500}") for n in range(300, 900)] + [
        (n, "hot") for n in range(1000, 1500)
    ]

    deduplicator = ExactDeduplicator(spark, str(tmp_path), digest_bytes=1)
    with stopping(deduplicator, "_record"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        deduplicator.add(documents(spark, first_batch), "first")
    with stopping(deduplicator, "_mismatches", after=False), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        deduplicator.add(documents(spark, second_batch))
    resumed = ExactDeduplicator(spark, str(tmp_path), digest_bytes=1)
    resumed.add(documents(spark, first_batch), "first")

    assert rows(resumed.groups()) == reference_groups(first_batch + second_batch)
    assert "RocksDBStateStoreProvider" in (tmp_path / "state/offsets/0").read_text()


def test_empty_input_returns_no_rows(no_docs):
    assert rows(deduplicate(no_docs).groups()) == []


def test_query_matches_reference_sql_across_batches_and_reruns(
    spark, corpus_dir, tmp_path
):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    expected = connection.execute(queries.EXACT_DUPLICATES_SQL)
    queries.exact_duplicates(spark, corpus_dir, str(tmp_path))
    result = queries.exact_duplicates(spark, corpus_dir, str(tmp_path))
    assert result.columns == [column[0] for column in expected.description]
    assert rows(result) == sorted(expected.fetchall())
    first_batch, second_batch = (
        spark.read.parquet(f"{tmp_path}/findings/{batch}/sightings") for batch in (0, 1)
    )
    assert set(rows(second_batch, "original.row")) & set(rows(first_batch, "row"))

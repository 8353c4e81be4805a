"""Test the corpus pipeline end to end, checking that each stage consumes the previous stage's output."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from buildtally.llm.mixing import CYCLIC_WEIGHTS, Mix
from buildtally.llm.simhash import fingerprint
from tests.llm.corpus import (
    COLUMNS,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    tiktoken_encoding,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import hamming_distance
from tests.support import sort_rows, rows, settings


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, tmp_path):
    originals = pq.read_table(f"{corpus_dir}/documents.parquet")
    # Add synthetic near-duplicates that differ from the originals only in case.
    duplicates = originals[:5].set_column(
        0, "doc_id", pc.add(originals["doc_id"][:5], 10**6)
    )
    raw = pa.concat_tables(
        [
            originals,
            duplicates.set_column(1, "text", pc.ascii_upper(duplicates["text"])),
        ]
    )
    pq.write_table(raw, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    tables = corpus_pipeline.read_stage_tables(spark, str(tmp_path))
    outputs = [tables[name].toArrow() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage.column_names == raw.column_names for stage in outputs)
    docs, clean, deduped, near_deduped, mixed = (
        [tuple(row.values()) for row in stage.select(COLUMNS[:3]).to_pylist()]
        for stage in (raw, *outputs)
    )
    assert set(docs) > set(clean) > set(deduped) > set(near_deduped)

    clean_ids = {doc_id for doc_id, *_ in clean}
    outcomes = Counter(
        (toxic, doc_id in clean_ids)
        for doc_id, toxic in table(corpus_dir, "labels", "doc_id", "toxic")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 25 * outcomes[0, False]
    )

    normalized_clean, normalized_deduped = (
        sorted("".join(text.split()) for _, text, _ in stage)
        for stage in (clean, deduped)
    )
    assert normalized_deduped == sorted(set(normalized_clean))
    assert (
        min(
            hamming_distance(*pair)
            for pair in combinations(
                [fingerprint(text.encode()) for _, text, _ in near_deduped], 2
            )
        )
        > 2
    )

    (sampled_words, _), (_, targets) = reference_targets(mixed), reference_targets(
        near_deduped
    )
    assert set(mixed) <= set(near_deduped)
    pieces = Mix(tables["simhash_near_dedup"], CYCLIC_WEIGHTS).pieces
    for key, _, size, scheduled in (
        pieces.groupBy("key", "epoch", "size").sum("n_words").collect()
    ):
        targets[key.source] += min(size - scheduled, -scheduled, key=abs)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert outputs[-1]["n_chars"].to_pylist() == [len(text) for _, text, _ in mixed]

    encoding = tiktoken_encoding()
    assert rows(result, "doc_id", "token_ids") == sort_rows(
        (i, encoding.encode_ordinary(text)) for i, text, _ in mixed
    )


@pytest.mark.parametrize("given", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_column_collisions_and_empty_input(
    spark, corpus_dir, tmp_path, given
):
    docs = documents(spark, given)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == COLUMNS
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert (docs.columns, docs.isEmpty()) == (
        ["doc_id", "token_ids", "token_offsets", "position"],
        not given,
    )

    clean, deduped, near_deduped, mixed = (
        rows(spark.read.parquet(str(tmp_path / name)), *COLUMNS[:3])
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert Counter(given) >= Counter(clean) >= Counter(deduped) >= Counter(
        near_deduped
    ) and set(mixed) <= set(near_deduped)
    assert len(deduped) == len(
        {b"".join((text or "").encode().split()) for _, text, _ in clean}
    )
    encoding = tiktoken_encoding()
    assert rows(docs, "doc_id", "token_ids") == sort_rows(
        (i, encoding.encode_ordinary(text)) for i, text, _ in mixed
    )


def test_positions_preserve_mix_order_across_multiple_files(spark, tmp_path):
    input_df = documents(
        spark,
        [(n, generate_prose(n, 5 + 40 * (n % 7)), "abc"[n % 3]) for n in range(150)],
    )
    mixed_df = corpus_pipeline.mixed(spark, input_df, "")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df.write.option("maxRecordsPerFile", 30).parquet(f"{tmp_path}/mixed")
    assert len(list(tmp_path.glob("mixed/*.parquet"))) > 4
    tokens_df = corpus_pipeline.encoded(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    assert [doc_id for _, doc_id in rows(tokens_df, "position", "doc_id")] == [
        row.doc_id for row in mixed_df.collect()
    ]


def test_resume_skips_completed_stages_and_new_run_recomputes_them(
    spark, tmp_path, monkeypatch, capsys
):
    calls, failing_stages = [], {"second"}

    def make_stage(name, min_id):
        def apply(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(
                "raise_error('stopped') IS NULL"
                if name in failing_stages
                else f"doc_id >= {min_id}"
            )

        return name, apply

    def write_input(count):
        pq.write_table(
            pa.table({"doc_id": range(count)}), tmp_path / "documents.parquet"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", 1), make_stage("second", 2), make_stage("third", 3)],
    )
    dirs = [str(tmp_path), str(tmp_path / "output")]
    write_input(5)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, *dirs)
    assert list(corpus_pipeline.read_stage_tables(spark, dirs[1])) == ["first"]

    failing_stages.clear()
    corpus_pipeline.main([*dirs, "--resume"])
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\nthird: 2 rows\n"
    assert rows(corpus_pipeline.run(spark, *dirs, resume=True)) == [(3,), (4,)]
    assert calls == ["first", "second", "second", "third"]

    write_input(6)
    failing_stages.add("third")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, *dirs)
    failing_stages.clear()
    assert rows(corpus_pipeline.run(spark, *dirs, resume=True)) == [(3,), (4,), (5,)]

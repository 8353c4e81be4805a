"""From raw documents to the token ids of a training mix.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Null text is treated as empty, text is never truncated, and empty
input produces empty output. Each stage documents how it handles null ids and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from buildtally.llm.byte_bpe import encode_documents
from buildtally.llm.documents import read_documents, write_order_index
from buildtally.llm.exact_dedup import deduplicate
from buildtally.llm.mixing import CYCLIC_WEIGHTS, Mix
from buildtally.llm.queries import train_toxicity_model, load_training_codec
from buildtally.llm.simhash import drop_near_duplicates
from buildtally.llm.toxicity import drop_toxic
from buildtally.session import get_or_create_session
from buildtally.sinks.folders import Folder
from buildtally.sinks.lock import writer_lock
from buildtally.workspace import unique_temp_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in `data_dir`. Rows are scored on text only."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last)."""
    return deduplicate(docs).kept_documents()


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster (3-word shingles, Hamming distance <= 2), by smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, ... and return rows in schedule order. A null source sorts last.

    A document appears up to three times with its original id. Rows with the same id, source and text count as one
    document, and documents with no words are dropped. Text is never truncated: each source stops at the document
    boundary closest to its target.
    """
    return Mix(docs, CYCLIC_WEIGHTS).documents()


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, returning `doc_id`, `token_ids`, `token_offsets` and `position`.

    Sorting by `position` restores the previous stage's write order, which follows the mixing schedule.
    """
    indexed_docs = docs.select(
        struct("doc_id", write_order_index(docs).alias("position")).alias("doc_id"),
        "text",
    )
    tokens = encode_documents(indexed_docs, load_training_codec())
    return tokens.select(
        "doc_id.doc_id", "token_ids", "token_offsets", "doc_id.position"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_bpe", encoded),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage writes a Parquet table that the next reads.

    A stage is complete once Spark writes its `_SUCCESS` marker, and earlier outputs are never overwritten. Each call
    starts from the current documents unless `resume` is set, which continues after the last completed stage.
    """
    output_dir = output_dir or unique_temp_path(spark, "corpus")
    stages_dir = Folder(spark, f"{output_dir}/stages")
    with writer_lock(Folder(spark, output_dir)):
        completed = read_stage_tables(spark, output_dir) if resume else {}
        docs = (
            next(reversed(completed.values()))
            if completed
            else read_documents(spark, sf_dir)
        )
        for name, stage in STAGES:
            if name not in completed:
                path = f"{stages_dir.path}/{len(stages_dir.names()):06d}-{name}"
                stage(spark, docs, sf_dir).write.parquet(path)
                docs = spark.read.parquet(path)
    return docs


def read_stage_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the output of each completed stage of the latest run, keyed by stage name in pipeline order."""
    stages_dir, latest_paths = Folder(spark, f"{output_dir}/stages"), {}
    for entry in sorted(stages_dir.names()):
        if stages_dir.subfolder(f"{entry}/_SUCCESS").exists():
            name = entry.partition("-")[2]
            latest_paths = ({} if name == STAGES[0][0] else latest_paths) | {
                name: f"{stages_dir.path}/{entry}"
            }
    return {name: spark.read.parquet(path) for name, path in latest_paths.items()}


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets a table for each stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last completed stage"
    )
    args = parser.parse_args(argv)
    spark = get_or_create_session()
    run(spark, args.input_dir, args.output_dir, args.resume)
    for name, table in read_stage_tables(spark, args.output_dir).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()

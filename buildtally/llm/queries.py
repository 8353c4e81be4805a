"""Queries that run each corpus operator with its production settings on the tables in an input directory."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from buildtally.llm import quality
from buildtally.llm.byte_bpe import BytePairCodec, encode_documents
from buildtally.llm.chat import format_conversations, with_text_parts
from buildtally.llm.documents import (
    read_corpus_table,
    read_documents,
    read_repartitioned_table,
    tokenizer_file,
)
from buildtally.llm.exact_dedup import deduplicate
from buildtally.llm.line_dedup import remove_repeated_chunks
from buildtally.llm.mixing import CYCLIC_WEIGHTS, Mix
from buildtally.llm.packing import SequenceLimits, pack_texts, explode_segments
from buildtally.llm.simhash import near_duplicate_groups
from buildtally.llm.token_counts import TokenCounter, count_tokens
from buildtally.llm.token_files import WordEncoder, read_token_files, write_token_files
from buildtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from buildtally.llm.vector_codes import compress_vectors, train_codebooks
from buildtally.llm.vectors import Vectors, filter_valid_vectors
from buildtally.llm.whitening import RowBlocks, fit_whitening, identity_error, whiten
from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.joins import salted_join
from buildtally.sources.arrivals import get_table_version
from buildtally.workspace import checkpoint, unique_temp_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_RANKS = "byte_bpe_50k.tiktoken"
# Hold out 20% of the labels from training for model evaluation.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
# Embeddings are quantized to fixed point before whitening (step 1/64, offset 1,000,000).
# For inputs beyond 2^46, a double can no longer represent the quantized values exactly.
FIXED_POINT = "floor(64 * double(entry)) + 1000000"
FITS_FIXED_POINT = f"greatest(array_max(embedding), -array_min(embedding)) < {2**46}"


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counter = TokenCounter.from_file(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), counter)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's default metrics, whether it fails the base rules, and whether it passes all rules."""
    results = quality.apply_quality_rules(
        read_documents(spark, data_dir), measures=quality.DEFAULT_METRICS
    )
    base_failed_expr = (
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    return results.selectExpr(
        "doc_id", *quality.DEFAULT_METRICS, base_failed_expr, "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as one token stream, read it back, and return each document's offset, length and checksum."""
    path = output_dir or unique_temp_path(spark, "token-files")
    encoder = WordEncoder(tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir))
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(
    spark: SparkSession, data_dir: str, weight: str = CYCLIC_WEIGHTS
) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix of all sources."""
    return Mix(read_corpus_table(spark, data_dir, "documents"), weight).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    hex_fingerprint_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr(
        "doc_id", hex_fingerprint_expr, "component_id", "group_size"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication.

    If `output_dir` holds state from an earlier run, the table is ingested as an incremental batch, unless the
    same files have already been processed.
    """
    table_version = get_table_version(spark, data_dir, "documents")
    return deduplicate(
        read_documents(spark, data_dir).select("doc_id", "text"),
        output_dir,
        table_version,
    ).groups()


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, data_dir),
        load_training_codec(tokenizer_dir),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences (1,024 tokens by default); return each packed segment's position and checksum."""
    encoder = WordEncoder(tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir))
    segments = explode_segments(
        pack_texts(read_documents(spark, data_dir), encoder, limits)
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's eight-part code, quantization error, per-label error total and codebook digest."""
    vectors = filter_valid_vectors(
        read_repartitioned_table(spark, data_dir, "embeddings")
    )
    codebooks = train_codebooks(vectors)
    codes = with_columns(
        checkpoint(compress_vectors(vectors, codebooks, ("vec_id", "label"))),
        label="struct(label)",
    )
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    with_label_error = salted_join(
        codes,
        summarize(codes, ["label"], label_error="sum(error)"),
        ["label"],
        "vec_id",
    )
    output_exprs = (
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )
    return with_label_error.selectExpr("vec_id", *output_exprs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's top 32 whitened components, their explained variance and the whitening error."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = _to_fixed_point(filter_valid_vectors(embeddings.filter(FITS_FIXED_POINT)))
    blocks = RowBlocks.of(vectors, keep=("vec_id", "deviation"))
    whitening = fit_whitening(blocks)
    whitened = whiten(blocks, whitening)
    components = whitened.rows().selectExpr(
        "vec_id", "deviation", "posexplode(embedding) AS (place, whitened)"
    )
    variance_ratios = ", ".join(f"{ratio!r}D" for ratio in whitening.explained.tolist())
    return components.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{vectors.count}L AS n",
        "deviation",
        "whitened",
        f"double(get(array({variance_ratios}), place)) AS explained",
        f"{identity_error(whitened)!r}D AS identity_error",
    )


def formatted_chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, plain `text`) as training texts with loss masks and token counts."""
    counter = TokenCounter.from_file(tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir))
    return format_conversations(with_text_parts(turns), counter.column_function())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, excluding the held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def load_training_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec used to encode training data."""
    return BytePairCodec.from_file(tokenizer_file(TRAINING_RANKS, tokenizer_dir))


def _to_fixed_point(vectors: Vectors) -> Vectors:
    """Convert vectors to fixed point and add `deviation`, the exact squared distance from the mean times count squared.

    `deviation` is null on 64-bit overflow. Spark interprets SQL lambdas instead of generating code for them, so they
    are used only in the pass that needs them.
    """
    entries = vectors.rows.selectExpr("posexplode(embedding) AS (pos, entry)")
    totals = summarize(entries, ["pos"], total=f"string(try_sum({FIXED_POINT}))")
    quantized = with_columns(
        vectors.rows, embedding=f"transform(embedding, entry -> {FIXED_POINT})"
    )
    sums_expr = f"CAST(array({', '.join(total or 'NULL' for _, total in sorted(totals.collect()))}) AS ARRAY<BIGINT>)"
    centered_expr = f"zip_with(embedding, {sums_expr}, (entry, total) -> try_subtract(try_multiply(entry, {vectors.count}L), total))"
    deviation_expr = f"aggregate({centered_expr}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    return vectors._replace(rows=with_columns(quantized, deviation=deviation_expr))

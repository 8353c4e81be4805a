"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel between two sentences is the sum of `SubsequenceKernel` over their distinct words, so obfuscations such as
"idxiot", "stuuupid" and "mo*ron" still match. Words split by spaces are rejoined first, if they are spelled out letter
by letter or their two parts are not both clean words. A Nystrom approximation provides explicit kernel features, so a
sentence's margin is a sum of word margins, each computed once per task. A text is scored from its two highest
sentence margins and its length. Scoring requires no shuffle. Training reads a bounded sample of labelled texts.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from buildtally.llm.arrays import (
    StringCache,
    make_batched_udf,
    flatten_strings,
    lengths_to_offsets,
    ranges,
    iter_rows,
    split_by_size,
    to_binary_array,
)
from buildtally.llm.documents import TEXT
from buildtally.llm.string_kernel import Landmarks, SubsequenceKernel
from buildtally.operators.frames import top_n_per_group
from buildtally.workspace import checkpoint

THRESHOLD = 0.5

_SPELLED_OUT = re.compile(r"(?<!\w)[^\W\d_](?: [^\W\d_](?!\w)){3,}")
_MAYBE_SPELLED_OUT = r"\pL \pL \pL \pL"
# A marker is a word or stem that is far more frequent in toxic texts than in clean ones. Few words are, hence the low prior.
_MARKER_ODDS = 30
_MARKER_PRIOR = 1e-4
_VOTES_PER_TEXT = 4
_STEM_LENGTHS = (4, 5, 6, 7, 8, None)
_WORST_SENTENCE_ALONE = (5.0, 0.0, 0.0, 0.0)
_SUREST_MARGIN = 1.5
# Cap the length feature at this many sentences so that padding cannot hide insults. All sentences are still scored.
_LONG_TEXT_SENTENCES = 1000
_NEWTON_STEPS = 30
_CALIBRATION_STEPS = 500
_CALIBRATION_STIFFNESS = 3
_ROWS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Sampling takes at most `texts_per_label` texts per label and stops at `bytes_per_label`.

    For data augmentation, each insult occurrence also yields one standalone example per count in `inserted_letters`.
    Sentences longer than `sentence_words` are split into chunks so that length can neither mask an insult nor cause
    a false positive. No words are dropped.
    """

    texts_per_label: int = 1000
    bytes_per_label: int = 3_000_000
    landmarks: int = 384
    penalty: float = 4.0
    inserted_letters: tuple[int, ...] = (1, 2)
    sentence_words: int = 16
    kernel: SubsequenceKernel = SubsequenceKernel()


class Sentences(NamedTuple):
    """Flattened words, with sentence offsets into the words and text offsets into the sentences."""

    words: pa.Array
    offsets: np.ndarray
    text_offsets: np.ndarray


class ModelParams(NamedTuple):
    """Fitted parameters: one coefficient per landmark, a bias, and calibration weights for `ToxicityModel.evidence`.

    `splits` lists insults with a space inserted, excluding variants where both parts are clean words.
    """

    landmarks: list[str]
    coefficients: list[float]
    bias: float = -1.0
    calibration: Sequence[float] = _WORST_SENTENCE_ALONE
    splits: Sequence[str] = ()


class ToxicityModel:
    """Trained SVM classifier that scores texts for toxicity."""

    def __init__(self, params: ModelParams, config: TrainingConfig):
        self.fitted = params
        self._sentence_words = config.sentence_words
        landmarks = Landmarks(params.landmarks, config.kernel)
        coefficients = np.array(params.coefficients, float)
        margin_cache = StringCache(
            lambda words: pa.array(landmarks.combine(_strings(words), coefficients))
        )
        self._word_margins = StringCache(
            lambda words: margin_cache(_strip_non_letters(words))
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's calibration features: its two highest sentence margins, its length, and a constant 1.

        A single-sentence text repeats its margin. Length is the log of the sentence count, included because
        texts with more sentences have higher top margins by chance.
        """
        words, offsets, text_offsets = split_sentences(texts, self._sentence_words)
        word_margins = self._word_margins(
            _rejoin_split_words(words, self.fitted.splits)
        ).to_numpy()
        # Words with identical margins are treated as the same word, so the margin serves as the deduplication key.
        margins = (
            np.add.reduceat(
                word_margins * _first_in_sentence(word_margins, offsets), offsets[:-1]
            )
            + self.fitted.bias
        )
        starts = text_offsets[:-1]
        counts = np.diff(text_offsets)
        sentence_to_text = np.repeat(np.arange(len(texts)), counts)
        log_lengths = np.log(np.minimum(counts, _LONG_TEXT_SENTENCES))
        sorted_margins = np.minimum(
            margins[np.lexsort((-margins, sentence_to_text))], _SUREST_MARGIN
        )
        return np.column_stack(
            [
                sorted_margins[starts],
                sorted_margins[starts + (counts > 1)],
                log_lengths,
                np.ones(len(texts)),
            ]
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(_logistic(self.evidence(texts) @ self.fitted.calibration))

    def score_column(self) -> Column:
        """Return a Column expression that scores the `text` column."""
        return make_batched_udf(self.score, "double")(expr(TEXT))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on sentences or documents, using `labels` with columns `doc_id` and `toxic` (1 or 0).

    All sentences in clean texts are negative examples. Sentences in toxic texts are positive examples if they contain
    marker words, which are also added in obfuscated form. Null labels and labels with no document are ignored, an id
    with conflicting labels is toxic, and texts are deduplicated. Each id contributes one text regardless of its row
    count, so the sample stays bounded for any input. If either class is missing, the returned model scores every
    text as clean. Sampling is hash-based, so reruns are deterministic.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = _fit(
            *_deduplicate_texts(iter_rows(batches), config.bytes_per_label), config
        )
        yield pa.RecordBatch.from_pylist([params._asdict()], schema)

    string_list_type = pa.list_(pa.string())
    float_list_type = pa.list_(pa.float64())
    schema = pa.schema(
        zip(
            ModelParams._fields,
            [
                string_list_type,
                float_list_type,
                pa.float64(),
                float_list_type,
                string_list_type,
            ],
        )
    )
    sample_df = sample_labelled_documents(docs, labels, config.texts_per_label)
    sorted_df = sample_df.repartition(1).sortWithinPartitions(
        xxhash64("doc_id"), "text"
    )
    (params,) = sorted_df.mapInArrow(
        fit_partition, from_arrow_schema(schema)
    ).collect() or [ModelParams([], [])]
    return ToxicityModel(ModelParams(*params), config)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, texts_per_label: int
) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for a stratified sample. Each id keeps its first non-empty text in sort order."""
    labelled_df = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("any(int(toxic) = 1) AS toxic"))
    )
    labelled_df = checkpoint(
        labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    per_label_dfs = (
        labelled_df.where(f"toxic = {label}").orderBy(xxhash64("doc_id"))
        for label in (True, False)
    )
    sampled_ids_df = reduce(
        DataFrame.union, (df.limit(texts_per_label) for df in per_label_dfs)
    )
    texts_df = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        broadcast(sampled_ids_df), "doc_id"
    )
    return top_n_per_group(texts_df, ["doc_id"], "text = '', text")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= THRESHOLD`) for each row.

    The score depends only on the text, which is never truncated. Null or empty text scores as an empty sentence. Rows
    are scored independently, so null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    scored_df = docs.select("doc_id", model.score_column().alias("score"))
    return scored_df.selectExpr("*", f"int(score >= {THRESHOLD}) AS predicted")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.where(model.score_column() < THRESHOLD)


def split_sentences(texts: pa.Array, max_words: int) -> Sentences:
    """Lowercase and split each text into one or more sentences, each with at least one (possibly empty) word."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    maybe_spelled_out = pc.match_substring_regex(lowercased, _MAYBE_SPELLED_OUT)
    rejoined = [
        _SPELLED_OUT.sub(lambda match: match[0].replace(" ", ""), text)
        for text in _strings(lowercased.filter(maybe_spelled_out))
    ]
    lowercased = pc.replace_with_mask(
        lowercased, maybe_spelled_out, pa.array(rejoined, pa.string())
    )
    data, offsets = flatten_strings(pc.binary_join_element_wise(lowercased, "", "\n"))

    space_positions = np.flatnonzero((data == 0x20) | (data >= 0x09) & (data <= 0x0D))
    is_sentence_end = (data[space_positions] == 0x0A) | np.isin(
        data[space_positions - 1], list(b".!?")
    )
    sentence_offsets = np.append(0, np.flatnonzero(is_sentence_end) + 1)
    chunk_counts = -(-np.diff(sentence_offsets) // max_words)
    chunk_offsets = np.append(
        np.repeat(sentence_offsets[:-1], chunk_counts)
        + max_words * ranges(0 * chunk_counts, chunk_counts),
        len(space_positions),
    )
    word_offsets = np.append(0, space_positions + 1)
    return Sentences(
        to_binary_array(data, word_offsets),
        chunk_offsets,
        np.searchsorted(word_offsets[chunk_offsets], offsets),
    )


def _rejoin_split_words(words: pa.Array, splits: Sequence[str]) -> pa.Array:
    """Where two adjacent words match an entry in `splits`, replace the first with the full insult."""
    prefixes = pa.array(
        {split[: split.index(" ") + 1].encode() for split in splits}, words.type
    )
    candidate_indices = np.flatnonzero(pc.is_in(words[:-1], prefixes))
    parts = [
        _strip_non_letters(words.take(candidate_indices + offset)).cast(pa.string())
        for offset in (0, 1)
    ]
    bigrams = pc.binary_join_element_wise(*parts, " ")
    is_match = pc.is_in(bigrams, pa.array(splits, pa.string()))
    replace_mask = np.zeros(len(words), bool)
    replace_mask[candidate_indices[np.asarray(is_match)]] = True
    return (
        pc.replace_with_mask(
            words, replace_mask, bigrams.filter(is_match).cast(words.type)
        )
        if replace_mask.any()
        else words
    )


def _first_in_sentence(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(words), bool)
    positions = ranges(0 * offsets[1:], np.diff(offsets)).astype(np.int32)
    for lag in range(1, positions.max(initial=0) + 1):
        is_first[lag:] &= (words[lag:] != words[:-lag]) | (positions[lag:] < lag)
    return is_first


def _strip_non_letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words.cast(pa.large_string()), r"[^\pL\pM]+", "")


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _deduplicate_texts(
    rows: Iterable[dict], bytes_per_label: int
) -> tuple[list[str], np.ndarray]:
    """Collect texts and labels up to the byte budget, skipping near-duplicates, whose rare words would look like markers."""
    texts = []
    labels = []
    bytes_used = [0, 0]
    seen = (set(), set())
    for row in rows:
        if bytes_used[label := row["toxic"]] < bytes_per_label:
            sentences = set(row["text"].split(". "))
            if 2 * len(sentences & seen[label]) <= len(sentences):
                texts.append(row["text"])
                labels.append(label)
                seen[label].update(sentences)
                bytes_used[label] += len(row["text"].encode())
    return texts, np.array(labels, bool)


def _fit(texts: list[str], is_toxic: np.ndarray, config: TrainingConfig) -> ModelParams:
    if is_toxic.all() or not is_toxic.any():
        return ModelParams([], [])
    raw_words, offsets, text_offsets = split_sentences(
        pa.array(texts), config.sentence_words
    )
    raw_encoded = raw_words.dictionary_encode()
    stripped_encoded = _strip_non_letters(raw_encoded.dictionary).dictionary_encode()
    vocabulary, word_ids = (
        _strings(stripped_encoded.dictionary),
        stripped_encoded.indices.to_numpy()[raw_encoded.indices.to_numpy()],
    )
    is_first = _first_in_sentence(word_ids, offsets)
    word_ids, offsets = word_ids[is_first], lengths_to_offsets(is_first)[offsets]
    sentence_to_text = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    word_to_text = np.repeat(sentence_to_text, np.diff(offsets))

    marker_probs = _marker_probabilities(
        stripped_encoded.dictionary, word_ids, word_to_text, is_toxic
    )
    is_marker = marker_probs > marker_probs.max() / 2
    if not is_marker.any():
        return ModelParams([], [])
    positives = np.flatnonzero(
        is_toxic[sentence_to_text]
        & np.logical_or.reduceat(is_marker[word_ids], offsets[:-1])
    )
    negatives = np.flatnonzero(~is_toxic[sentence_to_text])

    counts_by_label = [
        np.bincount(
            word_ids[is_toxic[word_to_text] == label], minlength=len(vocabulary)
        )
        for label in (False, True)
    ]
    landmarks = _select_landmarks(
        vocabulary, is_marker * counts_by_label[True], counts_by_label[False], config
    )
    whitening = landmarks.whitening().astype(np.float32)
    insults = [
        vocabulary[word_id]
        for word_id in word_ids[is_marker[word_ids] & is_toxic[word_to_text]]
    ]
    obfuscated = _obfuscate_insults(insults, config.inserted_letters)
    train_indices = np.concatenate([positives, negatives])
    similarity_batches = _sentence_similarities(
        landmarks,
        vocabulary,
        word_ids,
        offsets[train_indices],
        np.diff(offsets)[train_indices],
    )
    features = np.concatenate(
        [
            landmarks.combine(obfuscated, whitening),
            *(rows @ whitening for rows in similarity_batches),
        ]
    )
    targets = np.repeat([1.0, -1.0], [len(obfuscated) + len(positives), len(negatives)])
    weights, bias = _fit_svm(features, targets, config.penalty)
    splits = _generate_split_variants(
        set(insults) & set(landmarks.words),
        {vocabulary[word_id] for word_id in np.flatnonzero(counts_by_label[False])},
    )
    params = ModelParams(
        landmarks.words, (whitening @ weights).tolist(), float(bias), splits=splits
    )
    calibration_features = ToxicityModel(params, config).evidence(pa.array(texts))
    return params._replace(
        calibration=_fit_calibration(calibration_features, is_toxic).tolist()
    )


def _marker_probabilities(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    word_to_text: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return the highest posterior marker probability over each word and its stems.

    The result is 0 for words whose own log-likelihood ratio is not positive.
    """
    text_ids, text_word_ids = np.divmod(
        np.unique(word_to_text * len(vocabulary) + word_ids), len(vocabulary)
    )
    log_ratios = np.log(
        np.where(is_toxic, _MARKER_ODDS, 1)
        / (1 + (_MARKER_ODDS - 1) * is_toxic[text_ids].mean())
    )
    posteriors = []
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        pairs, variant_counts = np.unique(
            text_ids * len(vocabulary) + stem_ids[text_word_ids], return_counts=True
        )
        pair_text_ids, pair_stem_ids = np.divmod(pairs, len(vocabulary))
        stem_log_ratios = np.bincount(
            pair_stem_ids,
            log_ratios[pair_text_ids] * np.minimum(variant_counts, _VOTES_PER_TEXT),
        )
        posteriors.append(_logistic(stem_log_ratios + np.log(_MARKER_PRIOR))[stem_ids])
    is_candidate = (np.bincount(text_word_ids, log_ratios[text_ids]) > 0) & (
        pc.utf8_length(vocabulary).to_numpy() > 0
    )
    return np.max(posteriors, axis=0) * is_candidate


def _select_landmarks(
    vocabulary: list[str],
    marker_counts: np.ndarray,
    clean_counts: np.ndarray,
    config: TrainingConfig,
) -> Landmarks:
    """Select up to half the landmarks from the most frequent insults and half from similar clean words (hard negatives)."""

    def select_top_words(scores: np.ndarray) -> list[str]:
        top_ids = np.argsort(-scores, kind="stable")[: config.landmarks // 2]
        return [vocabulary[word_id] for word_id in top_ids if scores[word_id] > 0]

    insults = Landmarks(select_top_words(marker_counts), config.kernel)
    max_similarity = np.concatenate(
        [rows.max(axis=1, initial=0) for rows in insults.similarities(vocabulary)]
    )
    return Landmarks(
        dict.fromkeys(
            insults.words + select_top_words(max_similarity**2 * clean_counts)
        ),
        config.kernel,
    )


def _obfuscate_insults(
    insults: list[str], insertion_counts: tuple[int, ...]
) -> list[str]:
    """Simulate filter evasion by inserting random letters, producing one variant per insult and insertion count."""
    rng = Random(0)

    def insert_random_letter(word: str, _: int) -> str:
        position = rng.randint(1, max(1, len(word) - 1))
        return word[:position] + rng.choice(ascii_lowercase) + word[position:]

    return [
        reduce(insert_random_letter, range(count), insult)
        for insult in insults
        for count in insertion_counts
    ]


def _generate_split_variants(insults: set[str], clean_words: set[str]) -> list[str]:
    pairs = (
        (insult[:position], insult[position:])
        for insult in sorted(insults)
        for position in range(1, len(insult))
    )
    return [" ".join(pair) for pair in pairs if not clean_words.issuperset(pair)]


def _sentence_similarities(
    landmarks: Landmarks,
    vocabulary: list[str],
    word_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    for batch in split_by_size(lengths, _ROWS_AT_ONCE):
        unique_ids, inverse_indices = np.unique(
            word_ids[ranges(starts[batch], lengths[batch])], return_inverse=True
        )
        similarities = np.concatenate(
            list(
                landmarks.similarities([vocabulary[word_id] for word_id in unique_ids])
            ),
            dtype=np.float32,
        )
        offsets = lengths_to_offsets(lengths[batch])[:-1]
        sums = np.zeros((batch.stop - batch.start, similarities.shape[1]), np.float32)
        for position in range(lengths[batch].max()):
            in_bounds = lengths[batch] > position
            sums[in_bounds] += similarities[
                inverse_indices[offsets[in_bounds] + position]
            ]
        yield sums


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 + penalty * sum(hinge^2) using Newton steps on margin-violating rows (Keerthi and DeCoste, 2005)."""

    def compute_slack(solution: np.ndarray) -> np.ndarray:
        return 1 - targets * (
            features @ solution[:-1].astype(np.float32) + solution[-1] - 1
        )

    # The last coordinate stores bias + 1, so a sentence with no evidence either way is classified as clean.
    solution = np.zeros(features.shape[1] + 1)
    for _ in range(_NEWTON_STEPS):
        slack = compute_slack(solution)
        hessian = np.eye(len(solution)) / penalty
        rhs = np.zeros(len(solution))
        for row_indices in np.array_split(
            np.flatnonzero(slack > 0), len(features) // _ROWS_AT_ONCE + 1
        ):
            active_features = np.pad(
                features[row_indices], ((0, 0), (0, 1)), constant_values=1
            )
            hessian += active_features.T @ active_features
            rhs += (targets[row_indices] + 1).astype(np.float32) @ active_features
        newton_solution = np.linalg.solve(hessian, rhs)
        newton_slack = compute_slack(newton_solution)

        def objective(step: float) -> float:
            hinge = np.maximum(slack + step * (newton_slack - slack), 0)
            return (
                np.sum((solution + step * (newton_solution - solution)) ** 2)
                + penalty * hinge @ hinge
            )

        step = min(2.0 ** np.arange(1, -8, -0.5), key=objective)
        if objective(step) > 0.999 * objective(0):
            break
        solution += step * (newton_solution - solution)
    return solution[:-1], solution[-1] - 1


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards a prior that uses only the highest sentence margin."""
    weights = prior = np.array(_WORST_SENTENCE_ALONE)
    # Using an upper bound on the Hessian guarantees that no step increases the loss.
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + _CALIBRATION_STIFFNESS * np.eye(len(prior))
    )
    for _ in range(_CALIBRATION_STEPS):
        residuals = _logistic(features @ weights) - is_toxic
        weights = weights - inverse_hessian @ (
            residuals @ features + _CALIBRATION_STIFFNESS * (weights - prior)
        )
    return weights

"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a document.

The expected cost of such a cascade is least when independent rules run in descending order of rejections per
cost, so both are first measured on a sample. The order decides only how fast a verdict is reached and which rule
is named for it, never the verdict. Nothing is shuffled.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_type

from buildtally.llm.arrays import make_batched_udf
from buildtally.llm.documents import TEXT
from buildtally.operators.frames import summarize

SAMPLE_DOCUMENTS = 1000
_SYMBOLS, _WHITE_SPACE = b"#*$%&|<>", b" \t\n\v\f\r"
_WINDOW_WORDS = 5


class Text:
    """A document's measures. Each is computed when first asked for, so a rule that is not reached costs nothing."""

    def __init__(self, text: str):
        self.text = text
        self.raw = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """The runs of characters other than ASCII white space."""
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The code points in words."""
        return len(self.text) - self.occurrences(_WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        """The characters of markup and decoration."""
        return self.occurrences(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The words in five-word windows that occur more than once, first occurrences included."""
        windows = list(zip(*(self.words[shift:] for shift in range(_WINDOW_WORDS))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        starts = [start for start, window in enumerate(windows) if counts[window] > 1]
        return _WINDOW_WORDS + sum(
            min(later - start, _WINDOW_WORDS)
            for start, later in zip(starts, starts[1:])
        )

    def occurrences(self, characters: bytes) -> int:
        """How often any of some ASCII characters occurs."""
        return len(self.raw) - len(self.raw.translate(None, characters))


Rule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    return text.n_words < 10


def repeated_passages(text: Text) -> bool:
    return 100 * text.n_repeat_words > 20 * text.n_words


def repeated_lines(text: Text) -> bool:
    return 100 * text.n_dup_lines > 30 * len(text.lines)


def many_symbols(text: Text) -> bool:
    return 100 * text.n_symbols > 10 * text.n_words


def many_exclamations(text: Text) -> bool:
    return 100 * text.occurrences(b"!") > 30 * text.n_words


def mostly_digits(text: Text) -> bool:
    return 2 * text.occurrences(b"0123456789") > text.word_chars


def odd_word_lengths(text: Text) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 15 * text.n_words


def shouting(text: Text) -> bool:
    return 2 * sum(map(bytes.isupper, text.words)) > text.n_words


def one_word_dominates(text: Text) -> bool:
    return 2 * max(Counter(text.words).values(), default=0) > text.n_words


BASE_RULES = (too_short, repeated_passages)
RULES = (
    *BASE_RULES,
    repeated_lines,
    many_symbols,
    many_exclamations,
    mostly_digits,
    odd_word_lengths,
    shouting,
    one_word_dominates,
)
DEFAULT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class RuleProfile(NamedTuple):
    """A rule with the share of sampled documents that it rejects and the mean time that it takes."""

    rule: Rule
    selectivity: float
    nanoseconds: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> list[RuleProfile]:
    """Try every rule on about `sample_size` random documents, and order the rules by rejections per cost.

    A rule pays for all that it computes, except for the `measures`, which are wanted anyway. Half a rejection
    is added to every count, so that rules which reject nothing in the sample are ordered by cost.
    """

    def try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            trials = []
            for text in batch["text"]:
                measured = Text(text.as_py())
                _compute_metrics(measured, measures)
                for number, rule in enumerate(rules):
                    fresh = copy(measured)
                    began = time.thread_time_ns()
                    rejected = bool(rule(fresh))
                    trials.append(
                        {
                            "number": number,
                            "rejected": rejected,
                            "cost": time.thread_time_ns() - began,
                        }
                    )
            yield pa.RecordBatch.from_pylist(trials)

    sample = docs.selectExpr(f"{TEXT} AS text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    trials = sample.mapInArrow(try_rules, "number long, rejected boolean, cost long")
    totals = summarize(
        trials,
        ["number"],
        share="(count_if(rejected) + 0.5D) / (count(*) + 1)",
        cost="avg(cost) + 1",
    )
    found = {number: figures for number, *figures in totals.collect()}
    profiles = [
        RuleProfile(rule, *found.get(number, (0.5, 1.0)))
        for number, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: -profile.selectivity / profile.nanoseconds
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """For every row its `doc_id`, the wanted `measures` of `Text`, the rule it was `rejected_by`, and `kept`.

    A rule is any function from a `Text` to whether it is rejected. A null or empty text has no words, so the
    standard rules reject it. Each row stands alone, so null ids and repeated rows pass through, and an empty
    table gives an empty one. Rules that tie keep their given order. Time is linear in the length of a text.
    """
    cascade = [
        profile.rule for profile in profile_rules(docs, rules, measures, sample_size)
    ]
    kind = pa.struct(
        {
            **dict.fromkeys(measures, pa.int64()),
            "rejected_by": pa.string(),
            "kept": pa.bool_(),
        }
    )

    def verdict(text: Text) -> tuple:
        rejected_by = next((rule.__name__ for rule in cascade if rule(text)), None)
        return *_compute_metrics(text, measures), rejected_by, rejected_by is None

    def verdicts(texts: pa.Array) -> pa.Array:
        return pa.array([verdict(Text(text)) for text in texts.to_pylist()], kind)

    judged = make_batched_udf(verdicts, from_arrow_type(kind).simpleString())(
        expr(TEXT)
    )
    return docs.select("doc_id", judged.alias("verdict")).select("doc_id", "verdict.*")


def _compute_metrics(text: Text, measures: Sequence[str]) -> list[int]:
    return [getattr(text, name) for name in measures]

"""Quality measures against their plain definitions, and the cascade. The junk texts are made up for the tests."""

import re
from collections import Counter

import pytest

from buildtally.llm import quality, queries
from buildtally.llm.quality import (
    DEFAULT_METRICS,
    RULES,
    Text,
    apply_quality_rules,
    profile_rules,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table
from tests.support import sort_rows, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        start + step
        for start, window in enumerate(windows)
        if counts[window] > 1
        for step in range(5)
    }
    copies = sum(line in lines[:number] for number, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        copies,
        len(repeated),
    )


@pytest.mark.parametrize(
    ("rule", "passes", "fails"),
    [
        (quality.too_short, "a " * 10, "a " * 9),
        (
            quality.repeated_passages,
            f"a b c d e {generate_prose(1, 40)} a b c d e",
            f"a b c d e {generate_prose(1, 39)} a b c d e",
        ),
        (quality.repeated_lines, "\n \n \n".join("abcdefgaaa"), "\n".join("abcdefaaa")),
        (quality.many_symbols, "# " + "a " * 9, "# " + "a " * 8),
        (quality.many_exclamations, "!!! " + "a " * 9, "!!! " + "a " * 8),
        (quality.mostly_digits, "12 éé", "123 éé"),
        (quality.odd_word_lengths, "é" * 15, "é" * 16),
        (quality.odd_word_lengths, "a abc", "a ab"),
        (quality.shouting, "LOUD Soft", "VERY LOUD Soft"),
        (quality.one_word_dominates, "a a b c", "a a b"),
    ],
)
def test_each_rule_at_its_threshold(rule, passes, fails):
    assert (rule(Text(passes)), rule(Text(fails))) == (False, True)


def test_odd_rows_get_their_measures_and_the_verdict_of_all_rules(spark):
    docs = [*make_edge_case_rows(), (200, "a " * 6), (201, "x\r\nx\nx\n\n\n<é>")]
    docs.append(
        (202, f"{generate_prose(1)} {generate_prose(1, 20)} {generate_prose(1, 7)}")
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in docs]
    expected = [
        (i, *reference_metrics(text), not any(rule(Text(text)) for rule in RULES))
        for i, text in texts
    ]
    assert rows(
        apply_quality_rules(documents(spark, docs), measures=DEFAULT_METRICS).drop(
            "rejected_by"
        )
    ) == sort_rows(expected)


def test_rules_run_by_rejections_per_cost(spark):
    def rule(name, share, work):
        def rejects(text):
            return sum(range(work)) > 0 and int(text.text) % 10 < share

        rejects.__name__ = name
        return rejects

    rules = [
        rule("dear", 9, 1_000_000),
        rule("lenient", 1, 20_000),
        rule("strict", 8, 20_000),
    ]
    docs = documents(spark, [(number, str(number)) for number in range(30)])
    assert [profile.rule.__name__ for profile in profile_rules(docs, rules)] == [
        "strict",
        "lenient",
        "dear",
    ]
    named = Counter(
        name for (name,) in rows(apply_quality_rules(docs, rules), "rejected_by")
    )
    assert named == {"strict": 24, "dear": 3, None: 3}


def test_no_rule_runs_after_a_rejection(spark):
    judged = apply_quality_rules(
        documents(spark, [(1, "short")]),
        [quality.too_short, lambda text: 1 / 0],
        sample_size=0,
    )
    assert rows(judged) == [(1, "too_short", False)]


def test_an_empty_table(no_docs):
    assert rows(apply_quality_rules(no_docs)) == []


def test_the_query_measures_exactly_keeps_good_documents_and_rejects_junk(
    spark, corpus_dir
):
    result = rows(queries.quality_verdicts(spark, corpus_dir))
    measured = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in table(corpus_dir, "documents", "doc_id", "text")
    ]
    assert [row[:-1] for row in result] == sorted(
        (*row, row[1] < 10 or 5 * row[5] > row[1]) for row in measured
    )
    assert not any(base_failed and kept for *_, base_failed, kept in result)

    labels = dict(table(corpus_dir, "labels", "doc_id", "quality"))
    verdicts = Counter(
        (labels.get(doc_id), kept)
        for doc_id, *_, base_failed, kept in result
        if not base_failed
    )
    assert (
        verdicts[1, False] <= 0.01 * verdicts[1, True]
        and verdicts[0, True] <= 0.1 * verdicts[0, False]
    )

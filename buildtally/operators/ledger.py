"""Resolve the outcome of each build response when listings and responses arrive over multiple days.

A response is a row of `build_details` (`source` is 'decoded') or `detail_responses` ('raw'), with the `day` of the
run that ingests it. A build is stored by the first run for which both its listing and a valid response are
available. Decoded responses take precedence over raw ones, with ties broken by ID. The `fate` column holds the outcome:

    skipped     the build was stored before the response arrived
    rejected    the response cannot produce a valid record
    stored      the response supplied the build's record
    duplicate   another response supplied the build's record
    pending     the build has not been listed yet
"""

from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.operators.frames import with_columns, top_n_per_group, summarize
from buildtally.operators.history import BUILD_KEY_COLUMNS
from buildtally.operators.joins import salted_join
from buildtally.operators.number_ranges import mark_stored
from buildtally.operators.records import RecordRules, validate_fetches
from buildtally.schemas import BUILD_RECORD
from buildtally.sources.answers import USABLE, decode_details
from buildtally.workspace import checkpoint, checkpoint_with_metrics

ANSWER_KEY = {"source": "string", "answer_id": "bigint"}
LEDGER_ROW = {
    **ANSWER_KEY,
    "job": "string",
    "number": "bigint",
    "fate": "string",
    "settled_day": "date",
}
PENDING_ANSWER = {**ANSWER_KEY, **BUILD_RECORD}

REJECTED = "fate = 'rejected'"
UNREADABLE = "reason IN ('http_error', 'malformed')"

_DUE = "(unread AND fate <> 'skipped')"
_COUNTED = {
    "stored": "fate = 'stored'",
    "unreadable": f"{REJECTED} AND {UNREADABLE}",
    "unfit": f"{REJECTED} AND NOT {UNREADABLE}",
}
_FATE = """CASE
    WHEN stored THEN IF(carried, 'duplicate', 'skipped')
    WHEN day > supplier.day THEN 'skipped'
    WHEN reason IS NOT NULL THEN 'rejected'
    WHEN supplier IS NULL THEN 'pending'
    WHEN supplier.source = source AND supplier.answer_id = answer_id THEN 'stored'
    ELSE 'duplicate' END"""


class ResolvedResponses(NamedTuple):
    """Responses with `fate` and `settled_day` columns, plus `stored`, `unreadable` and `unfit` row counts."""

    answers: DataFrame
    counts: dict[str, int]


def prepare_responses(
    details: DataFrame,
    responses: DataFrame,
    pending: DataFrame,
    range_index: DataFrame,
    rules: RecordRules,
    due: str,
) -> DataFrame:
    """Deduplicate and validate new responses, union them with `pending`, and flag builds that are already `stored`.

    Each validated row holds a build record or a rejection `reason`. A raw response is decoded only if its build is
    not stored and it matches the `due` predicate; otherwise it stays `unread`.
    """
    fetches = top_n_per_group(
        validate_fetches(details, rules), ["fetch_id"], "fetch_id"
    )
    decoded = fetches.selectExpr(
        "* EXCEPT (fetch_id)", "'decoded' AS source", "fetch_id AS answer_id"
    )
    all_decoded = decoded.unionByName(
        with_columns(pending, carried="true"), allowMissingColumns=True
    )
    raw = mark_stored(
        top_n_per_group(responses, ["response_id"], "response_id"), range_index
    )
    return with_columns(
        mark_stored(all_decoded, range_index), unread="false"
    ).unionByName(
        _read(with_columns(raw, unread=f"stored OR NOT ({due})"), rules),
        allowMissingColumns=True,
    )


def resolve_responses(
    answers: DataFrame, listed: DataFrame, rules: RecordRules
) -> ResolvedResponses:
    """Assign an outcome to every response. `listed` gives the earliest `day` each unstored build can be stored.

    Decoding of an `unread` response is deferred until no response from an earlier day can store its build first.
    This takes one iteration for each day on which all of a build's raw responses were rejected. Only builds with a
    response still awaiting decoding are carried into the next iteration.
    """
    resolved_batches, counts = [], Counter()
    while True:
        classified, metrics = checkpoint_with_metrics(
            _with_fates(answers, listed),
            waiting="count_if(waits)",
            **{
                name: f"count_if(NOT waits AND {condition})"
                for name, condition in _COUNTED.items()
            },
        )
        resolved_batches.append(
            classified.filter("NOT waits").drop("waits", "listed_day")
        )
        counts.update({name: metrics[name] for name in _COUNTED})
        if not metrics["waiting"]:
            return ResolvedResponses(
                reduce(DataFrame.unionByName, resolved_batches), dict(counts)
            )
        unresolved = classified.filter("waits")
        to_decode = with_columns(
            unresolved.filter(_DUE), response_id="answer_id", unread="false"
        )
        remaining = unresolved.filter(f"NOT {_DUE}").selectExpr(*answers.columns)
        answers = checkpoint(
            remaining.unionByName(
                _read(to_decode, rules), allowMissingColumns=True
            ).select(*answers.columns)
        )
        listed = summarize(
            unresolved.filter("listed_day IS NOT NULL"),
            BUILD_KEY_COLUMNS,
            day="min(listed_day)",
        )


def _read(responses: DataFrame, rules: RecordRules) -> DataFrame:
    """Decode and validate raw responses. Bodies of `unread` rows are masked so they are never parsed."""
    masked = with_columns(
        responses,
        body="IF(unread, NULL, body)",
        withheld="IF(unread AND NOT stored, body, NULL)",
    )
    decoded = decode_details(masked, keeping=["day", "stored", "unread", "withheld"])
    return validate_fetches(
        decoded.withColumnRenamed("response_id", "fetch_id"), rules
    ).selectExpr(
        "* EXCEPT (fetch_id, reason, status, body, withheld)",
        "'raw' AS source",
        "fetch_id AS answer_id",
        f"CASE WHEN unread THEN NULL WHEN {USABLE} THEN reason ELSE status END AS reason",
        "coalesce(withheld, body) AS body",
    )


def _with_fates(answers: DataFrame, listed: DataFrame) -> DataFrame:
    """Add each response's outcome (`fate`), resolution date (`settled_day`) and unresolved flag (`waits`).

    An `unread` response is assumed valid, so responses it would cause to be skipped stay unresolved until it is
    decoded. `waits` is true while a build has an `unread` response that is not skipped. Outcomes for all other
    builds are final.
    """
    candidates = answers.filter("NOT stored AND reason IS NULL").selectExpr(
        *BUILD_KEY_COLUMNS, *ANSWER_KEY, "day", "unread"
    )
    listed_days = listed.selectExpr(*BUILD_KEY_COLUMNS, "day AS listed_day")
    best_candidates = summarize(
        salted_join(
            candidates, listed_days, BUILD_KEY_COLUMNS, "answer_id", "left", salts=1
        ),
        BUILD_KEY_COLUMNS,
        supplier="min(IF(listed_day IS NULL, NULL, struct(greatest(day, listed_day) AS day, source, answer_id)))",
        listed_day="min(listed_day)",
        first_unread="min(IF(unread, day, NULL))",
    )
    classified = with_columns(
        salted_join(
            answers, best_candidates, BUILD_KEY_COLUMNS, "answer_id", "left", salts=1
        ),
        fate=_FATE,
    )
    return with_columns(
        classified,
        settled_day="IF(stored OR fate IN ('skipped', 'rejected'), day, supplier.day)",
        waits=f"{_DUE} OR (first_unread IS NOT NULL AND (supplier IS NULL OR first_unread <= supplier.day))",
    ).drop("supplier", "first_unread")

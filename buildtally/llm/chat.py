"""Format conversations whose turns are lists of typed parts: text, image, audio and document.

    <turn role="user">What is in <image 1/>?</turn>
    <turn role="assistant">A sign that says 1 &lt; 2.</turn>

A visitor flattens the parts in order. Text is escaped, so it cannot inject tags into the output. Every other part
is replaced by a numbered placeholder and recorded with its URI and expanded token count.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import ceil, isfinite
from operator import itemgetter
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, make_valid_utf8, transform
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from buildtally.llm.arrays import batch_rows, iter_rows
from buildtally.operators.frames import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    over,
    summarize,
)
from buildtally.operators.joins import split_by_bitmap
from buildtally.workspace import checkpoint_with_metrics

PARTS_TYPE = "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
SECTION_TURNS, SEGMENT_CHARS = 1024, 1 << 20
TRAINED_ROLE = "assistant"

_QUOTE = {'"': "&quot;"}
_UNQUOTE = {"&quot;": '"'}
_TURN_PATTERN = re.compile(r'<turn role="([^"]*)">((?:[^<]++|<\w+ \d+/>)*+)</turn>\n')
_PLACEHOLDER_PATTERN = re.compile(r"<\w+ \d+/>")
_ATTACHMENT_SCHEMA = {
    "placeholder": pa.string(),
    "uri": pa.string(),
    "offset": pa.int64(),
    "n_tokens": pa.int64(),
}
_FORMATTED_SCHEMA = {
    "section": pa.int64(),
    "segment": pa.int64(),
    "whole": pa.bool_(),
    "n_turns": pa.int64(),
    "formatted": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    "attachments": pa.list_(pa.struct(_ATTACHMENT_SCHEMA)),
    "n_tokens": pa.int64(),
}
_AUDIT_SCHEMA = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_tokens": pa.int64(),
    "n_attachments": pa.int64(),
}


@dataclass(frozen=True)
class TokenRates:
    """A model's token costs for each attachment type and for the delimiters of a turn."""

    patch_pixels: int = 28
    per_audio_second: float = 25
    per_document_page: int = 256
    per_turn: int = 2


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_KINDS = {
    None: TextPart,
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


@dataclass
class Flattener:
    """Visitor that renders consecutive turns into a single text."""

    rates: TokenRates
    last_placeholder: int = 0
    n_turns: int = 0
    n_tokens: int = 0
    n_chars: int = 0
    written: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    trained: bool = False

    def add_turn(self, role: str, parts: Iterable[Part], text_tokens: int) -> None:
        self.trained = role == TRAINED_ROLE
        self._write(f'<turn role="{escape(role, _QUOTE)}">')
        for part in parts:
            part.accept(self)
        self._write("</turn>\n")
        self.n_turns += 1
        self.n_tokens += self.rates.per_turn + text_tokens

    def visit_text(self, part: TextPart) -> None:
        start = self.n_chars
        self._write(escape(part.text or ""))
        if self.trained and self.n_chars > start:
            self.loss_spans.append({"start": start, "stop": self.n_chars})

    def visit_image(self, part: ImagePart) -> None:
        patch_cols, patch_rows = (
            ceil(_sanitize_size(side) / self.rates.patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            ceil(_sanitize_size(part.seconds) * self.rates.per_audio_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            _sanitize_size(part.pages) * self.rates.per_document_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.last_placeholder += 1
        placeholder = f"<{kind} {self.last_placeholder}/>"
        n_tokens = max(n_tokens, 1)
        self.attachments.append(
            {
                "placeholder": placeholder,
                "uri": uri,
                "offset": self.n_chars,
                "n_tokens": n_tokens,
            }
        )
        self.n_tokens += n_tokens
        self._write(placeholder)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.n_chars += len(text)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's plain `text` in a single text part."""
    return turns.withColumn(
        "parts",
        expr(f"CAST(array(struct('text', text{', NULL' * 5})) AS {PARTS_TYPE})"),
    )


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    rates: TokenRates = TokenRates(),
    section_turns: int = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (see PARTS_TYPE), usually into one row per conversation.

    Each output row has the `formatted` text, `n_turns`, the `loss_spans` of the assistant's text parts (zero-based
    code point offsets), the `attachments`, and `n_tokens`: the total for text parts (from `count_tokens`), turn
    delimiters and expanded attachments. A very long conversation spans several rows, ordered by `section` and
    `segment`. Sections of about `section_turns` turns are processed independently, regardless of turn numbering,
    and a segment ends with the turn that brings it to `segment_chars`. Turns are never split or dropped, and
    placeholders are numbered across the whole conversation. `whole` is true if a row holds a complete conversation.

    Turns are sorted by number (nulls last), then by role and content; duplicate rows count as separate turns. Null
    roles, texts and lists are treated as empty, null parts are skipped, and rows with a null `conv_id` form one
    conversation. A part with a null kind is treated as text, and one with an unknown kind as a document. An
    attachment without a valid size counts as one token. Empty input produces empty output.
    """
    schema = pa.schema(
        {
            "conv_id": to_arrow_type(turns.schema["conv_id"].dataType),
            **_FORMATTED_SCHEMA,
        }
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(iter_rows(batches), itemgetter("conv_id", "section"))
        rows = (
            {
                **segment,
                "conv_id": conv_id,
                "section": section,
                "segment": index,
                "formatted": "".join(segment["written"]),
            }
            for (conv_id, section), section_rows in sections
            for index, segment in enumerate(
                _format_segments(section_rows, rates, segment_chars)
            )
        )
        return batch_rows(rows, schema, size=itemgetter("n_chars"))

    parts = transform(
        "parts", lambda part: part.withField("text", make_valid_utf8(part["text"]))
    )
    with_sections = _assign_sections(
        turns.select("conv_id", "turn", "role", "parts"), section_turns
    )
    normalized = with_sections.withColumns(
        {"role": expr("make_valid_utf8(coalesce(role, ''))"), "parts": parts}
    )
    text_expr = "array_join(filter(parts, part -> coalesce(part.kind, 'text') = 'text').text, ' ')"
    with_token_counts = normalized.withColumn(
        "text_tokens", count_tokens(expr(f"coalesce({text_expr}, '')"))
    )
    ordered = with_token_counts.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id",
        "section",
        asc_nulls_last("attached_before"),
        asc_nulls_last("turn"),
        "role",
        "parts",
    )
    return ordered.mapInArrow(format_partition, from_arrow_schema(schema))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into the role and original text of each turn, dropping placeholders."""
    return [
        (unescape(role, _UNQUOTE), unescape(_PLACEHOLDER_PATTERN.sub("", body)))
        for role, body in _TURN_PATTERN.findall(formatted)
    ]


def extract_loss_text(formatted: str, loss_spans: list[dict]) -> str:
    """Return the unescaped text covered by the loss mask."""
    return "".join(
        unescape(formatted[span["start"] : span["stop"]]) for span in loss_spans
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows and return one row of digests per conversation, for validation against the source.

    `turns_sha256` hashes role, line feed, text, line feed for each turn, and `loss_sha256` hashes the text covered
    by the loss mask; `n_tokens` and `n_attachments` are totals. A `whole` row is hashed map-side, so its text is not
    shuffled. Partial digests cannot be merged, so the rows of a split conversation stream through a single task.
    """
    segments = formatted.select("conv_id", *_FORMATTED_SCHEMA)
    key_field = {"conv_id": to_arrow_type(formatted.schema["conv_id"].dataType)}
    intermediate_schema = pa.schema(
        {
            **key_field,
            **{name: _FORMATTED_SCHEMA[name] for name in segments.columns[1:]},
            "done": pa.struct(_AUDIT_SCHEMA),
        }
    )
    output_schema = pa.schema({**key_field, **_AUDIT_SCHEMA})

    def audit_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                {"conv_id": row["conv_id"], "done": _compute_digests([row])}
                if row["whole"]
                else {**row, "done": None}
            )
            for row in iter_rows(batches)
        )
        return batch_rows(rows, intermediate_schema, size=_formatted_chars)

    def finalize_audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id", "done"))
        rows = (
            {"conv_id": conv_id, **(digests or _compute_digests(group))}
            for (conv_id, digests), group in conversations
        )
        return batch_rows(rows, output_schema, size=itemgetter("formatted_chars"))

    repartitioned = segments.mapInArrow(
        audit_unsplit, from_arrow_schema(intermediate_schema)
    ).repartition("conv_id")
    ordered = repartitioned.sortWithinPartitions("conv_id", "section", "segment")
    return ordered.mapInArrow(finalize_audit, from_arrow_schema(output_schema))


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Add each turn's `section`. Multi-section conversations get a header row per section with `attached_before`."""
    keyed = with_columns(
        turns, stretch=f"struct(conv_id, turn div {section_turns:d} AS place)"
    )
    turn_ranges, metrics = checkpoint_with_metrics(
        _map_turn_ranges_to_sections(keyed, section_turns)
    )
    headers = summarize(
        turn_ranges,
        ["stretch.conv_id AS conv_id", "section"],
        attached_before="min(attached_before)",
    )
    if metrics["rows"]:
        candidates, unmatched = split_by_bitmap(keyed, turn_ranges, ["stretch"])
        with_sections = candidates.join(
            turn_ranges.select("stretch", "section"), "stretch", "left"
        )
        keyed = with_sections.unionByName(unmatched, allowMissingColumns=True)
    return with_columns(
        keyed.drop("stretch").unionByName(headers, allowMissingColumns=True),
        section="coalesce(section, 0)",
    )


def _map_turn_ranges_to_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Map each range of turn numbers to a `section`, based on the number of preceding turns.

    Returns only conversations with multiple sections. Does not read the text.
    """
    attachment_count_expr = (
        "sum(coalesce(array_size(filter(kinds, kind -> kind <> 'text')), 0))"
    )
    counts = summarize(
        turns.selectExpr("stretch", "parts.kind AS kinds"),
        ["stretch"],
        turns="count(*)",
        own=attachment_count_expr,
    )
    running_window = over(
        ["stretch.conv_id"], "stretch.place NULLS LAST", ROWS_THROUGH_CURRENT
    )
    section_expr = f"(sum(turns) {running_window} - turns) div {section_turns:d}"
    with_sections = with_columns(
        counts, section=section_expr, attached_before=f"sum(own) {running_window} - own"
    )
    multi_section = with_columns(
        with_sections, several="max(section) OVER (PARTITION BY stretch.conv_id) > 0"
    ).where("several")
    return multi_section.select("stretch", "section", "attached_before")


def _format_segments(
    section_rows: Iterable[dict], rates: TokenRates, segment_chars: int
) -> Iterator[dict]:
    flattener, is_whole = Flattener(rates), True
    for row in section_rows:
        if row["attached_before"] is not None:
            flattener = Flattener(rates, row["attached_before"])
            is_whole = False
            continue
        if flattener.n_chars >= segment_chars:
            yield {**vars(flattener), "whole": False}
            flattener = Flattener(rates, flattener.last_placeholder)
            is_whole = False
        flattener.add_turn(
            row["role"],
            map(_parse_part, filter(None, row["parts"] or [])),
            row["text_tokens"],
        )
    if flattener.n_turns:
        yield {**vars(flattener), "whole": is_whole}


def _parse_part(part: dict) -> Part:
    part_cls = _KINDS.get(part["kind"], DocumentPart)
    return part_cls(*map(part.get, part_cls.__match_args__))


def _sanitize_size(size: float | None) -> float:
    return size if size is not None and isfinite(size) and size > 0 else 0


def _formatted_chars(row: dict) -> int:
    return row["done"]["formatted_chars"] if row["done"] else len(row["formatted"])


def _compute_digests(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter(n_turns=0, loss_chars=0, formatted_chars=0)
    for segment in segments:
        turns, loss_text = parse_turns(segment["formatted"]), extract_loss_text(
            segment["formatted"], segment["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(segment["formatted"]),
        )
        counts.update(
            n_tokens=segment["n_tokens"], n_attachments=len(segment["attachments"])
        )
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

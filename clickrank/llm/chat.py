"""Chat formatting, validated by a round trip through the template's grammar.

    conversation = turn*
    turn         = turn_start role "\\n" content turn_end "\\n"

Neither role nor content may contain a control string, and ``\\u{3c}`` encodes the character with
that hexadecimal code point. Every turn is rendered, parsed and compared with its source. Escaping
is applied only if they differ, and is progressively broadened until they match.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickrank.llm.batches import make_row_udf, iter_text_slices
from clickrank.llm.frames import text_or_empty

_ESCAPE_PREFIX = "\\u{"
_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]{1,5})\}")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatSyntaxError(ValueError):
    """Raised when a text is not a valid sequence of turns in the template's grammar."""


class Turn(NamedTuple):
    role: str
    content: str


class RenderedTurn(NamedTuple):
    """A turn's rendered text and the span of its content, in code points."""

    text: str
    start: int
    end: int


class ChatTemplate(NamedTuple):
    """The control strings (ChatML by default) and the role whose content contributes to the loss."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_role: str = "assistant"

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def render(self, role: str, content: str) -> RenderedTurn:
        """Render a turn using the lowest level of escaping that round-trips."""
        special_strings = (*self.controls, _ESCAPE_PREFIX)
        # Some control strings, such as "]]", can form across the content and an adjacent marker.
        boundary_chars = tuple(
            control[idx] for control in self.controls for idx in (0, -1)
        )
        for conflicts in (
            (),
            self.controls,
            special_strings,
            special_strings + boundary_chars,
        ):
            header = (
                self.turn_start + _escape(role, conflicts and (*conflicts, "\n")) + "\n"
            )
            body = _escape(content, conflicts)
            text = f"{header}{body}{self.turn_end}\n"
            if self._parses_to(text, Turn(role, content)):
                return RenderedTurn(text, len(header), len(header) + len(body))
        raise ChatSyntaxError(f"the control strings {self.controls} cannot be escaped")

    def parse(self, text: str) -> list[Turn]:
        """Parse formatted text into unescaped turns in a single left-to-right pass."""
        tokens = re.split(f"({_build_alternation_pattern(self.controls)})", text)
        if tokens[0] or len(tokens) % 4 != 1:
            raise ChatSyntaxError("text outside a turn, or a turn without an end")
        turns = []
        for idx in range(1, len(tokens), 4):
            start_marker, turn_text, end_marker, suffix = tokens[idx : idx + 4]
            role, line_break, content = turn_text.partition("\n")
            if (start_marker, line_break, end_marker, suffix) != (
                self.turn_start,
                "\n",
                self.turn_end,
                "\n",
            ):
                raise ChatSyntaxError(f"turn {len(turns)} is malformed")
            turns.append(Turn(unescape(role), unescape(content)))
        return turns

    def _parses_to(self, text: str, turn: Turn) -> bool:
        try:
            return self.parse(text) == [turn]
        except ChatSyntaxError:
            return False


def unescape(text: str) -> str:
    """Decode the escape sequences in a rendered role or content."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**20,
    section_turns: int | None = 2**12,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, section, part, text, loss_spans``.

    A conversation normally produces one row. Very large ones are split at turn boundaries into
    sections of ``section_turns`` turn numbers, assembled by separate tasks, and then into parts of
    about ``part_chars`` characters. Concatenating the rows by section and part gives the full text.
    Loss spans are ``start, end`` code point offsets into the row's text and cover the trained
    role's content, excluding markers.

    Null roles and texts are treated as empty, null turns sort last, and null ids form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other
    columns are dropped.
    """
    render_udf = make_row_udf(
        template.render, "struct<text:string,start:bigint,end:bigint>"
    )
    role = text_or_empty("role")
    text = text_or_empty()
    turn = col("turn").cast("bigint")
    rendered_df = turns.select(
        col("conv_id").cast("bigint"),
        (floor(turn / section_turns) if section_turns else lit(0)).alias("section"),
        turn.alias("turn"),
        role.alias("role"),
        text.alias("source"),
        render_udf(role, text).alias("rendered"),
    ).select("conv_id", "section", "turn", "role", "source", "rendered.*")

    # The source text breaks ties. To reduce shuffle size, keep it only where escaping changed it.
    body = substring("text", col("start") + 1, col("end") - col("start"))
    compact_df = rendered_df.withColumn("source", nullif(col("source"), body))
    sort_keys = asc_nulls_last("turn"), "role", coalesce("source", body)
    section_window = Window.partitionBy("conv_id", "section").orderBy(*sort_keys)
    preceding_chars = F.sum(length("text")).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets_df = (
        compact_df.repartition("conv_id", *(["section"] if section_turns else []))
        .withColumn("offset", zeroifnull(preceding_chars))
        .withColumn("part", floor(col("offset") / part_chars))
    )

    content_span = struct(
        *((col("offset") + col(field)).alias(field) for field in ("start", "end"))
    )
    loss_spans = sort_array(
        collect_list(when(col("role") == template.trained_role, content_span))
    )
    parts_df = with_offsets_df.groupBy("conv_id", "section", "part").agg(
        array_join(sort_array(collect_list(struct("offset", "text")))["text"], ""),
        loss_spans,
        F.min("offset"),
    )
    relative_spans = transform(
        "loss_spans",
        lambda span: struct(
            *((span[field] - col("first")).alias(field) for field in ("start", "end"))
        ),
    )
    renamed_df = parts_df.toDF(
        "conv_id", "section", "part", "text", "loss_spans", "first"
    )
    return renamed_df.withColumn("loss_spans", relative_spans).drop("first")


def compute_formatted_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only its formatted rows.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is
    sequential, so one task streams a conversation's parts in order, with only a few in memory.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for start, end in iter_text_slices(batch["text"])
            for part in batch[start:end].to_pylist()
        )
        rows = (
            _compute_conversation_digest(*group, template)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, 2**12)):
            yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)

    sort_keys = "conv_id", asc_nulls_last("section"), "part"
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _compute_conversation_digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hasher.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hasher.update(loss_text.encode())
    hashes = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}


def _escape(text: str, conflicts: Sequence[str]) -> str:
    """Escape the first character of every match of ``conflicts``, including overlapping matches."""
    if not conflicts:
        return text
    first_char_pattern = f"(?s)(?={_build_alternation_pattern(conflicts)})."
    return re.sub(
        first_char_pattern, lambda match: f"{_ESCAPE_PREFIX}{ord(match[0]):x}}}", text
    )


def _build_alternation_pattern(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))

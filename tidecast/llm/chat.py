"""Render conversations as training text that is guaranteed to parse back to the original turns.

Turns are first rendered unescaped, then parsed and compared with the input. Only turns that fail
this round trip are escaped, at increasing escape levels until they pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidecast.llm.batches import sanitize_text
from tidecast.session import as_table

_SEGMENTS_SCHEMA = """
    part bigint, piece int, whole boolean, n_turns int, n_escaped int, text string,
    loss_spans array<struct<start:int,end:int>>"""
_DIGESTS_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_UNNUMBERED_PART = 2**63 - 1
_BATCH_CHARS = 2_000_000
_ROW_OVERHEAD_CHARS = 200

# Cumulative escape levels: nothing, control strings, the escape character, and finally every
# occurrence of a control string's first character.
_AS_IS, _CONTROLS, _ESCAPES, _INITIALS = range(4)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles are rendered using ``labels``, falling back to the role name. The training loss applies
    to the text of turns whose role is in ``loss_roles``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = (self.opening, self.separator, self.closing)
        if (
            len(self.escape) != 1
            or not all(controls)
            or self.escape in "".join(controls)
        ):
            raise ValueError(
                "A template needs three control strings and an escape outside them"
            )


class RenderedText(NamedTuple):
    """Rendered text, its loss spans as code point offsets, and the number of escaped turns."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


class ChatCodec:
    """Renders and parses conversations using a chat template."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._roles = {label: role for role, label in template.labels.items()}
        opening, separator, closing, escape = map(
            re.escape,
            (template.opening, template.separator, template.closing, template.escape),
        )
        control = f"{opening}|{closing}"
        escapable = f"[{escape}{re.escape(template.opening[0])}{re.escape(template.closing[0])}]"
        label = f"(?:{escape}.|(?!{separator}|{control}).)*+"
        text = f"(?:[^{escapable[1:]}++|{escape}{escapable}|(?!{control}).)*+"
        self._turn = re.compile(
            f"{opening}({label}){separator}({text}){closing}\n", re.DOTALL
        )
        self._in_text = re.compile(f"{escape}({escapable})")
        self._in_label = re.compile(f"{escape}(.)", re.DOTALL)
        self._conflicts = {
            _CONTROLS: re.compile(f"(?={control})"),
            _ESCAPES: re.compile(f"(?={control}|{escape})"),
            _INITIALS: re.compile(f"(?={escapable})"),
        }

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse rendered text into turns in a single pass. Return None if it is malformed."""
        turns, position = [], 0
        while match := self._turn.match(rendered, position):
            role = self._roles.get(match[1], self._in_label.sub(r"\1", match[1]))
            turns.append(Turn(role, self.unescape(match[2])))
            position = match.end()
        return turns if position == len(rendered) else None

    def unescape(self, text: str) -> str:
        """Recover a turn's original text by removing the escaping."""
        return self._in_text.sub(r"\1", text)

    def render(self, turns: Sequence[Turn]) -> RenderedText:
        """Render ``turns`` with the least escaping needed to round-trip through ``parse``."""
        pieces = [(self._head(turn.role, literal=False), turn.text) for turn in turns]
        n_escaped = 0
        if self.parse(self._joined(pieces)) != list(turns):
            unescaped, pieces = pieces, [
                self._escape_until_identical(turn) for turn in turns
            ]
            n_escaped = sum(
                before != after for before, after in zip(unescaped, pieces, strict=True)
            )
            if self.parse(self._joined(pieces)) != list(turns):
                raise ValueError("The template's control strings run into each other")
        spans, position = [], 0
        for turn, (header, text) in zip(turns, pieces, strict=True):
            start = position + len(header)
            if turn.role in self._template.loss_roles:
                spans.append((start, start + len(text)))
            position = start + len(text) + len(self._template.closing) + 1
        return RenderedText(self._joined(pieces), spans, n_escaped)

    def _escape_until_identical(self, turn: Turn) -> tuple[str, str]:
        header = self._head(turn.role, literal=False)
        if self.parse(self._joined([(header, "")])) != [Turn(turn.role, "")]:
            header = self._head(turn.role, literal=True)
        text, level = turn.text, _AS_IS
        while level < _INITIALS and self.parse(self._joined([(header, text)])) != [
            turn
        ]:
            level += 1
            text = self._conflicts[level].sub(
                lambda _: self._template.escape, turn.text
            )
        return header, text

    def _head(self, role: str, literal: bool) -> str:
        template = self._template
        if literal:
            label = "".join(template.escape + character for character in role)
        else:
            label = template.labels.get(role, role)
        return template.opening + label + template.separator

    def _joined(self, pieces: Iterable[tuple[str, str]]) -> str:
        return "".join(
            f"{header}{text}{self._template.closing}\n" for header, text in pieces
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    piece_chars: int = 1_000_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as segments of training text.

    A typical conversation produces one segment, with ``whole`` set to true. Longer conversations
    are distributed across tasks in parts of ``part_turns`` turn numbers, and each part is split
    into pieces of about ``piece_chars``. Concatenating the segments by ``part`` and ``piece`` gives
    the full text. Turns are never split. ``loss_spans`` are the ranges of ``text`` to train on.

    A null text or role is treated as empty, null turn numbers sort last, and rows with a null id
    form one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    Empty input produces empty output. Other columns are ignored.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(_UNNUMBERED_PART))
    df = turns_df.select(
        "conv_id", part, "turn", sanitize_text("role"), sanitize_text("text")
    ).toDF("conv_id", "part", "turn", "role", "text")
    # A marker row with null text sorts first in part 0 and flags the conversation as multi-part.
    markers_df = (
        df.where(F.col("part") != 0)
        .select("conv_id", F.lit(0).alias("part"))
        .distinct()
    )
    schema = _keyed_schema(df, _SEGMENTS_SCHEMA)

    def render_segments(records: Iterator[tuple]) -> Iterator[dict]:
        codec = ChatCodec(template)
        for (conv_id, part), group in groupby(records, itemgetter(0, 1)):
            first_row = next(group)
            is_single_part = part == 0 and first_row[-1] is not None
            turns = (
                Turn(*row[-2:])
                for row in chain([first_row], group)
                if row[-1] is not None
            )
            for piece_idx, (piece, is_last) in enumerate(
                _chunk_turns(turns, piece_chars)
            ):
                metadata = {
                    "conv_id": conv_id,
                    "part": part,
                    "piece": piece_idx,
                    "n_turns": len(piece),
                }
                is_whole = is_single_part and piece_idx == 0 and is_last
                yield metadata | {"whole": is_whole} | codec.render(piece)._asdict()

    partitioned_df = df.unionByName(markers_df, allowMissingColumns=True).repartition(
        "conv_id", "part"
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions(*df.columns), render_segments, schema
    )


def audit_segments(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and checksums per conversation, computed only from rendered text and spans.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each parsed turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. ``whole``
    segments are processed without a shuffle. Hashing is order-dependent, so the segments of any
    other conversation are streamed through a single task, one batch at a time.
    """
    segments_df = segments_df.select(
        "conv_id", "part", "piece", "whole", "text", "loss_spans"
    )
    columns = segments_df.columns
    schema = _keyed_schema(segments_df, _DIGESTS_SCHEMA)
    combined_schema = StructType(
        [*segments_df.schema.toNullable(), *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )

    def digest_whole_segments(records: Iterator[tuple]) -> Iterator[dict]:
        codec = ChatCodec(template)
        for record in records:
            row = dict(zip(columns, record, strict=True))
            yield (
                _digest_conversation(codec, row["conv_id"], [record])
                if row["whole"]
                else row
            )

    def digest_sorted_segments(records: Iterator[tuple]) -> Iterator[dict]:
        codec = ChatCodec(template)
        return (
            _digest_conversation(codec, *conversation)
            for conversation in groupby(records, itemgetter(0))
        )

    first_pass_df = as_table(
        _map_rows(segments_df, digest_whole_segments, combined_schema)
    )
    multi_segment_df = (
        first_pass_df.where(F.col("n_turns").isNull())
        .select(*columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    whole_digests_df = first_pass_df.where(F.col("n_turns").isNotNull()).select(
        *schema.names
    )
    return whole_digests_df.union(
        _map_rows(multi_segment_df, digest_sorted_segments, schema)
    )


def _digest_conversation(
    codec: ChatCodec, conv_id: object, segments: Iterable[tuple]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for *_, text, spans in segments:
        turns = codec.parse(text)
        if turns is None:
            raise ValueError(f"Conversation {conv_id} doesn't follow the template")
        loss_text = "".join(
            codec.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        row["n_turns"] += len(turns)
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(text)
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[tuple]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _rows_to_batches(map_fn(_batches_to_rows(batches)), schema),
        schema,
    )


def _keyed_schema(df: DataFrame, schema_ddl: str) -> StructType:
    key_field = StructField("conv_id", df.schema["conv_id"].dataType)
    return StructType([key_field, *StructType.fromDDL(schema_ddl)])


def _chunk_turns(
    turns: Iterator[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group turns into chunks of about ``max_chars`` and yield ``(chunk, is_last)`` pairs."""
    chunk, size = [], 0
    for turn in turns:
        if size >= max_chars:
            yield chunk, False
            chunk, size = [], 0
        chunk.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    if chunk:
        yield chunk, True


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    batch = []
    size = 0
    for row in rows:
        batch.append(row)
        size += _ROW_OVERHEAD_CHARS + len(row.get("text", ""))
        if size >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, arrow_schema)

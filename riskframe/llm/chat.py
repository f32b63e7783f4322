"""Format conversations as training text, with a loss mask over the assistant responses."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, floor, lit

from riskframe.llm.chat_layouts import (
    ASSISTANT,
    CONV_ID,
    LAYOUTS,
    Layout,
    extract_canonical_turns,
)
from riskframe.llm.columns import BATCH_BYTES, TEXT, iter_text_slices

TURNS_PER_SECTION = 4_096
MAX_PART_CHARS = 1_000_000

_LOSS_MASK_SCHEMA = "array<struct<start int, end int>>"

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text and `closing`.

    These three delimiters and the `reserved` tokens of other templates are control tokens. A
    control token inside a role or text is escaped by inserting a backslash after its first
    character, in addition to any backslashes already there. This prevents content from injecting a
    turn, leaves all other text unchanged and is fully reversible.
    """

    opening: str = "<|turn|>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        control_tokens = self.controls
        reserved_chars = {token[:1] for token in control_tokens} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in control_tokens
        ):
            raise ValueError(
                "Control strings must start with characters found inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that require escaping."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: str) -> str:
        """Escape every control token in `text`."""
        return self._unescaped_lead.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of `escape`."""
        return self._escaped_lead.sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the [start, end) span of each assistant response."""
        rendered_turns, loss_mask, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role == ASSISTANT:
                loss_mask.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_mask

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by `render` back into turns."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.separator))) for turn in turns]

    @cached_property
    def _unescaped_lead(self) -> re.Pattern:
        return self._lead_of_control("")

    @cached_property
    def _escaped_lead(self) -> re.Pattern:
        return self._lead_of_control(r"\\")

    def _lead_of_control(self, suffix_pattern: str) -> re.Pattern:
        escaped_tokens = (
            (re.escape(token[0]), re.escape(token[1:])) for token in self.controls
        )
        return re.compile(
            "|".join(
                rf"{first_char}{suffix_pattern}(?=\\*{rest})"
                for first_char, rest in escaped_tokens
            )
        )


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Format conversations into rows of `conv_id`, `section`, `part`, `formatted` and `loss_mask`.

    `records_df` must contain `conv_id` and the fields of any of the `layouts`. Records that match
    no layout produce no turns. Turns are ordered by turn number (nulls last), then by role and
    text. Duplicate rows are kept as repeated turns. Rows with a null ID form one conversation.

    A conversation normally produces one row. To limit task skew, each range of `TURNS_PER_SECTION`
    turn numbers is formatted as an independent section, and a section starts a new part before its
    text would exceed `max_part_chars`. Individual turns are never split.
    """
    turn_number = coalesce("turn", lit(2**63 - 1))
    sorted_df = (
        extract_canonical_turns(records_df, layouts)
        .withColumns(
            {"turn": turn_number, "section": floor(turn_number / TURNS_PER_SECTION)}
        )
        .repartition(CONV_ID, "section")
        .sortWithinPartitions(CONV_ID, "section", "turn", "role", TEXT)
        .select(CONV_ID, "section", "role", TEXT)
    )
    id_type = sorted_df.schema[CONV_ID].dataType.simpleString()
    return sorted_df.mapInArrow(
        partial(_format_batches, template=template, max_part_chars=max_part_chars),
        f"{CONV_ID} {id_type}, section bigint, part bigint, formatted string, loss_mask {_LOSS_MASK_SCHEMA}",
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, max_part_chars: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    mask_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    added_fields = [
        ("part", pa.int64()),
        ("formatted", pa.string()),
        ("loss_mask", mask_type),
    ]
    row_type = pa.struct(
        [*first_batch.select([CONV_ID, "section"]).schema, *added_fields]
    )
    buffered_rows, buffered_chars = [], 0
    for key, rows in groupby(
        _iter_rows(chain([first_batch], batches)), lambda row: row[:2]
    ):
        for part_idx, turns in enumerate(
            _split_into_parts((row[2:] for row in rows), max_part_chars)
        ):
            formatted, loss_mask = template.render(turns)
            buffered_rows.append((*key, part_idx, formatted, loss_mask))
            buffered_chars += len(formatted)
            if buffered_chars >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffered_rows, row_type)
                )
                buffered_rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, row_type))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for batch_slice in iter_text_slices(batch[TEXT]):
            yield from zip(*batch[batch_slice].to_pydict().values())


def _split_into_parts(turns: Iterable[Turn], max_chars: int) -> Iterator[list[Turn]]:
    part, part_chars = [], 0
    for role, text in turns:
        turn_chars = max(1, len(role) + len(text))
        if part and part_chars + turn_chars > max_chars:
            yield part
            part, part_chars = [], 0
        part.append((role, text))
        part_chars += turn_chars
    yield part

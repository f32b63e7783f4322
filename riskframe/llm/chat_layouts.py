"""Turning chat records of mixed layouts into canonical turns, by fingerprints of their schema.

A record's fingerprint is a hash of the nested field paths at which it has values, such as
`messages[].role`. Only paths that some layout knows take part, so other fields change nothing.
Each layout declares the fingerprints that it accepts and where its turns come from; all of it
compiles to built-in expressions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from riskframe.llm.columns import text_or_empty

CONV_ID = "conv_id"

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_TURNS_SCHEMA = "array<struct<turn bigint, role string, text string>>"


@dataclass(frozen=True)
class FixedRoleSource:
    """A turn of a fixed role: the values at `paths`, joined by blank lines, if there are any."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class MessageSource:
    """A turn for each element of the list `within`, or else for the record, with its `number`."""

    role: str
    text: str
    within: str | None = None
    number: str | None = None
    role_names: Mapping[str, str] | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths from the top of the record."""
        prefix = f"{self.within}[]." if self.within else ""
        return tuple(
            prefix + path for path in (self.role, self.text, self.number) if path
        )


@dataclass(frozen=True)
class Layout:
    """Where a record's turns come from, in order. A record needs a value in one of `marks`."""

    name: str
    sources: tuple[FixedRoleSource | MessageSource, ...]
    marks: tuple[str, ...] = ()

    @property
    def paths(self) -> list[str]:
        """All field paths that the layout reads."""
        return sorted({path for source in self.sources for path in source.paths})

    def fingerprints(self) -> list[str]:
        """One for each set of its paths that a record of this layout may have values at."""
        sets = (
            s
            for size in range(len(self.paths) + 1)
            for s in combinations(self.paths, size)
        )
        marked = (
            s
            for s in sets
            if not self.marks or any(p.startswith(self.marks) for p in s)
        )
        return [sha256(",".join(paths).encode()).hexdigest() for paths in marked]


_SYSTEM_PROMPT = FixedRoleSource(SYSTEM, ("system",))
_ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT, "model": ASSISTANT}

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_PROMPT, MessageSource("role", "content", "messages")),
        ("messages",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_PROMPT,
            MessageSource("from", "value", "conversations", role_names=_ROLE_ALIASES),
        ),
        ("conversations",),
    ),
    Layout(
        "parts",
        (MessageSource("role", "parts[].text", "contents", role_names=_ROLE_ALIASES),),
        ("contents",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_PROMPT,
            FixedRoleSource(USER, ("instruction", "input", "context")),
            FixedRoleSource(ASSISTANT, ("output", "response")),
        ),
        ("instruction",),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_PROMPT,
            FixedRoleSource(USER, ("prompt",)),
            FixedRoleSource(ASSISTANT, ("completion", "response")),
        ),
        ("prompt", "completion"),
    ),
    Layout(
        "question",
        (
            _SYSTEM_PROMPT,
            FixedRoleSource(USER, ("context", "question")),
            FixedRoleSource(ASSISTANT, ("answer",)),
        ),
        ("question", "answer"),
    ),
    Layout("turn_rows", (MessageSource("role", "text", number="turn"),)),
)


def parse_records(
    lines: DataFrame, column: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """`conv_id` and the layouts' fields from a column of JSON texts. Broken JSON has no values."""
    schema = _build_schema(
        path for layout in layouts if layout.marks for path in layout.paths
    )
    parsed = lines.select(CONV_ID, from_json(column, schema).alias("record"))
    return parsed.select(CONV_ID, "record.*")


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per record: `conv_id`, `fingerprint`, `layout` and its canonical `turns`.

    The first layout that accepts the fingerprint is used. If none does, `layout` and `turns` are
    null, so that such records can be counted by fingerprint. A null role or text counts as empty.
    """
    known = sorted({path for layout in layouts for path in layout.paths})
    paths = [path for path in known if _has_path(records.schema, path)]
    record = struct(*sorted({_split_path(path)[0] for path in paths}))
    filled = [when(_has_value(record, path), path) for path in paths]
    fingerprint = sha2(concat_ws(",", *filled), 256)
    records = records.select(
        CONV_ID, fingerprint.alias("fingerprint"), record.alias("record")
    )

    name = lit(None).cast("string")
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in reversed(layouts):
        # A layout without marks applies only to a table that has all its fields.
        if (any if layout.marks else all)(path in paths for path in layout.paths):
            accepts = col("fingerprint").isin(layout.fingerprints())
            name = when(accepts, layout.name).otherwise(name)
            turns = when(
                accepts, _extract_turns(layout, col("record"), paths)
            ).otherwise(turns)
    return records.select(
        CONV_ID, "fingerprint", name.alias("layout"), turns.alias("turns")
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row of `conv_id`, `turn`, `role` and `text` per turn of every recognized record."""
    return detect_layouts(records, layouts).select(CONV_ID, inline("turns"))


def _extract_turns(layout: Layout, record: Column, paths: Sequence[str]) -> Column:
    lists = [
        (
            _extract_fixed_role_turn
            if isinstance(source, FixedRoleSource)
            else _extract_message_turns
        )(source, record, paths).cast(_TURNS_SCHEMA)
        for source in layout.sources
        if any(path in paths for path in source.paths)
    ]
    turns = concat(*[coalesce(some, array()) for some in lists])
    if any(
        isinstance(source, MessageSource) and source.number for source in layout.sources
    ):
        return turns
    return transform(
        turns, lambda turn, place: turn.withField("turn", place.cast("bigint"))
    )


def _extract_fixed_role_turn(
    source: FixedRoleSource, record: Column, paths: Sequence[str]
) -> Column:
    values = [_extract_text(record, path) for path in source.paths if path in paths]
    text = concat_ws("\n\n", *[nullif(value, lit("")) for value in values])
    turn = struct(lit(None), lit(source.role), text_or_empty(text))
    return when(coalesce(*values).isNotNull(), array(turn))


def _extract_message_turns(
    source: MessageSource, record: Column, paths: Sequence[str]
) -> Column:
    fields = dict(zip((source.role, source.text, source.number), source.paths))

    def turn(message: Column) -> Column:
        role, text, number = (
            _extract_text(message, field) if fields.get(field) in paths else lit(None)
            for field in (source.role, source.text, source.number)
        )
        canonical = role
        for written, meant in (source.role_names or {}).items():
            canonical = when(role == written, meant).otherwise(canonical)
        return struct(
            number.try_cast("bigint"), text_or_empty(canonical), text_or_empty(text)
        )

    if source.within is None:
        return array(turn(record))
    for name in source.within.split("."):
        record = record[name]
    return transform(record, turn)


def _split_path(path: str) -> tuple[str, bool, str]:
    """A path's first field, whether that is a list, and the rest of the path."""
    first, _, rest = path.partition(".")
    return first.removesuffix("[]"), first.endswith("[]"), rest


def _has_path(schema: DataType, path: str) -> bool:
    name, is_list, rest = _split_path(path)
    if not isinstance(schema, StructType) or name not in schema.names:
        return False
    inner = schema[name].dataType
    if is_list != isinstance(inner, ArrayType):
        return False
    return not rest or _has_path(inner.elementType if is_list else inner, rest)


def _has_value(parent: Column, path: str) -> Column:
    if not path:
        return parent.isNotNull()
    name, is_list, rest = _split_path(path)
    if is_list:
        return exists(parent[name], lambda element: _has_value(element, rest))
    return _has_value(parent[name], rest)


def _extract_text(parent: Column, path: str) -> Column:
    """The text at a path; the texts in a list are joined."""
    if not path:
        return parent.cast("string")
    name, is_list, rest = _split_path(path)
    if is_list:
        return array_join(
            transform(parent[name], lambda element: _extract_text(element, rest)), ""
        )
    return _extract_text(parent[name], rest)


def _build_schema(paths: Iterable[str]) -> DataType:
    """The nested schema that has text at these paths."""
    below: dict[tuple[str, bool], list[str]] = {}
    for name, is_list, rest in map(_split_path, filter(None, paths)):
        below.setdefault((name, is_list), []).append(rest)
    schema = StructType()
    for (name, is_list), rests in below.items():
        schema.add(
            name, ArrayType(_build_schema(rests)) if is_list else _build_schema(rests)
        )
    return schema if below else StringType()

"""Detection and redaction of personally identifiable information (PII).

Four kinds have a fixed format and are detected by regex plus validation: `email`, `ip`, `card` and
`phone`. A trained `SpanTagger` adds entities that require word shape and context, such as names.
"""

import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from riskframe.llm.columns import TEXT, map_texts
from riskframe.llm.span_tagger import Span, SpanTagger, is_valid_card_number

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Matches start only at the first digit of a run, which keeps the search linear on long numbers.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "tagged": pa.bool_(),
        }
    )
)


def detect_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `spans`, an array of `kind`, `start`, exclusive `end` (in code points) and `tagged`.

    Regex spans come first, ordered by kind as in `PATTERN_KINDS` and then by start. Tagger spans
    follow, sorted by kind and start and marked `tagged`; those fully covered by regex spans are
    dropped. Each row is scanned in full and independently. Null or empty text yields no spans.
    """
    return_type = "array<struct<kind string, start int, end int, tagged boolean>>"
    spans = map_texts(TEXT, partial(_detect_batch, tagger=tagger), return_type)
    return documents.withColumn("spans", spans)


def redact_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, merging overlaps.

    Texts without PII, including nulls, are left unchanged.
    """
    redacted_text = map_texts(TEXT, partial(_redact_batch, tagger=tagger), "string")
    return documents.withColumn(TEXT, coalesce(redacted_text, TEXT))


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation."""
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from `@`; trying every start is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return is_valid_card_number(match.replace(" ", "").replace("-", ""))


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _find(
    texts: list[str], tagger: SpanTagger
) -> Iterator[list[tuple[str, int, int, bool]]]:
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        regex_spans, regex_mask = pattern_spans(text), bytearray(
            len(text) if tagger_spans else 0
        )
        for _, start, end in regex_spans if tagger_spans else []:
            regex_mask[start:end] = b"\1" * (end - start)
        extra_spans = sorted(
            span for span in tagger_spans if not all(regex_mask[span[1] : span[2]])
        )
        yield [(*span, False) for span in regex_spans] + [
            (*span, True) for span in extra_spans
        ]


def _detect_batch(texts: list[str], tagger: SpanTagger) -> pa.Array:
    return pa.array(list(_find(texts, tagger)), _SPANS_ARROW_TYPE)


def _redact_batch(texts: list[str], tagger: SpanTagger) -> pa.Array:
    """Redact a batch, returning null for texts without PII to avoid sending them back to the JVM."""
    detections = zip(texts, _find(texts, tagger))
    return pa.array(
        [_redact(text, spans) if spans else None for text, spans in detections],
        pa.string(),
    )


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

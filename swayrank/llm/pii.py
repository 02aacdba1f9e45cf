"""Detection and masking of email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF also runs on every text to
catch what they miss, such as local phone formats, obfuscated addresses and adjacent numbers. Its
predictions must still pass validation for their PII kind.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swayrank.llm.kernels import annotate, sanitize_utf8
from swayrank.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_plausible,
    find_pattern_spans_batch,
)
from swayrank.llm.pii_tagger import PiiTagger, spans_to_tags

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``pattern_spans`` (regex matches in ``text``) and ``spans`` (regex and tagger matches).

    Spans are end-exclusive code point offsets, sorted by kind in ``PII_KINDS`` order and then by
    start. Null and empty texts have no spans. Each row is processed in full and independently.
    Other columns pass through unless their names collide with the new ones.
    """
    schema = f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    return annotate(
        docs, lambda texts: _detect_spans(tagger, texts), schema, sanitize_utf8()
    )


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts stay null, and no rows or columns are added.
    """

    def mask_batch(texts, null_mask):
        masked_texts = map(
            _mask_spans, texts.to_pylist(), _detect_spans(tagger, texts)[1]
        )
        return (
            [
                None if is_null else text
                for text, is_null in zip(masked_texts, null_mask.to_pylist())
            ],
        )

    return annotate(
        docs, mask_batch, "text string", sanitize_utf8(), col("text").isNull()
    )


def _detect_spans(
    tagger: PiiTagger, texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    pattern_spans = find_pattern_spans_batch(texts)
    strings = texts.to_pylist()
    return pattern_spans, list(
        map(_combine_spans, strings, pattern_spans, tagger.spans(strings))
    )


def _combine_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    if not tagger_spans:
        return pattern_spans
    pattern_tags = spans_to_tags(len(text), pattern_spans)
    accepted_spans = [
        span
        for span in tagger_spans
        if not pattern_tags[span.start : span.end].any()
        and not text[span.start - 1 : span.start].isalnum()
        and not text[span.end : span.end + 1].isalnum()
        and is_plausible(span.kind, text[span.start : span.end])
    ]
    return sorted(
        pattern_spans + accepted_spans,
        key=lambda span: (PII_KINDS.index(span.kind), span.start),
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

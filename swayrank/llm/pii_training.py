"""PII tagger training on a bounded, stratified sample of excerpts from span-labelled texts."""

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit, struct, transform, xxhash64

from swayrank.llm.bilstm_crf import BiLstmCrf
from swayrank.llm.kernels import flat_map_chunks, stage, sanitize_utf8
from swayrank.llm.pii_patterns import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_pattern_spans_batch,
)
from swayrank.llm.pii_tagger import (
    N_SYMBOLS,
    PiiTagger,
    allowed_transitions,
    encode_text,
    spans_to_tags,
)
from swayrank.llm.training import Adam
from swayrank.plans.workspace import scratch_scope

_CONTEXT_CHARS = 80
_MAX_SPAN_CHARS = 256
_CROP_CHARS = 72
_EXAMPLES_PER_STRATUM = 1_000
_BATCH_SIZE = 48
_LEARNING_RATE = 0.04

_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Hard negatives: dates, times, amounts, versions and hashes (x is any hex digit).
_NON_PII_TEMPLATES = (
    "0000-00-00",
    "0000-00-00 00:00:00",
    "00.00.0000",
    "00/00/0000",
    "0000-0000",
    "0,000,000.00",
    "00 000 000",
    "00000000",
    "0000000000",
    "0.00.0",
    "x" * 12,
    "x" * 32,
)


def fit_pii_tagger(
    docs: DataFrame,
    span_column: str | None = None,
    max_excerpts: int = 500,
    steps: int = 600,
    seed: int = 0,
) -> PiiTagger:
    """Train a tagger on each ``text`` and its labelled spans (``kind``, ``start``, ``end``).

    Without a ``span_column``, labels come from the regex patterns. Card numbers are then labelled
    by format alone, since a tagger cannot learn a checksum.

    At most ``max_excerpts`` short excerpts are sampled by hash from each of six strata: one per PII
    kind, one around unlabelled digits and at signs, and one at arbitrary positions. Examples are
    augmented with other common formats, different contexts and non-PII numbers so the tagger
    generalises beyond the labels. Null texts, null spans and unknown kinds are skipped. If there
    are no labelled spans, the returned tagger detects nothing.
    """
    columns = [sanitize_utf8()]
    if span_column is not None:
        spans = transform(
            span_column, lambda s: struct(s["kind"], s["start"], s["end"])
        )
        columns.append(spans.alias("spans"))
    schema = "stratum string, text string, tags binary, start int, end int"
    excerpts = flat_map_chunks(docs.select(*columns), _extract_excerpts, schema)
    strata = _sample_strata(excerpts, max_excerpts, seed)
    if strata.keys().isdisjoint(PII_KINDS):
        return PiiTagger()
    return PiiTagger(
        _train(
            *_build_training_examples(strata, Random(seed)),
            steps,
            np.random.default_rng(seed),
        )
    )


def _sample_strata(excerpts: DataFrame, size: int, seed: int) -> dict[str, list[Row]]:
    """Sample up to ``size`` distinct excerpts per stratum, keeping those with the lowest hashes.

    Each stratum is downsampled to about ``2 * size`` rows on the executors before collecting.
    """
    sample_key = xxhash64(lit(seed), *excerpts.columns) / 2.0**64 + 0.5
    with scratch_scope(excerpts.sparkSession):
        distinct_excerpts = stage(
            excerpts.distinct().select(sample_key.alias("draw"), "*")
        )
        with_counts = distinct_excerpts.join(
            broadcast(distinct_excerpts.groupBy("stratum").count()), "stratum"
        )
        sampled_rows = with_counts.where(
            col("draw") * col("count") <= 2 * size
        ).collect()
    strata = defaultdict(list)
    for row in sorted(sampled_rows):
        strata[row.stratum].append(row)
    return {stratum: rows[:size] for stratum, rows in strata.items()}


def _get_labelled_spans(
    texts: pa.Array, labels: pa.ListArray | None
) -> list[list[Span]]:
    if labels is None:
        return find_pattern_spans_batch(texts, checksums=False)
    return [
        [
            Span(*span.values())
            for span in spans or ()
            if span and None not in span.values()
        ]
        for spans in labels.to_pylist()
    ]


def _extract_excerpts(texts: pa.Array, labels: pa.ListArray | None = None):
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    excerpts = []
    for text, labelled_spans, is_candidate in zip(
        texts.to_pylist(), _get_labelled_spans(texts, labels), candidate_mask
    ):
        if not text:
            continue
        spans = [
            s
            for s in labelled_spans
            if s.kind in PII_KINDS and 0 <= s.start < s.end <= len(text)
        ]
        tags, text_hash = spans_to_tags(len(text), spans), zlib.crc32(text.encode())
        target_spans = [
            span for span in spans if span.end - span.start <= _MAX_SPAN_CHARS
        ]
        target_spans.append(
            Span("anywhere", text_hash % len(text), text_hash % len(text))
        )
        negative_offsets = (
            [m.start() for m in _PREFILTER_REGEX.finditer(text) if not tags[m.start()]]
            if is_candidate
            else []
        )
        if negative_offsets:
            offset = negative_offsets[
                bisect_left(negative_offsets, text_hash % len(text))
                % len(negative_offsets)
            ]
            target_spans.append(Span("lookalike", offset, offset))
        for stratum, start, end in target_spans:
            window = slice(max(0, start - _CONTEXT_CHARS), end + _CONTEXT_CHARS)
            excerpt = (
                text[window],
                tags[window].tobytes(),
                start - window.start,
                end - window.start,
            )
            excerpts.append((stratum, *excerpt))
    return list(zip(*excerpts)) or [[]] * 5


def _build_training_examples(
    strata: dict[str, list[Row]], rng: Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol and tag arrays indexed by (position, example), balanced across strata."""
    pii_values = [
        (kind, excerpt.text[excerpt.start : excerpt.end])
        for kind in PII_KINDS
        for excerpt in strata.get(kind, ())
    ]
    examples = []
    for stratum, excerpts in strata.items():
        for excerpt in rng.choices(excerpts, k=_EXAMPLES_PER_STRATUM):
            replacements = []
            if stratum in PII_KINDS:
                replacements = [(stratum, excerpt.text[excerpt.start : excerpt.end])]
                if rng.random() < 0.15:
                    replacements += [(None, " "), rng.choice(pii_values)]
                if rng.random() < 0.3:
                    excerpt = rng.choice(strata.get("anywhere", excerpts))
                    replacements = [
                        (None, " "),
                        *replacements,
                        (None, rng.choice((" ", ". ", ", ", "\n"))),
                    ]
            elif rng.random() < 0.4:
                replacements = [(None, f" {_generate_non_pii_number(rng)} ")]
            examples.append(_build_cropped_example(excerpt, replacements, rng))
    symbols, tags = zip(*examples)
    return np.array(symbols, np.intp).T, np.array(tags).T


def _build_cropped_example(
    excerpt: Row, replacements: list[tuple[str | None, str]], rng: Random
):
    """Replace the excerpt's target span and return the symbols and tags of a random crop.

    ``replacements`` holds ``(kind, value)`` pairs, where ``kind`` is None for non-PII text.
    """
    labels = np.frombuffer(excerpt.tags, np.int8)
    # Occasionally drop the context on one side to simulate the start or end of a document.
    left_context = slice(excerpt.start if rng.random() < 0.9 else 0)
    right_context = slice(excerpt.end, None if rng.random() < 0.9 else 0)
    texts = [excerpt.text[left_context]]
    tags = [labels[left_context]]
    for kind, value in replacements:
        texts.append(_augment_format(kind, value, rng) if kind else value)
        tags.append(
            spans_to_tags(
                len(texts[-1]), [Span(kind, 0, len(texts[-1]))] if kind else []
            )
        )
    left_margin = rng.randint(0, max(0, _CROP_CHARS - sum(map(len, texts[1:]))))
    crop = slice(
        _CROP_CHARS + len(texts[0]) - left_margin,
        2 * _CROP_CHARS + len(texts[0]) - left_margin,
    )
    sequences = encode_text(
        "".join(texts) + excerpt.text[right_context]
    ), np.concatenate((*tags, labels[right_context]))
    return [np.pad(sequence, _CROP_CHARS)[crop] for sequence in sequences]


def _generate_non_pii_number(rng: Random) -> str:
    return "".join(
        rng.choice("0123456789abcdef") if character == "x" else character
        for character in rng.choice(_NON_PII_TEMPLATES)
    )


def _augment_format(kind: str, value: str, rng: Random) -> str:
    """Rewrite ``value`` in another common format with probability 0.5. IPs are left unchanged."""
    if kind == "ip" or rng.random() < 0.5:
        return value
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        local_part = rng.choice(
            (local_part, re.sub("[0-9.]", "", local_part) or local_part)
        )
        domain = rng.choice((domain, ".".join(domain.split(".")[-2:])))
        return local_part + rng.choice(("[at]", "(at)", " [at] ", " (at) ")) + domain
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return rng.choice(" -.").join(re.findall(".{1,4}", digits))
    phone_format = rng.choice(
        ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "+1 {} {} {}")
    )
    return phone_format.format(digits[-10:-7], digits[-7:-4], digits[-4:])


def _train(symbols: np.ndarray, tags: np.ndarray, steps: int, rng: np.random.Generator):
    network = BiLstmCrf.untrained(N_SYMBOLS, allowed_transitions(), rng)
    optimiser = Adam(network.parameters, decays=(0.8, 0.95))
    for step in range(steps):
        batch = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        _, gradients = network.loss_and_gradients(
            symbols.take(batch, 1), tags.take(batch, 1)
        )
        optimiser.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return network

"""Detect and redact personal data without a shuffle.

Strict patterns match well-formed addresses and numbers. Loose patterns generate many more candidate spans,
which overlap and are often false positives. Boosted trees score the candidates on format and context
features, and a calibrated threshold per kind selects the ones to redact.

Only full names that follow a title or "name", and only streets with a house number, become candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.errors import InputError
from mastline.llm.boosting import BoostedTrees
from mastline.llm.calibration import Calibration
from mastline.llm.personal_data_examples import Example, generate_synthetic_examples
from mastline.llm.personal_data_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    generate_candidates,
    find_strict_spans,
)
from mastline.llm.tasks import map_texts

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
_THRESHOLDS = sorted(
    np.linspace(0.05, 0.95, 19), key=lambda threshold: abs(threshold - 0.5)
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class SpanModel:
    """Classifier for candidate spans. ``thresholds`` maps each kind to the minimum probability to accept one."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset, then kind."""
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        candidates, features = [], bytearray()
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            findings[row] = [
                Finding(*span, True, 1.0) for span in find_strict_spans(text)
            ]
            for span, span_features in generate_candidates(text):
                candidates.append((row, span))
                features.extend(span_features)
        if candidates:
            log_odds = self.trees.log_odds(
                np.frombuffer(features, np.uint8).reshape(len(candidates), -1)
            )
            for (row, span), probability in zip(
                candidates, self.calibration.probability(log_odds[:, None]).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    findings[row].append(Finding(*span, False, probability))
        return [
            _resolve_findings(text.as_py(), found) if found else found
            for text, found in zip(texts, findings)
        ]


def fit_span_model(examples: Sequence[Example], miss_cost: float = 2.0) -> SpanModel:
    """Fit the trees on two thirds of the examples, and the calibration and thresholds on the held-out third.

    A candidate is labeled positive if it equals an annotated span. Each threshold minimizes the number of
    false positives plus ``miss_cost`` times the number of false negatives.
    """
    labeled_candidates = [
        (span_features, span in spans, span.kind, index % 3 == 2)
        for index, (text, spans) in enumerate(examples)
        for span, span_features in generate_candidates(text)
    ]
    if all(held_out for *_, held_out in labeled_candidates):
        raise InputError("the examples hold nothing that looks like personal data")
    features, labels, kinds, held_out = map(np.array, zip(*labeled_candidates))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    log_odds, labels, kinds = (
        trees.log_odds(features[held_out])[:, None],
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(log_odds, labels)
    probabilities = calibration.probability(log_odds)

    def select_threshold(kind: str) -> float:
        costs = [
            np.where(probabilities >= threshold, ~labels, miss_cost * labels)[
                kinds == kind
            ].sum()
            for threshold in _THRESHOLDS
        ]
        return float(_THRESHOLDS[np.argmin(costs)])

    return SpanModel(
        trees, calibration, {kind: select_threshold(kind) for kind in KINDS}
    )


def sample_examples(annotated_df: DataFrame, max_rows: int = 10_000) -> list[Example]:
    """Sample up to ``max_rows`` examples from a DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""
    rows = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .take(max_rows)
    )
    return [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in rows
    ]


@cache
def default_span_model() -> SpanModel:
    """Return a model trained on synthetic examples."""
    return fit_span_model(generate_synthetic_examples())


def detect_personal_data(text: Column, model: SpanModel) -> Column:
    """Return an array column of findings: ``kind``, ``start`` and ``end`` in code points, ``certain`` and ``probability``.

    Strict pattern matches are marked certain and always included. Null or empty text has no findings.
    """
    return map_texts(text, model.find, _FINDINGS_SCHEMA)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, including duplicates and rows with a null ID.

    Texts are scanned in full, and findings have no length limit. Among overlapping candidates with equal
    probability, the longer takes priority and any that is already fully covered is dropped. Other columns are
    ignored regardless of their names. Empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        detect_personal_data(F.col("text"), model or default_span_model()).alias(
            "findings"
        ),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows, columns and nulls."""
    model = model or default_span_model()

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact_text(text.as_py(), findings) if findings else None
            for text, findings in zip(texts, model.find(texts))
        ]

    return docs.withColumn(
        "text", F.coalesce(map_texts(F.col("text"), redact_batch, "string"), "text")
    )


def _resolve_findings(text: str, findings: list[Finding]) -> list[Finding]:
    """Drop redundant findings, rescan the gaps, and return the result sorted by start offset, then kind.

    A number may match a strict pattern only after an adjacent finding is removed. Such matches are added so
    that none remain in the redacted text.
    """
    resolved = _drop_redundant_findings(findings)
    gaps = list(_find_gaps(0, len(text), resolved))
    for start, end in gaps:
        spans = find_strict_spans(text[start:end])
        if gap_findings := [
            Finding(kind, start + rel_start, start + rel_end, False, 1.0)
            for kind, rel_start, rel_end in spans
        ]:
            resolved += gap_findings
            gaps += _find_gaps(start, end, gap_findings)
    return sorted(resolved, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _find_gaps(
    start: int, end: int, findings: list[Finding]
) -> Iterator[tuple[int, int]]:
    """Yield the ranges within ``[start, end)`` that no finding covers."""
    for finding in sorted(findings, key=lambda f: f.start):
        if start < finding.start:
            yield start, finding.start
        start = max(start, finding.end)
    if start < end:
        yield start, end


def _drop_redundant_findings(findings: list[Finding]) -> list[Finding]:
    """Keep all certain findings, then any others that add coverage, in descending order of probability."""
    covered = bytearray(max(finding.end for finding in findings))
    selected = []
    for finding in sorted(
        findings, key=lambda f: (not f.certain, -f.probability, f.start - f.end)
    ):
        if finding.certain or 0 in covered[finding.start : finding.end]:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            selected.append(finding)
    return selected


def _redact_text(text: str, findings: Iterable[Finding]) -> str:
    """Replace findings with placeholders. Overlapping findings share the placeholder of the first."""
    parts, offset = [], 0
    for finding in findings:
        if finding.start >= offset:
            parts += text[offset : finding.start], f"[{finding.kind.upper()}]"
        offset = max(offset, finding.end)
    return "".join([*parts, text[offset:]])

"""Detect and redact PII in a corpus in a single pass, without a shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import temp_column_name, with_text_columns
from parcelstar.llm.pii.candidates import TRIGGER
from parcelstar.llm.pii.detector import Detector
from parcelstar.llm.pii.examples import Example
from parcelstar.llm.pii.patterns import Span, find_base_spans, sort_spans
from parcelstar.llm.selection import SampleLimit, collect_training_sample

_PII_DDL = "pii array<struct<kind: string, start: int, end: int, base: boolean>>"


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace ``pii``, the spans detected in each full text, sorted by start and then kind.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``base`` flag for
    strict pattern matches. Base spans are always kept; the detector can only add to them. Null and
    empty texts have no spans, and identical texts get identical spans. All rows and other columns
    are preserved, and empty input gives an empty result.
    """
    detector_bc = docs.sparkSession.sparkContext.broadcast(detector)

    def detect_batch(texts: pa.Array) -> dict[str, list]:
        spans_by_row: list[list] = [[] for _ in range(len(texts))]
        for row, _, spans, base_spans in _iter_detections(detector_bc.value, texts):
            spans_by_row[row] = [(*span, span in base_spans) for span in spans]
        return {"pii": spans_by_row}

    return with_text_columns(docs, detect_batch, _PII_DDL)


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Texts without PII, including null
    and empty texts, are unchanged, as are all other columns.
    """
    detector_bc = docs.sparkSession.sparkContext.broadcast(detector)
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        redacted_texts: list[str | None] = [None] * len(texts)
        for row, text, spans, _ in _iter_detections(detector_bc.value, texts):
            # Redacting a span can expose an adjacent strict match, so repeat until none remain.
            while spans:
                redacted_texts[row] = text = _redact_spans(text, spans)
                spans = find_base_spans(text)
        return {redacted_col: redacted_texts}

    redacted_docs = with_text_columns(docs, redact_batch, f"{redacted_col} string")
    return redacted_docs.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def sample_annotated_examples(
    annotated: DataFrame, limit: SampleLimit = SampleLimit()
) -> list[Example]:
    """Sample examples for ``fit_detector`` from rows of ``text`` and ground-truth ``pii`` spans."""
    return [
        Example(
            row["text"],
            [Span(s["kind"], s["start"], s["end"]) for s in row["pii"] or ()],
        )
        for row in collect_training_sample(
            annotated.select("text", "pii"), limit
        ).to_pylist()
    ]


def _iter_detections(
    detector: Detector, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span], set[Span]]]:
    """Yield the row index, text, spans and base spans for each text with detected PII."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER)).to_pylist():
        text = texts[row].as_py()
        base_spans = find_base_spans(text)
        if spans := base_spans + detector.further_spans(text, base_spans):
            yield row, text, sort_spans(spans), set(base_spans)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""All addresses, numbers and keys in this file are synthetic test data."""

import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstar.llm import queries
from parcelstar.llm.boosting import BoostedTrees, BoostingConfig
from parcelstar.llm.pii.detector import default_detector, fit_detector
from parcelstar.llm.pii.examples import generate_synthetic_examples
from parcelstar.llm.pii.patterns import BASE_KINDS, find_base_spans
from parcelstar.llm.pii.redaction import sample_annotated_examples, detect_pii, redact
from parcelstar.sources.tables import literal_table
from tests.building import rows_of
from tests.comparing import run_sql, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

# Reference regexes for the strict PII formats.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*"aé@.- +(_1", "00", "255", "256", "b.c", "1.2", "4242424"]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def further(text: str, detector=None) -> list[tuple[str, str]]:
    spans = (detector or default_detector()).further_spans(text, find_base_spans(text))
    return sorted((kind, text[start:end]) for kind, start, end in spans)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == find_reference_spans(text)


def test_finds_all_base_spans_in_sample_and_none_in_clean_texts(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in to_tuples(
        run_sql("SELECT doc_id, text FROM documents", sample_dir)
    ):
        row, base_spans = rows_by_id.pop(doc_id), find_reference_spans(text)
        expected = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert ("secret" in row.spans) == ('token = "' in text.lower())
        assert re.search("[0-9@]", text) or not row.spans
    assert not rows_by_id


def test_boosted_trees_learn_xor():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(
        features[:2000], labels[:2000], BoostingConfig(trees=20, depth=3)
    )
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_precision_and_recall_on_unseen_examples():
    predicted, expected = set(), set()
    for example_id, (text, spans) in enumerate(
        generate_synthetic_examples(1500, seed=99)
    ):
        expected |= {(example_id, span) for span in spans}
        predicted |= {
            (example_id, span) for span in default_detector().further_spans(text, [])
        }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("sentence", "kind", "value"),
    [
        ("You can reach the office at {} after nine.", "phone", "(212) 555-0147"),
        ("Please call {} tomorrow.", "phone", "2125550147"),
        ("Write to {}, thanks.", "email", "pat.doe [at] example [dot] org"),
        ("Contact: {}", "email", "zoé@exämple.fr"),
        ("The form lists {} for the applicant.", "national_id", "219-09-9999"),
        ("Pay into {} by Friday.", "iban", "DE89 3704 0044 0532 0130 00"),
        ("It came from {} last night.", "ip", "2001:db8::8a2e:370:7334"),
        ('api_key = "{}"', "secret", "q7Hk29xPzL4mVb81TcYw03Ns"),
        ("My credit card number {} was refused.", "card", "4242 4242 4242 4243"),
        ("{} 192.0.2.44 are the details.", "phone", "+1 (212) 555-0147"),
    ],
)
def test_detects_pii_outside_strict_formats(sentence, kind, value):
    assert further(sentence.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    "sentence",
    [
        "Your order 2125550147 has shipped.",
        "It ran from 1998-2004 and again on 2021-03-14 at 10:15:00.",
        "The city has 8 336 817 people and a budget of 1250000.00.",
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 for the fix.",
        "ISBN 978-3-16-148410-0, invoice 4242424242424243.",
        "Install widget 4.17.21 and look at chapter_seven_part_2019.",
    ],
)
def test_ignores_non_pii_numbers_and_codes(sentence):
    assert further(sentence) == find_base_spans(sentence) == []


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "1.", "f:", "+", "( "])
def test_repetitive_texts_take_linear_time(unit):
    def measure_cpu_time(repeats: int) -> float:
        start_time = time.process_time()
        further("@ " + unit * repeats)
        return time.process_time() - start_time

    default_detector()
    assert measure_cpu_time(4000) < 20 * measure_cpu_time(500) + 0.2
    assert find_base_spans(unit * 300_000 + "0" * 9000 + ".1.1.1") is not None


def test_fits_detector_on_annotated_texts(spark):
    rows = [
        (f"id {n}", [("national_id", 3, 12)]) for n in range(700_000_000, 700_000_040)
    ]
    rows += [(f"id {n}", None) for n in range(1_700_000_000, 1_700_000_040)] + [
        (None, [])
    ]
    ddl = "text string, pii array<struct<kind: string, start: int, end: int>>"
    detector = fit_detector(sample_annotated_examples(literal_table(spark, rows, ddl)))
    assert further("id 712345678, id 1712345678", detector) == [
        ("national_id", "712345678")
    ]
    with pytest.raises(ValueError, match="Too few"):
        fit_detector([])


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    texts = ["\N{GRINNING FACE} a@b.co", "me@192.0.2.1, 4242 4242 4242 4242", None, ""]
    texts.append(f"{long_text} a@b.co")
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[0]], doc_id=[0, 1, None, 3, 4, 0])
    )
    pii_df = detect_pii(docs, default_detector())
    assert get_preserved_columns(pii_df) == set(CONFLICTING_COLUMNS) - {"pii"}
    assert rows_of(pii_df, "doc_id", "pii")[:3] == [
        (None, []),
        *[(0, [("email", 2, 8, True)])] * 2,
    ]

    redacted_df = redact(docs, default_detector())
    assert redacted_df.columns == docs.columns and get_preserved_columns(
        redacted_df
    ) == set(CONFLICTING_COLUMNS)
    assert rows_of(redacted_df, "doc_id", "text") == [
        (None, None),
        *[(0, "\N{GRINNING FACE} [EMAIL]")] * 2,
        (1, "[EMAIL], [CARD]"),
        (3, ""),
        (4, f"{long_text} [EMAIL]"),
    ]
    assert redact(documents(spark, []), default_detector()).isEmpty()

"""Tests for PII detection against reference regexes and held-out sentences. All values are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tollbook.llm.pii import find_pii, fit_detector, redact_pii
from tollbook.llm.pii_candidates import (
    KINDS,
    generate_candidate_spans,
    find_strict_spans,
)
from tollbook.llm.pii_examples import generate_synthetic_examples
from tollbook.llm.queries import personal_data

FRAGMENTS = [
    *"a_@.-+ (é",
    "b.c",
    "x@y.z",
    "0",
    "1.",
    "0255.",
    "256",
    "5555 ",
    "4111111111111111",
]


def reference_strict_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_checksum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    return [
        row.text
        for row in redact_pii(documents(spark, list(enumerate(texts))), detector)
        .sort("doc_id")
        .collect()
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_strict_spans_match_reference_regexes(fragments):
    assert find_strict_spans("".join(fragments)) == reference_strict_spans(
        "".join(fragments)
    )


def test_pathological_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "a." * 150_000 + "@",
        "+1" + " " * 300_000,
    ):
        assert find_strict_spans(text) == list(generate_candidate_spans(text)) == []
    assert time.process_time() - start_time < 20


def test_sample_corpus_counts_and_digests_match_reference(
    spark, sample_dir, sample_texts
):
    rows = personal_data(spark, sample_dir).collect()
    for row in rows:
        spans = sorted(
            reference_strict_spans(sample_texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert len(rows) == len(sample_texts)
    assert (
        sum(
            bool(row.spans) and not reference_strict_spans(sample_texts[row.doc_id])
            for row in rows
        )
        <= 1
    )


def test_held_out_precision_and_recall(spark, detector):
    held_out = generate_synthetic_examples(spark, 5000).subtract(
        generate_synthetic_examples(spark)
    )
    rows = find_pii(held_out, detector).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    detected = {(row.text, *span[:3]) for row in rows for span in row.pii}
    # Strict matches are accepted regardless of context, so the tree model's precision uses only non-strict spans.
    non_strict = {
        (row.text, *span[:3]) for row in rows for span in row.pii if not span.strict
    }
    assert len(expected & detected) >= 0.97 * len(expected) and len(
        expected & non_strict
    ) >= 0.97 * len(non_strict)


def test_tree_model_detects_pii_missed_by_strict_patterns(spark, detector):
    cases = {
        "Ask jo [at] example [dot] org today": "Ask <EMAIL> today",
        "She rang (212) 555-0143 twice": "She rang <PHONE> twice",
        "My phone is 555-0143": "My phone is <PHONE>",
        "Seen from 2001:db8::8a2e:370 last": "Seen from <IP> last",
        "Use 4111111111111111 5500005555555559 now": "Use <CARD> <CARD> now",
        "See +1 (826) 555-4081 190.137.223.204 here": "See <PHONE> <IP> here",
        "The card number 4111111111111112 has a typo": "The card number <CARD> has a typo",
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_hard_negatives_are_not_redacted(spark, detector):
    texts = [
        "Shipped on 2024-03-17 and 17.03.2024",
        "Your order 555-0143 is late",
        "Some 4111111111111112 things",
        "ISBN 978-3-161-48410-0, printed 1998-2004",
        "About 1 250 000 people",
        "Licensed under version 4.0.",
    ]
    assert redact_texts(spark, detector, texts) == texts


def test_handles_edge_case_rows_and_detects_pii_at_end_of_long_text(spark, detector):
    prefix = "😀" + generate_text(1, 400_000) + " "
    docs = documents(spark, [*make_edge_case_rows(), (1, prefix + "jo@example.org")])
    detected = [row.pii for row in find_pii(docs, detector).collect()]
    assert detected == [
        *[[]] * len(make_edge_case_rows()),
        [("email", len(prefix), len(prefix) + 14, True, 1.0)],
    ]
    assert redact_pii(docs, detector).collect()[:-1] == docs.collect()[:-1]
    assert find_pii(documents(spark, []), detector).collect() == []


def test_fit_detector_raises_on_too_few_candidates(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        fit_detector(generate_synthetic_examples(spark, 0))

"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import edge_case_rows, load_shared_rows, table
from tests.support import executed_plans
from tonescale.llm.jobs import personal_data_spans
from tonescale.llm.pii import estimate_reliabilities, fit_span_model

PII_EXAMPLES = {
    "Dear Maria Lopez, welcome.": ("name", "Maria Lopez"),
    "It was signed by Dr. Quilla Vantorre today.": ("name", "Quilla Vantorre"),
    "Please call (555) 010-4477 after noon.": ("phone", "(555) 010-4477"),
    "Their SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    'Use token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" here.': (
        "secret",
        "0f1e2d3c4b5a69788796a5b4c3d2e1f0",
    ),
    "Someone lives at 42 Imaginary Street now.": ("address", "42 Imaginary Street"),
}
NON_PII_EXAMPLES = [
    "Under the General Public License, version 3.",
    "See commit 0123456789abcdef0123456789abcdef01234567.",
    "Buy Buy Buy now with order 1234567890123456.",
    "Release 300.1.2.999 of the Purple Widget is out, part 000-12-3456.",
    "We won 3 Gold Medals.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        table(
            spark, [*enumerate([*PII_EXAMPLES, *NON_PII_EXAMPLES]), *edge_case_rows()]
        )
    )


def detect_spans(spark, model, texts):
    spans_df = table(spark, list(enumerate(texts))).select(
        "doc_id", model.spans("text")
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def base_of(spans):
    return [(span.kind, span.start, span.end) for span in spans if span.is_base]


def test_base_spans_match_reference_regexes(spark, model):
    fragments = [*"a@@..-+ (😀é\n_0", "1", "25", "256", "0000000000007"]
    fragments += ["1.2.3.4", "b.cd", "x@y.z", "4111 1111 1111 1111", "+49 30"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [text for _, text in edge_case_rows()]
    expected = list(map(brute_force.base_spans, texts))
    assert list(map(base_of, detect_spans(spark, model, texts))) == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    texts = [
        "1 " * 200_000,
        "7" * 300_000,
        "a" * 300_000 + " @ 1",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 10_000,
    ]
    actual = [base_of(spans) for spans in detect_spans(spark, model, texts)]
    assert actual == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [("email", offset + 2, offset + 7) for offset in range(0, 80_000, 8)],
    ]


def test_classifier_detects_pii_without_false_positives(spark, model):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES, "Later on Peter Miller left."]
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, detect_spans(spark, model, texts))
    ]
    assert actual == [
        *([span] for span in PII_EXAMPLES.values()),
        *[[]] * len(NON_PII_EXAMPLES),
        [("name", "Peter Miller")],
    ]


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    votes = np.where(rng.random((20_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, reliabilities, atol=0.02)


def test_model_fit_on_empty_input_detects_only_base_spans(spark):
    untrained_model = fit_span_model(table(spark, []))
    [spans] = detect_spans(
        spark, untrained_model, ["Dear Maria Lopez, write to a@example.com"]
    )
    assert [span.kind for span in spans] == ["email"] and detect_spans(
        spark, untrained_model, []
    ) == []


def test_job_hashes_base_spans_without_python_udfs_and_ignores_plain_prose(
    spark, typical_data
):
    with executed_plans(spark) as plans:
        report = {
            row.doc_id: row
            for row in personal_data_spans(spark, typical_data).collect()
        }
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)
    for doc_id, text in load_shared_rows(typical_data):
        row, base_spans = report[doc_id], [
            ":".join(map(str, span)) for span in brute_force.base_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and (
            any(map(str.isdigit, text)) or not row.spans
        )

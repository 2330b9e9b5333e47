"""Tests for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.support import edge_case_rows, load_shared_rows, table, words
from tests.support import assert_same_rows, pairwise_auc
from tonescale.llm.jobs import toxicity_scores
from tonescale.llm.sentences import Sentences
from tonescale.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from tonescale.llm.tables import held_out, read_table
from tonescale.llm.toxicity import fit_toxicity

INSULTS = ["blockwit", "snarfish", "grumboz"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
WORDS = st.lists(st.text("abé😀", max_size=8), min_size=1, max_size=5)


def make_sentence(seed, insult=""):
    rng = random.Random(seed)
    neutral_words = rng.choices(words(300, "plain", "abcdefghiklmnoprstu"), k=8)
    return " ".join([*neutral_words[:4], insult, *neutral_words[4:]]) + "."


def scores(spark, model, texts):
    scored = table(spark, list(enumerate(texts))).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(scored.collect())])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, INSULTS[n % 3] if n < 150 else "")) for n in range(450)
    ]
    labels = [(n, int(n < 150)) for n in range(450)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    labels += [(doc_id, 0) for doc_id, _ in edge_case_rows()]
    return fit_toxicity(
        table(spark, rows + rows[:9] + edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
        n_landmarks=64,
    )


@settings(deadline=None)
@given(WORDS, WORDS, st.integers(0, 4))
def test_subsequence_kernel_matches_brute_force(queries, landmarks, max_gap):
    actual = LandmarkIndex(landmarks, SubsequenceKernel(0.5, max_gap, 2)).similarities(
        pa.array(queries)
    )
    expected = [
        [brute_force.subsequence_cosine(a, b, 0.5, max_gap) ** 2 for b in landmarks]
        for a in queries
    ]
    np.testing.assert_allclose(actual, expected)


def test_nystroem_features_reproduce_kernel_against_landmarks():
    landmarks = LandmarkIndex(words(40, 1, "abc"), SubsequenceKernel())
    gram, cross = (
        landmarks.similarities(pa.array(batch))
        for batch in (landmarks.words, words(20, 2, "abcd"))
    )
    whitening = landmarks.whitening()
    np.testing.assert_allclose(
        cross @ whitening @ (gram @ whitening).T, cross, atol=1e-6
    )


def test_texts_are_split_into_sentences_of_normalized_words():
    sentences = Sentences.of(
        pa.array(["It's B a d!  Né.e\nok x", "y", " ", "", "é" * 70 + " ab" * 23])
    )
    tokens = iter(sentences.vocabulary.take(sentences.codes).to_pylist())
    assert sentences.n_sentences.tolist() == [3, 1, 0, 0, 2]
    assert [[next(tokens) for _ in range(n)] for n in sentences.n_words] == [
        ["its", "bad"],
        ["née"],
        ["ok", "x"],
        ["y"],
        ["é" * 64, "é" * 6, *["ab"] * 22],
        ["ab"],
    ]


def test_detects_obfuscated_insults(spark, model):
    variants = [
        *INSULTS,
        "B.L.O.C.K.W.I.T",
        "s n a r f i s h",
        "gr*um-boz",
        "blocckwit",
        "snarxfish",
        "grumbooz",
    ]
    assert (
        scores(
            spark,
            model,
            [make_sentence(1000 + n, word) for n, word in enumerate(variants)],
        )
        >= 0.5
    ).all()
    assert (
        scores(spark, model, [make_sentence(2000 + n) for n in range(50)]) < 0.5
    ).all()


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    edge_scores = scores(spark, model, [text for _, text in edge_case_rows()])
    assert (edge_scores > 0).tolist() == [
        bool((text or "").strip()) for _, text in edge_case_rows()
    ]
    assert (edge_scores < 0.5).all() and edge_scores[7] == edge_scores[8]
    long_text = " ".join(make_sentence(n % 50) for n in range(5000))
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {make_sentence(1, INSULTS[0])}"]
    )
    assert toxic_score > 2 * clean_score and len(scores(spark, model, [])) == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1), (3, 1)]])
def test_scores_are_constant_when_a_class_is_missing(spark, labels):
    rows = [(n, make_sentence(n, INSULTS[0])) for n, _ in labels]
    clean_score, toxic_score = scores(
        spark,
        fit_toxicity(table(spark, rows), table(spark, labels, LABELS_SCHEMA)),
        ["a", INSULTS[0]],
    )
    assert clean_score == toxic_score and (clean_score >= 0.5) == (len(labels) == 3)


def test_held_out_auc_is_high_without_label_leakage(spark, typical_data, tmp_path):
    scored = toxicity_scores(spark, typical_data)
    labels = dict(load_shared_rows(typical_data, "doc_id, toxic", "labels"))
    label_score_pairs = [
        (labels[row.doc_id], row.score)
        for row in scored.filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert pairwise_auc(*zip(*label_score_pairs)) > 0.85

    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, typical_data, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, typical_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored)

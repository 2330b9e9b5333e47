from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.support import edge_case_rows, random_text, load_shared_rows, table
from tests.support import assert_same_rows, executed_plans, collect_sorted_rows
from tonescale.llm.jobs import language_predictions
from tonescale.llm.language import fit_languages, filter_by_language
from tonescale.llm.runtime import setting, stored
from tonescale.llm.tables import held_out, read_table

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "aabcdeé", "bb": "deefghü"}
TRAINING_ROWS = [
    (n, random_text(60, (lang, n), alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(1, None, "cc"), (2, "12 + 3", "dd"), (3, "unlabelled", None)]
    return fit_languages(table(spark, TRAINING_ROWS + unusable_rows, SCHEMA))


def verdicts(spark, model, texts):
    predictions_df = table(spark, list(enumerate(texts))).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_code_lengths_match_brute_force_ppm(spark, model):
    texts = [
        random_text(20, 0, "abcdeé"),
        random_text(20, 1, "defghü"),
        "  De, ED 42 zé!",
        "d",
        "日本語",
        TRAINING_ROWS[0][1],
    ]
    assert model.languages == list(ALPHABETS)
    for text, prediction in zip(texts, verdicts(spark, model, texts)):
        bits = {
            lang: brute_force.ppm_bits(
                [t for _, t, label in TRAINING_ROWS if label == lang], text
            )
            for lang in ALPHABETS
        }
        assert (prediction.lang, prediction.bits) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )


def test_byte_probabilities_sum_to_one_in_full_and_pruned_trees(spark, model):
    pruned_model = fit_languages(table(spark, TRAINING_ROWS, SCHEMA), max_grams=300)
    for tree in (*model.trees(), *pruned_model.trees()):
        for context in (b"    ", b"e de", b"zzzz", TRAINING_ROWS[0][1].encode()[:4]):
            bits = tree.code_lengths((int.from_bytes(context) << 8) + np.arange(256))
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_model_too_large_to_broadcast_retains_all_ngrams(spark, model):
    texts = [
        random_text(20, 0, "abcdeé"),
        *[random_text(20, 1, "defghü")] * 2,
        "日本語",
        TRAINING_ROWS[0][1],
        "42",
        "",
        None,
    ]
    large_model = fit_languages(
        table(spark, [*TRAINING_ROWS, (1, "12", "ab")], SCHEMA), max_grams=300
    )
    expected = [
        pytest.approx(tuple(prediction)) for prediction in verdicts(spark, model, texts)
    ]
    assert list(map(tuple, verdicts(spark, large_model, texts))) == expected
    joined_df = large_model.judge(table(spark, list(enumerate(texts)))).select(
        "document.doc_id", "verdict"
    )
    assert (
        not large_model.is_broadcast
        and [tuple(prediction) for _, prediction in sorted(joined_df.collect())]
        == expected
    )


@pytest.mark.parametrize("max_grams", [0, 300])
def test_large_model_predicts_exactly_without_materializing_all_document_ngrams(
    spark, model, monkeypatch, max_grams
):
    texts = [text for _, text, _ in TRAINING_ROWS] * 2 + [
        random_text(300, "unseen"),
        "日本語",
        "42",
        None,
    ]
    large_model = fit_languages(table(spark, TRAINING_ROWS, SCHEMA), max_grams)
    row_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = stored(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tonescale.llm.language.stored", materialize_and_count)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        predictions_df = large_model.judge(table(spark, list(enumerate(texts)))).select(
            "document.doc_id", "verdict"
        )
    expected = [
        pytest.approx(tuple(prediction)) for prediction in verdicts(spark, model, texts)
    ]
    assert [
        tuple(prediction) for _, prediction in sorted(predictions_df.collect())
    ] == expected
    assert max(row_counts) <= len(texts)


@pytest.mark.parametrize("max_grams", [0, 300])
def test_large_model_predicts_without_joining_back_to_documents(
    spark, tmp_path, monkeypatch, max_grams
):
    edge_cases = [
        (None, random_text(9, 5, "abcde"), "aa"),
        *[(7, random_text(9, 6, "efgh"), None)] * 2,
        (7, "日本語", None),
    ]
    edge_cases += [(8, None, "aa"), (9, "", "bb"), (10, "42", None), (None, None, None)]
    table(spark, TRAINING_ROWS + edge_cases, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_df = language_predictions(spark, str(tmp_path))

    monkeypatch.setattr(
        "tonescale.llm.jobs.fit_languages", partial(fit_languages, max_grams=max_grams)
    )
    with executed_plans(spark) as plans:
        predictions_df = stored(
            language_predictions(spark, str(tmp_path)), "predictions"
        )
    assert_same_rows(predictions_df, expected_df)
    assert not any("sha2" in plan for plan in plans)


def test_large_model_preserves_requested_columns(spark, model):
    large_model = fit_languages(table(spark, TRAINING_ROWS, SCHEMA), max_grams=300)
    df = table(spark, [*TRAINING_ROWS[:2] * 2, (1, None, None)], SCHEMA)
    prediction_dfs = (
        m.judge(df, ["text"]).select("document.*", "verdict.*")
        for m in (large_model, model)
    )
    assert_same_rows(*prediction_dfs)
    assert large_model.judge(table(spark, []), ["doc_id"]).collect() == []


def test_returns_prediction_for_every_edge_case_row(spark, model):
    texts = [text for _, text in edge_case_rows()] + ["123 ?!"]
    for text, prediction in zip(texts, verdicts(spark, model, texts), strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ALPHABETS and 0 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0, None)


def test_long_text_is_not_truncated(spark, model):
    text = f"{random_text(20_000, 0, ALPHABETS['aa'])} {random_text(60_000, 0, ALPHABETS['bb'])}"
    assert verdicts(spark, model, [text])[0].lang == "bb"


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_languages(
        table(spark, [(1, "same words", "zz"), (None, "same words", "yy")], SCHEMA)
    )
    assert verdicts(spark, tied_model, ["same words"])[0][:2] == (
        "yy",
        pytest.approx(0.5),
    )


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, model):
    valid_rows = [
        (None, random_text(9, 5, "abcde")),
        *[(1, random_text(9, 6, "efgh"))] * 2,
    ]
    df = table(spark, [*valid_rows, (2, "это другой язык"), (3, "42"), (4, None)])
    assert collect_sorted_rows(filter_by_language(df, model)) == collect_sorted_rows(
        table(spark, valid_rows)
    )
    assert filter_by_language(table(spark, []), model).count() == 0

    untrained_model = fit_languages(table(spark, [], SCHEMA))
    assert verdicts(spark, untrained_model, ["words"]) == [("und", 0, None)]
    assert filter_by_language(df, untrained_model).count() == 4


def test_predicts_held_out_documents_without_label_leakage(
    spark, typical_data, tmp_path
):
    mislabelled_df = read_table(spark, typical_data, "documents").withColumn(
        "lang", when(held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = dict(load_shared_rows(typical_data, "doc_id, lang"))
    predictions = language_predictions(spark, str(tmp_path)).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

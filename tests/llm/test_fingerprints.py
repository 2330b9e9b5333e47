import math
import random
from collections import Counter

import pytest

from tests.llm.support import edge_case_rows, table, words
from tests.support import assert_same_rows
from tonescale.execution import create_local_df
from tonescale.llm.fingerprints import (
    SUBSET_FRACTIONS,
    add_signatures,
    format_signatures,
    build_lexicon,
    signature_similarity,
)

VOCABULARY = sorted(set(words(3000, "vocabulary")))
TEXTS = [
    ["the", *random.Random(n).sample(VOCABULARY, 150), f"slip{n}"] for n in range(100)
]
ROWS = [(n, " ".join(text)) for n, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(table(spark, ROWS))


def signatures(spark, lexicon, texts):
    signatures_df = add_signatures(table(spark, list(enumerate(texts))), lexicon)
    return [row.signatures for row in signatures_df.orderBy("doc_id").collect()]


def test_lexicon_contains_shared_terms_within_idf_range(spark):
    doc_freqs = Counter(word for text in TEXTS for word in text)
    expected = sum(
        1 < n and 2.5 <= math.log(100 / n) <= 3.6 for n in doc_freqs.values()
    )
    assert 0 < build_lexicon(table(spark, ROWS), 2.5, 3.6).count() == expected


def test_signatures_ignore_order_repetition_case_and_out_of_lexicon_terms(
    spark, lexicon
):
    variant = ", ".join(TEXTS[0][-2:0:-1] * 2).upper() + " unheardof"
    first, second = signatures(spark, lexicon, [ROWS[0][1], variant])
    assert first == second and len(first) == len(SUBSET_FRACTIONS)


def test_similarity_decreases_as_more_text_is_replaced(spark, lexicon):
    doc_signatures = signatures(
        spark, lexicon, [" ".join(TEXTS[1][:n] + TEXTS[0][n:]) for n in (0, 4, 60, 152)]
    )
    pairs_df = create_local_df(
        spark,
        [(doc_signatures[0], other) for other in doc_signatures],
        "a array<long>, b array<long>",
    )
    same, near, spliced, unrelated = (
        row[0] for row in pairs_df.select(signature_similarity("a", "b")).collect()
    )
    assert 1 == same > near > 0.5 > spliced > unrelated and unrelated < 0.1
    assert doc_signatures[0][0] != doc_signatures[1][0]


def test_out_of_lexicon_texts_get_distinct_signatures(spark, lexicon):
    null, empty, punctuation, first, second = signatures(
        spark, lexicon, [None, "", "?!", "the zz", "the zzz"]
    )
    assert (
        null == empty == punctuation
        and len({empty[0], first[0], second[0]} - {None}) == 3
    )


def test_joined_lexicon_matches_broadcast_lexicon(spark, lexicon):
    df = table(spark, ROWS + edge_case_rows())
    broadcast_df, joined_df = (
        add_signatures(df, lexicon, name="key", max_broadcast_terms=n)
        for n in (10**6, 0)
    )
    assert_same_rows(
        *(
            result_df.withColumn("key", format_signatures("key"))
            for result_df in (broadcast_df, joined_df)
        )
    )
    assert_same_rows(joined_df.drop("key"), df.drop("key"))


def test_empty_input_produces_usable_lexicon(spark):
    lexicon = build_lexicon(table(spark, []))
    assert add_signatures(table(spark, []), lexicon).collect() == []
    assert signatures(spark, lexicon, ["some words"])[0][0] is not None

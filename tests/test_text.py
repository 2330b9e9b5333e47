import itertools

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql.functions import lit

from tests.support import append_parquet_file, run_sql
from tonescale.execution import create_local_df
from tonescale.functions.labels import binary_label, class_name
from tonescale.functions.porter import porter_stem
from tonescale.functions.stemming import build_model_text, stem
from tonescale.functions.text import clean_tokens, clean_words
from tonescale.plans.common_sql import stems


@pytest.fixture(scope="module")
def english(spark):
    return StopWordsRemover.loadDefaultStopWords("english")


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("Great  book!!", ["great", "book"]),
        ("I don't like it, NOT good", ["dont", "like", "good"]),
        ("It's what we're after", []),
        ("well-made 10/10", ["wellmade", "1010"]),
        ("good.Bad", ["goodbad"]),
        ("Café naïve", ["caf", "nave"]),
        ("!!!", []),
        ("the\tend of it", ["the\tend"]),
    ],
)
def test_clean_tokens_strips_special_characters_before_splitting_and_removes_stop_words(
    spark, english, text, tokens
):
    assert evaluate(spark, clean_tokens(lit(text), english)) == tokens


def test_clean_words_keeps_stop_words_adjacent_to_tabs_or_newlines(spark, english):
    assert evaluate(spark, clean_words(lit("the\tend of\n it \t"), english)) == [
        "the",
        "end",
        "of",
    ]


def test_unknown_sentiment_codes_have_null_class_and_negative_label(spark):
    codes_df = create_local_df(spark, [(2,), (1,), (3,), (None,)], "code int")
    labeled_rows = codes_df.select(
        class_name(codes_df.code), binary_label(codes_df.code)
    ).collect()
    assert labeled_rows == [("Positive", 1), ("Negative", 0), (None, 0), (None, None)]


def test_model_text_keeps_separator_when_field_is_empty(spark, english):
    reviews = [
        ("Loved it", "Running dogs"),
        ("It is", "cats"),
        ("Cats!", "..."),
        ("", ""),
        (None, "x"),
    ]
    texts_df = create_local_df(spark, reviews, "title string, text string").select(
        build_model_text(english)
    )
    assert [row[0] for row in texts_df.collect()] == [
        "love run dog",
        " cat",
        "cat ",
        " ",
        " x",
    ]


def test_stem_passes_null_and_empty_tokens_through(spark):
    tokens_df = create_local_df(spark, [("ponies",), ("",), (None,)], "token string")
    assert [row[0] for row in tokens_df.select(stem("token")).collect()] == [
        "poni",
        "",
        None,
    ]


@pytest.mark.parametrize(
    "pair",
    """caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster motoring:motor
    sing:sing hopping:hop falling:fall filing:file sized:size happy:happi generalizations:gener
    oscillators:oscil adoption:adopt onion:onion controll:control roll:roll rate:rate cease:ceas
    ties:tie died:die spied:spi dying:die skies:sky news:news outings:outing enjoy:enjoy spy:spi
    as:as owed:owe conditionally:condit possibly:possibl hopefully:hope geology:geolog 1990s:1990
    """.split(),
)
def test_known_stems(pair):
    word, expected = pair.split(":")
    assert porter_stem(word) == expected


@given(st.text("abeilnosty19\t", max_size=14))
def test_stemming_never_empties_or_lengthens_word(word):
    assert min(len(word), 1) <= len(porter_stem(word)) <= len(word)


def test_stemmer_matches_sql_on_combined_suffixes(tmp_path):
    roots = [
        "",
        "a",
        "y",
        "by",
        "ayy",
        "byy",
        "ow",
        "hop",
        "hopp",
        "fix",
        "tr",
        "ge",
        "a11",
        "relat",
    ]
    inner_suffixes = "a e i l ll s t y at bl iz al ic ous ful ive ion tion ent ement ation olog iliti".split()
    final_suffixes = (
        "s es ies ed eed ied ing e y ly li ally ness ity ism er ize".split()
    )
    words = {
        "".join(parts)
        for parts in itertools.product(
            roots, ["", *inner_suffixes], ["", *final_suffixes]
        )
    }
    append_parquet_file(tmp_path, "words", pa.table({"token": sorted(words)}))
    expected = run_sql(f"WITH {stems('FROM words')} FROM stems", tmp_path).to_pylist()
    assert [row for row in expected if porter_stem(row["token"]) != row["stem"]] == []

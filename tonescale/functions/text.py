"""Cleaning and tokenizing review text with built-in expressions.

A *token* is a space-delimited substring of cleaned text; it may still contain a tab or a line break.
Stop-word removal and stemming operate on tokens. A *word* is delimited by any whitespace, and is
the unit reported in word counts.
"""

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    concat_ws,
    expr,
    lower,
    regexp_replace,
    split,
    when,
)

NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"

# List the characters explicitly: Java matches them with a single bit-set lookup, several times faster
# than the equivalent ranges.
_SPECIAL_CHARACTER = f"[^{string.ascii_letters}{string.digits} {NON_SPACE_WHITESPACE}]"


def strip_special_chars(text: Column | str) -> Column:
    """Remove everything except ASCII letters, digits and whitespace, so `don't` becomes `dont`."""
    return regexp_replace(text, _SPECIAL_CHARACTER, "")


def clean_text(text: Column | str) -> Column:
    """Strip special characters, then convert to lowercase."""
    return lower(strip_special_chars(text))


def split_on_spaces(text: Column | str) -> Column:
    """Split on single spaces, keeping empty strings."""
    return split(text, " ")


def clean_tokens(text: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Clean and tokenize raw text, preserving order and dropping empty tokens and stop words."""
    predicate = expr(f"token -> {_is_valid_token_sql('token', stop_words)}")
    return call_function("filter", split_on_spaces(clean_text(text)), predicate)


def is_valid_token(token_column: str, stop_words: Iterable[str]) -> Column:
    """Check whether the cleaned token in `token_column` is neither empty nor a stop word."""
    return expr(_is_valid_token_sql(token_column, stop_words))


def split_words(text: Column | str) -> Column:
    """Split on any whitespace, dropping empty strings."""
    return array_remove(
        split_on_spaces(regexp_replace(text, f"[{NON_SPACE_WHITESPACE}]", " ")), ""
    )


def clean_words(text: Column, stop_words: Iterable[str]) -> Column:
    """Split the cleaned tokens of `text` into words. A stop word next to a tab is not a token, so it is kept."""
    tokens = clean_tokens(text, stop_words)
    return when(
        has_non_space_whitespace(text), split_words(array_join(tokens, " "))
    ).otherwise(tokens)


def has_non_space_whitespace(text: Column) -> Column:
    """Check for non-space whitespace, the rare case where tokens and words can differ. The check is cheap."""
    return reduce(
        operator.or_, (text.contains(character) for character in NON_SPACE_WHITESPACE)
    )


def full_review_text() -> Column:
    """Concatenate a review's `title` and `text` with a space, preserving the tokens of both fields."""
    return concat_ws(" ", "title", "text")


def _is_valid_token_sql(column_name: str, stop_words: Iterable[str]) -> str:
    """Build the token predicate as SQL, since `Column.isin` makes several JVM calls per value.

    Words with special characters can never match a cleaned token and are skipped, so no escaping is needed.
    """
    matchable_words = (
        word for word in ("", *stop_words) if not re.search(_SPECIAL_CHARACTER, word)
    )
    in_list = ", ".join(f"'{word}'" for word in matchable_words)
    return f"`{column_name}` NOT IN ({in_list})"

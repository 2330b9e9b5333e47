"""Arrow UDFs for stemming that process each distinct token once per batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StringType

from tonescale.functions.porter import porter_stem
from tonescale.functions.text import clean_text

_STEM_CACHE_SIZE = 1 << 18


def stem(token: Column | str) -> Column:
    """Return the Porter stem of a lowercase token. Intended for vocabularies, where tokens rarely repeat."""

    @arrow_udf(StringType())
    def stem_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(
            [word and porter_stem(word) for word in tokens.to_pylist()], pa.string()
        )

    return stem_tokens(token)


def build_model_text(stop_words: Iterable[str]) -> Column:
    """Build the model input for a review: its stemmed `title` and `text`, joined by a space.

    The separator is kept even if a field is empty, so a title with no tokens produces a leading space.
    The feature tokenizer turns that into an empty token, which is treated as a regular feature.
    """
    return stemmed_text(("title", "text"), stop_words)


def stemmed_text(fields: Sequence[str], stop_words: Iterable[str]) -> Column:
    """Clean the raw `fields`, remove stop words, stem, and join the stems and fields with spaces."""
    excluded_tokens = frozenset(("", *stop_words))

    @arrow_udf(StringType())
    def stem_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_STEM_CACHE_SIZE)
        def stem_or_drop(token: str) -> str | None:
            return None if token in excluded_tokens else porter_stem(token)

        for batch in batches:
            stemmed = (
                _replace_tokens(field, stem_or_drop) for field in batch.flatten()
            )
            yield pc.binary_join_element_wise(*stemmed, " ")

    return stem_fields(struct(*(clean_text(field).alias(field) for field in fields)))


def _replace_tokens(texts: pa.Array, replace: Callable[[str], str | None]) -> pa.Array:
    """Apply `replace` to the space-separated tokens of each text, dropping tokens mapped to None."""
    tokens = pc.split_pattern(texts.fill_null(""), " ")
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    replaced = pa.array(map(replace, vocabulary), pa.string()).take(encoded.indices)
    valid_prefix_sums = np.append(
        0, replaced.is_valid().to_numpy(zero_copy_only=False).cumsum()
    )
    offsets = pa.array(valid_prefix_sums[tokens.offsets.to_numpy()], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, replaced.drop_null()), " ")

"""I-Match document fingerprints with randomized lexicons.

A signature is the hash of a text's sorted distinct terms that are in a lexicon. Edits to other terms leave it
unchanged, so random subsets of the lexicon provide extra signatures that may survive an edit (Kołcz, Chowdhury
and Alspector, "Improved robustness of signature-based near-replica detection via lexicon randomization",
2004).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    log,
    lower,
    md5,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tonescale.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    hash_groups,
    mix64,
    group_indices,
    reduce_groups,
)
from tonescale.llm.expressions import or_empty
from tonescale.llm.frequencies import document_frequencies
from tonescale.llm.runtime import map_texts, broadcast_value, stored
from tonescale.llm.words import terms, iter_text_slices

# Fraction of the lexicon sampled for each signature. Large subsets match only for near-duplicates, while small
# ones also match for partially overlapping texts, so the number of matching signatures measures similarity.
SUBSET_FRACTIONS = (
    1.0,
    *[2 / 3] * 3,
    *[1 / 4] * 4,
    *[1 / 16] * 8,
    *[1 / 64] * 16,
    *[1 / 256] * 32,
)
MIN_TERMS = 5


def build_lexicon(
    documents: DataFrame, min_idf: float = 1.0, max_idf: float = 9.0
) -> DataFrame:
    """Return the `term` hashes that occur in multiple rows and have an IDF between `min_idf` and `max_idf`.

    IDF is `ln(rows / rows with the term)`. Terms below the range occur in most texts, and those above it are
    mostly typos and serial numbers.
    """
    idf = log(documents.count() / col("n_docs"))
    selected_terms = document_frequencies(documents).where(
        (col("n_docs") > 1) & idf.between(min_idf, max_idf)
    )
    return stored(selected_terms.select("term"), "lexicon")


def add_signatures(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    name: str = "signatures",
    max_broadcast_terms: int = 1 << 21,
) -> DataFrame:
    """Add or replace the column `name` with one signature of the full text per entry in `SUBSET_FRACTIONS`.

    A signature is null if the text has no term in its subset, except the first, which is never null. Texts
    with fewer than `MIN_TERMS` lexicon terms use all their terms, and null texts are treated as empty.
    Identical texts get identical signatures. All rows and other columns are preserved.

    A lexicon of up to `max_broadcast_terms` terms is broadcast, which avoids a shuffle. A larger one is
    joined with the terms of the texts and gives the same result.
    """
    if lexicon.count() > max_broadcast_terms:
        return _add_signatures_by_join(df, lexicon, text_col, name)
    get_lexicon = broadcast_value(
        df.sparkSession, pd.Index(lexicon.toArrow()["term"].to_numpy())
    )
    return df.withColumn(
        name,
        map_texts(
            text_col,
            lambda texts: _compute_signatures(texts, get_lexicon()),
            "array<long>",
        ),
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as comma-separated hexadecimal, with an empty field for each null."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ",", "")
    )


def _compute_signatures(texts: pa.Array, lexicon: pd.Index) -> pa.Array:
    hashes, _, lengths = distinct_in_groups(*terms(texts))
    selected = lexicon.get_indexer(hashes.view(np.int64)) >= 0
    selected |= np.repeat(reduce_groups(selected, lengths) < MIN_TERMS, lengths)
    hashes = hashes[selected]
    row_indices = group_indices(lengths)[selected]

    shape = (len(texts), len(SUBSET_FRACTIONS))
    signatures = np.zeros(shape, np.uint64)
    null_mask = np.zeros(shape, bool)
    multipliers = mix64(np.arange(1, len(SUBSET_FRACTIONS) + 1, dtype=np.uint64)) | 1
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        members = np.flatnonzero(
            hashes * multipliers[subset] <= int(fraction * 2**64) - 1
        )
        n_members = np.bincount(row_indices[members], minlength=len(texts))
        signatures[:, subset] = hash_groups(hashes[members], n_members)
        null_mask[:, subset] = (n_members == 0) & (subset > 0)
    values = pa.array(signatures.view(np.int64).ravel(), mask=null_mask.ravel())
    return to_list_array(values, np.full(len(texts), len(SUBSET_FRACTIONS)))


def _add_signatures_by_join(
    df: DataFrame, lexicon: DataFrame, text_col: str, name: str
) -> DataFrame:
    def distinct_terms(texts: pa.Array) -> pa.Array:
        hashes, _, lengths = distinct_in_groups(*terms(texts))
        return to_list_array(hashes.view(np.int64), lengths)

    @arrow_udf("array<long>")
    def signatures_udf(texts: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        chunks = []
        for batch in iter_text_slices(texts):
            chunks.append(
                _compute_signatures(
                    texts[batch],
                    pd.Index(lexicon_terms[batch].flatten().unique().to_numpy()),
                )
            )
        return pa.concat_arrays(chunks)

    digest = unhex(md5(or_empty(text_col))).alias("digest")
    text_terms = df.select(
        digest, map_texts(text_col, distinct_terms, "array<long>").alias("terms")
    )
    matched_terms = text_terms.select("digest", explode("terms").alias("term")).join(
        lexicon, "term"
    )
    terms_by_digest = stored(
        matched_terms.groupBy("digest").agg(collect_set("term").alias("known")),
        "known-terms",
    )
    joined = df.select(digest, struct("*").alias("row")).join(
        terms_by_digest, "digest", "left"
    )
    row_with_signatures = col("row").withField(
        name, signatures_udf(or_empty(col("row")[text_col]), "known")
    )
    return joined.select(row_with_signatures.alias("row")).select("row.*")

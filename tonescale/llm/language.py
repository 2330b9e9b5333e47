"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to four bytes deep. A text is assigned to the language whose
tree would compress it best. Escapes follow method C with full exclusion (Moffat, "Implementing the PPM
data compression scheme", 1990), and the trees are not updated during scoring.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from tonescale.execution import get_shuffle_partitions
from tonescale.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    reduce_groups,
    group_starts,
    count_keys,
)
from tonescale.llm.expressions import or_empty
from tonescale.llm.runtime import map_texts, broadcast_value, limit_batch_bytes, stored
from tonescale.llm.words import to_utf8_buffers

ORDER = 4
UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_SLICE_BYTES = 2 << 20
_LANGUAGE_BIT_SHIFT = 48
_SPACE_PADDING = int.from_bytes(b" " * (ORDER + 1))
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang string, score double, bits double"
_PARTIAL_SCORE_SCHEMA = (
    "has_letter boolean, bits array<double>, rare array<struct<gram long, n long>>"
)
# N-grams encoded below this value have at most one byte of context, so the alphabet size bounds their number.
_LOW_ORDER_GRAM_LIMIT = 1 << 24
_GRAMS_PER_BLOCK = 1 << 18

# An n-gram is a context followed by a symbol, encoded as an integer: a leading 1, then its bytes. Shorter
# n-grams therefore have lower values, and shifting right by one byte gives the encoding of the context.


def _gram_suffix(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1) | (1 << 8 * n_bytes)


class ContextTree:
    """Static PPM statistics for one language, built from n-gram counts that include every n-gram's suffixes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        contexts, context_ids, n_symbols = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts) + n_symbols
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(contexts)
        self._symbol_bits = np.log2(totals[context_ids] / counts)

        # After an escape, the symbols seen in this context are excluded and the shorter context is
        # renormalised. The normalisation factor is included in the escape cost.
        lower_order_probs = np.full(len(grams), 1 / 256)
        for order in range(1, ORDER + 1):
            order_mask = grams >> 8 * (order + 1) == 1
            suffix_idx = self._grams.get_indexer(_gram_suffix(grams[order_mask], order))
            lower_order_probs[order_mask] = np.exp2(-self._symbol_bits[suffix_idx])
        self._escape_bits = np.log2(
            totals / n_symbols * (1 - np.bincount(context_ids, lower_order_probs))
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each full-length n-gram, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            suffixes = _gram_suffix(grams[pending], order + 1)
            gram_idx = self._grams.get_indexer(suffixes)
            bits[pending[gram_idx >= 0]] += self._symbol_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            context_idx = self._contexts.get_indexer(suffixes[gram_idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += self._escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `counts` as `(language, gram, n)` rows, where `language` is an index into the sorted `languages`."""

    languages: list[str]
    counts: DataFrame
    n_grams: int
    max_grams: int

    @property
    def is_broadcast(self) -> bool:
        return self.n_grams <= self.max_grams

    def trees(self) -> list[ContextTree]:
        """Return the full in-memory context tree of each language."""
        return self._shipped_trees()

    def judge(self, documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row as a `document` struct, with the `identify` prediction for its `text` as `verdict`.

        If the model is too large to broadcast, only the code lengths of the most frequent n-grams are broadcast.
        The remaining n-grams are shuffled to the partitions that hold their subtrees, which gives the same result.

        `keep` selects the columns of `document`. If it excludes `text`, they are passed through scoring, so a
        large model avoids a second scan of the documents to join them to their predictions.
        """
        document = struct(*(keep or ["*"])).alias("document")
        if self.is_broadcast:
            return documents.select(document, self.identify("text").alias("verdict"))
        if keep and "text" not in keep:
            return self._judge_texts(documents.select(document, "text"), "document")
        digest = unhex(sha2(or_empty("text"), 256)).alias("digest")
        scored = self._judge_texts(documents.select(digest, "text"), "digest")
        predictions = stored(scored.dropDuplicates(["digest"]), "verdicts")
        return (
            documents.select(document, digest)
            .join(predictions, "digest", "left")
            .drop("digest")
        )

    def identify(self, text: Column | str) -> Column:
        """Return a `(lang, score, bits)` struct for a whole text. Broadcasts the model regardless of its size.

        `lang` is the language that encodes the text in the fewest `bits`, with ties broken alphabetically.
        `score` is its probability relative to the other languages and a raw-byte baseline, so it is near 0 for
        a script that no language uses. The result is `und`, 0 and null if the text is null or has no letters,
        or if the model has no languages.
        """
        get_trees = self._shipped_trees
        languages = self.languages

        def predict_batch(texts: pa.Array) -> pa.Array:
            grams, lengths = extract_letter_ngrams(texts)
            gram_ids, unique_grams = pd.factorize(grams, size_hint=len(grams) // 16)
            text_bits = [
                reduce_groups(tree.code_lengths(unique_grams)[gram_ids], lengths)
                for tree in get_trees()
            ]
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            return _predict_languages(
                np.column_stack([*text_bits, 8.0 * lengths]), has_letter, languages
            )

        return map_texts(text, predict_batch, _PREDICTION_SCHEMA, _SLICE_BYTES)

    @cached_property
    def _shipped_trees(self) -> Callable[[], list[ContextTree]]:
        return broadcast_value(
            self.counts.sparkSession,
            _build_context_trees(self.counts.toArrow().to_pandas()),
        )

    @cached_property
    def _shipped_trunks(self) -> Callable[[], pd.DataFrame]:
        low_order_counts = self.counts.where(col("gram") < _LOW_ORDER_GRAM_LIMIT)
        return broadcast_value(
            self.counts.sparkSession, low_order_counts.toArrow().to_pandas()
        )

    @cached_property
    def _shipped_frequent(self) -> Callable[[], tuple[pd.Index, np.ndarray]]:
        """Broadcast the most frequent full-length n-grams and their bits per language, with a final 0 for misses."""
        n_languages = len(self.languages)
        sentinel_bit = 1 << 8 * (ORDER + 1)
        repeated = self.counts.where((col("gram") >= sentinel_bit) & (col("n") > 1))
        totals = repeated.groupBy((col("gram") - sentinel_bit).alias("gram")).agg(
            F.sum("n").alias("n")
        )
        frequent = totals.orderBy(desc("n"), "gram").limit(
            self.max_grams // n_languages
        )
        scored = self._code(
            frequent.selectExpr("gram AS key", "gram", "1L AS n")
        ).toArrow()
        bits = pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, n_languages)
        bits_by_language = np.vstack([bits, np.zeros(n_languages)]).T.copy()
        return broadcast_value(
            self.counts.sparkSession,
            (pd.Index(scored["key"].to_numpy()), bits_by_language),
        )

    def _judge_texts(self, texts: DataFrame, passthrough_col: str) -> DataFrame:
        """Return each row's `passthrough_col`, with the prediction for its `text` as `verdict`."""
        get_frequent = self._shipped_frequent
        languages = self.languages

        def score_frequent_grams(texts: pa.Array) -> pa.Array:
            (frequent_grams, bits_by_language), (grams, lengths) = (
                get_frequent(),
                extract_letter_ngrams(texts),
            )
            gram_idx = frequent_grams.get_indexer(grams)
            text_bits = [
                *(reduce_groups(bits[gram_idx], lengths) for bits in bits_by_language),
                8.0 * lengths,
            ]
            rare, n, n_rare = distinct_in_groups(
                grams[gram_idx < 0], reduce_groups(gram_idx < 0, lengths)
            )
            columns = {
                "has_letter": pc.match_substring_regex(texts, _LETTER_PATTERN),
                "bits": to_list_array(
                    np.column_stack(text_bits).ravel(),
                    np.full(len(texts), len(text_bits)),
                ),
                "rare": to_list_array(
                    pa.record_batch({"gram": rare, "n": n}).to_struct_array(), n_rare
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(bits: pa.Array, has_letter: pa.Array) -> pa.Array:
            return _predict_languages(
                bits.flatten().to_numpy().reshape(-1, len(languages) + 1),
                has_letter,
                languages,
            )

        partial_scores = texts.select(
            passthrough_col,
            map_texts("text", score_frequent_grams, _PARTIAL_SCORE_SCHEMA).alias(
                "coded"
            ),
        )
        # Materialise the rows to keep this surrogate key stable. It is short and unique for any passthrough column.
        key = monotonically_increasing_id().alias("key")
        has_rare = (size("coded.rare") > 0).alias("has_rare")
        partial_scores = stored(
            partial_scores.select(passthrough_col, key, has_rare, "coded.*"),
            "text-bits",
        )
        rare_scores = self._code(partial_scores.select("key", inline("rare")))
        sums = (F.sum(col("bits")[i]) for i in range(len(languages)))
        rare_totals = rare_scores.groupBy("key").agg(array(*sums).alias("rest"))
        joined = partial_scores.where("has_rare").join(rare_totals, "key", "left")
        scored = joined.unionByName(
            partial_scores.where("NOT has_rare"), allowMissingColumns=True
        )
        bits = transform(
            "bits", lambda partial_bits, i: partial_bits + zeroifnull(get("rest", i))
        )
        return scored.select(
            passthrough_col, predict(bits, "has_letter").alias("verdict")
        )

    def _code(self, queries: DataFrame) -> DataFrame:
        """Return `(key, bits)`: the code length per language of each `key`'s full-length n-grams, weighted by `n`.

        Scoring an n-gram needs only the low-order counts and the subtrees for its last two context bytes. Each
        task therefore loads one block of subtrees at a time and streams the matching queries through it. A key
        with several n-grams may produce several rows, which must be summed.
        """
        get_low_order_counts = self._shipped_trunks
        n_languages = len(self.languages)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in batch.to_pandas().groupby("block")
            )
            for _, block in groupby(chunks, itemgetter(0)):
                counts, trees = [get_low_order_counts()], None
                for _, rows in block:
                    is_count = rows["language"] < n_languages
                    if is_count.any():
                        counts.append(rows.loc[is_count, ["language", "gram", "n"]])
                    if not is_count.all():
                        trees = trees or _build_context_trees(pd.concat(counts))
                        yield _sum_bits_by_key(rows[~is_count], trees)

        n_blocks = max(
            get_shuffle_partitions(queries.sparkSession),
            self.n_grams // _GRAMS_PER_BLOCK,
        )
        high_order_counts = self.counts.where(
            col("gram") >= _LOW_ORDER_GRAM_LIMIT
        ).withColumn("key", lit(0))
        rows = high_order_counts.unionByName(
            queries.withColumn("language", lit(n_languages))
        )
        rows = rows.withColumn(
            "block", pmod(xxhash64(shiftright("gram", 8) % (1 << 16)), n_blocks)
        )
        counts_first = rows.repartition("block").sortWithinPartitions(
            "block", "language"
        )
        return counts_first.mapInArrow(score_partition, "key long, bits array<double>")


def fit_languages(documents: DataFrame, max_grams: int = 1 << 19) -> LanguageModel:
    """Fit a model by counting n-grams in all rows that have a `lang` and a `text` containing a letter.

    Duplicate rows are counted each time, and other columns are ignored. If no row qualifies, the model has no
    languages. Nothing is pruned: `LanguageModel.judge` broadcasts up to `max_grams` n-grams and looks up the rest.
    """
    labelled = documents.select("lang", "text").where(col("lang").isNotNull())
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
    counts = stored(
        _count_ngrams(labelled.where(col("text").rlike(_LETTER_PATTERN)), labels),
        "gram-counts",
    )
    n_grams = dict(sorted(counts.groupBy("language").count().collect()))
    language_idx = (
        array_position(lit(list(n_grams)).cast("array<long>"), col("language")) - 1
    )
    languages = [labels[language] for language in n_grams]
    return LanguageModel(
        languages,
        counts.withColumn("language", language_idx),
        sum(n_grams.values()),
        max_grams,
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return, unchanged, the rows whose text matches a language in `model` with a score of at least `min_score`.

    Texts that are null or have no letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return documents.where(or_empty("text").rlike(_LETTER_PATTERN))
    is_identified = col("verdict.bits").isNotNull() & (
        col("verdict.score") >= min_score
    )
    return model.judge(documents).where(is_identified).select("document.*")


def extract_letter_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-length n-gram ending at each byte of the texts, and the number of n-grams per text.

    Case, digits and punctuation say little about a language, so each text is normalised to lower-cased words,
    each followed by one space. The context at the start of a text is padded with spaces.
    """
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast("string"), "", " ")
    )
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = reduce_groups(keep_mask, np.diff(offsets))
    data = np.append(
        np.zeros(7, np.uint8), np.where(is_letter, data, ord(" "))[keep_mask]
    )
    grams = np.ndarray(len(data) - 7, ">i8", data, strides=1) & (
        (1 << 8 * (ORDER + 1)) - 1
    )
    for pos in range(ORDER):
        gram_idx = group_starts(lengths)[lengths > pos] + pos
        text_mask = (1 << 8 * (pos + 1)) - 1
        grams[gram_idx] = grams[gram_idx] & text_mask | _SPACE_PADDING & ~text_mask
    return grams, lengths


def _predict_languages(
    bits: np.ndarray, has_letter: pa.Array, languages: list[str]
) -> pa.Array:
    """Predict each text's language from `bits`, which has one column per language and a last one for raw bytes."""
    best = bits[:, : max(1, len(languages))].argmin(axis=1)
    odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
    is_identified = np.asarray(has_letter) & bool(languages)
    row_idx = np.arange(len(bits))
    labels = pa.array([*languages, UNDETERMINED])
    predictions = {
        "lang": labels.take(np.where(is_identified, best, len(languages))),
        "score": odds[row_idx, best] / odds.sum(axis=1) * is_identified,
        "bits": pa.array(bits[row_idx, best], mask=~is_identified),
    }
    return pa.record_batch(predictions).to_struct_array()


def _gram_suffix_column(gram: Column, n_bytes: int) -> Column:
    return gram % (1 << 8 * n_bytes) + (1 << 8 * n_bytes)


def _build_context_trees(counts: pd.DataFrame) -> list[ContextTree]:
    by_language = counts.sort_values("gram").groupby("language")
    return [
        ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for _, rows in by_language
    ]


def _sum_bits_by_key(queries: pd.DataFrame, trees: list[ContextTree]) -> pa.RecordBatch:
    """Aggregate `(key, gram, n)` rows into `(key, bits)`, with one total code length per tree."""
    gram_ids, grams = pd.factorize(queries["gram"].to_numpy())
    key_ids, keys = pd.factorize(queries["key"].to_numpy())
    sums = [
        np.bincount(
            key_ids, tree.code_lengths(grams)[gram_ids] * queries["n"].to_numpy()
        )
        for tree in trees
    ]
    bits = to_list_array(np.column_stack(sums).ravel(), np.full(len(keys), len(trees)))
    return pa.record_batch({"key": keys, "bits": bits})


def _count_ngrams(labelled: DataFrame, labels: list[str]) -> DataFrame:
    """Return `(language, gram, n)` for all orders. Tasks count full-length n-grams; lower orders are derived."""

    def encode_keys(batch: pa.RecordBatch) -> np.ndarray:
        grams, lengths = extract_letter_ngrams(batch["text"])
        language_ids = (
            pc.index_in(batch["lang"], pa.array(labels)).to_numpy().astype(np.int64)
        )
        return grams | np.repeat(language_ids << _LANGUAGE_BIT_SHIFT, lengths)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count_keys(
            map(encode_keys, limit_batch_bytes(batches, _SLICE_BYTES))
        ):
            yield pa.record_batch({"key": keys, "n": counts})

    full_grams = (
        labelled.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = (_gram_suffix_column(col("key"), n) for n in range(1, ORDER + 2))
    grams = full_grams.select(
        shiftright("key", _LANGUAGE_BIT_SHIFT).alias("language"),
        explode(array(*suffixes)).alias("gram"),
        "n",
    )
    return grams.groupBy("language", "gram").agg(F.sum("n").alias("n"))

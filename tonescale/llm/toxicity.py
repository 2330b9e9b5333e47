"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. A Nystrom
approximation over landmark words reduces a sentence's margin to a sum of per-word scores, so each worker
only needs to score each distinct word once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, xxhash64

from tonescale.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    group_argmax,
    group_indices,
    concat_ranges,
    reduce_groups,
    group_starts,
)
from tonescale.llm.expressions import or_empty
from tonescale.llm.fitting import fit_logistic, fit_svm, sigmoid
from tonescale.llm.runtime import map_texts, broadcast_value, limit_batch_bytes, stored
from tonescale.llm.sentences import Sentences
from tonescale.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from tonescale.llm.words import WordCache

_SLICE_BYTES = 4 << 20
_MAX_SAMPLE_TASKS = 64
_NUM_COMMON_WORDS = 20_000
# A toxic text contributes one witness (positive instance) per ten sentences, with a minimum of 1 and maximum of 3.
_SENTENCES_PER_WITNESS = 10
_MAX_WITNESSES = 3
# Sample weight of an augmented toxic sentence, which has a character inserted into its highest-scoring word.
_OBFUSCATION_WEIGHT = 0.75
# Smoothing term added to the word count, so one borderline sentence cannot inflate a short text's toxicity density.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class SentenceSvm:
    """Sentence SVM whose margin is `bias` plus each word's `landmarks` kernel values dotted with `coefficients`."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def word_values(self, sentences: Sentences) -> np.ndarray:
        return self._memo(sentences.vocabulary).to_numpy()[sentences.codes]

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts with words, and their features: constant 1, max margin and toxicity density."""
        sentences = Sentences.of(texts)
        margins = (
            reduce_groups(self.word_values(sentences), sentences.n_words) + self.bias
        )
        n_sentences = sentences.n_sentences[sentences.n_sentences > 0]
        # Clean sentences have margins near -1, so only margins above -0.8 contribute to the toxic count.
        n_toxic = reduce_groups(np.clip(margins + 0.8, 0, 1), n_sentences)
        density = np.log1p(
            100
            * n_toxic
            / (reduce_groups(sentences.n_words, n_sentences) + _PRIOR_WORDS)
        )
        max_margins = np.clip(reduce_groups(margins, n_sentences, np.maximum), -1, 1)
        return sentences.n_sentences > 0, np.column_stack(
            [np.ones(len(max_margins)), max_margins, density]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(self.landmarks.combine(words, self.coefficients))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier with logistic calibration weights that map a text's margins to a probability."""

    svm: Callable[[], SentenceSvm]
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or blank. Requires no shuffle."""
        return map_texts(text, self._score, "double", _SLICE_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        has_words, features = self.svm().evidence(texts)
        scores = np.zeros(len(texts))
        scores[has_words] = sigmoid((features * self.calibration).sum(axis=1))
        return pa.array(scores)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    n_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 0.1,
    passes: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on the `text` of `documents` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Training uses a bounded sample: the `rows_per_class` ids with the lowest hashes in each class. A text may
    contain one or more sentences. Every sentence of a clean text is a negative, while a toxic text is
    represented by its highest-scoring sentences (Andrews et al., "Support vector machines for
    multiple-instance learning", 2002). Each of the `passes` uses Spark to select every text's highest-scoring
    sentences, then refits on those, on obfuscated copies of the toxic ones, and on earlier hard negatives.

    Rows with a null id or label, texts without words, and extra columns are ignored. Ids and texts are
    deduplicated and treated as toxic if any of their labels is toxic. If either class has no text, all texts
    get the same score.
    """
    spark = documents.sparkSession
    sample, class_sizes = _sample_by_class(documents, labels, rows_per_class)
    svm = _build_initial_svm(_count_words_by_class(sample), n_landmarks, kernel)
    whitening = svm.landmarks.whitening()
    hard_negatives = np.empty((0, whitening.shape[1] + 1))
    for _ in range(passes):
        signed_weights, similarities = _build_training_examples(sample, svm)
        features = np.vstack(
            [
                np.pad(similarities @ whitening, [(0, 0), (0, 1)], constant_values=1),
                hard_negatives,
            ]
        )
        signed_weights = np.append(signed_weights, np.full(len(hard_negatives), -1))
        coefficients = fit_svm(
            features, signed_weights > 0, cost * np.abs(signed_weights)
        )
        svm = SentenceSvm(
            svm.landmarks, whitening @ coefficients[:-1], coefficients[-1]
        )
        hard_negatives = features[(signed_weights < 0) & (features @ coefficients > -1)]
    broadcast_svm = broadcast_value(spark, svm)
    return ToxicityModel(broadcast_svm, _calibrate(sample, broadcast_svm, class_sizes))


def _sample_by_class(
    documents: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of `(text, toxic)` rows, and the clean and toxic id counts before sampling."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = stored(
        matched_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")),
        "verdicts",
    )
    class_sizes = doc_labels.select(count_if(~col("toxic")), count_if("toxic")).first()
    clean_ids, toxic_ids = (
        doc_labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for is_toxic in (False, True)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max(or_empty("text")).alias("text")
    )
    sample = deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))
    n_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism, _MAX_SAMPLE_TASKS
    )
    return stored(sample.repartition(n_partitions), "sample"), np.array(class_sizes)


def _count_words_by_class(sample: DataFrame) -> DataFrame:
    """Return each word's document frequency per class as `(word, n_toxic, n_clean)`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _SLICE_BYTES):
            sentences = Sentences.of(batch["text"])
            words, n_words = sentences.vocabulary, reduce_groups(
                sentences.n_words, sentences.n_sentences
            )
            codes, _, lengths = distinct_in_groups(sentences.codes, n_words)
            is_toxic = np.repeat(np.asarray(batch["toxic"]), lengths)
            counts = (
                np.bincount(codes[mask], minlength=len(words))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [words.cast(batch["text"].type), *counts],
                ["word", "n_toxic", "n_clean"],
            )

    batch_counts = sample.mapInArrow(
        count_words, "word string, n_toxic long, n_clean long"
    ).filter(col("word") != "")
    return stored(
        batch_counts.groupBy("word").sum().toDF(*batch_counts.columns), "word-counts"
    )


def _build_initial_svm(
    word_counts: DataFrame, n_landmarks: int, kernel: SubsequenceKernel
) -> SentenceSvm:
    """Initialize the SVM, using the words most associated with toxicity and similar common words as landmarks."""
    total_toxic, total_clean = word_counts.select(
        F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)
    doc_freq = col("n_toxic") + col("n_clean")
    # Log-likelihood ratio of a text with this word having 9x the baseline odds of being toxic versus the baseline.
    scored = word_counts.withColumn(
        "leaning", col("n_toxic") * np.log(9) - doc_freq * np.log(1 + 8 * base_rate)
    )
    max_toxic_words = n_landmarks // 2
    top_toxic = (
        scored.filter(col("leaning") > 0)
        .orderBy(desc("leaning"), "word")
        .take(max_toxic_words)
    )
    clean_words = scored.filter(col("leaning") <= 0)
    common_words = (
        clean_words.orderBy(desc("n_clean"), "word").limit(_NUM_COMMON_WORDS).toArrow()
    )

    toxic_words = [row.word for row in top_toxic]
    log_ratios = np.array([row.leaning for row in top_toxic])
    similarity = LandmarkIndex(toxic_words, kernel).combine(
        common_words["word"].combine_chunks(), log_ratios
    )
    order = np.argsort(
        -similarity * np.sqrt(common_words["n_clean"].to_numpy()), kind="stable"
    )
    similar_words = (
        common_words["word"].take(order[: n_landmarks - max_toxic_words]).to_pylist()
    )
    coefficients = np.append(log_ratios, np.zeros(len(similar_words)))
    return SentenceSvm(
        LandmarkIndex(toxic_words + similar_words, kernel), coefficients, 0.0
    )


def _build_training_examples(
    sample: DataFrame, svm: SentenceSvm
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training sentences' signed sample weights (negative if clean) and landmark kernel values."""
    get_svm = broadcast_value(sample.sparkSession, svm)
    n_landmarks = len(svm.landmarks.words)

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            for weights, similarities in _select_most_toxic_sentences(
                get_svm(), batch["text"], np.asarray(batch["toxic"])
            ):
                values = to_list_array(
                    similarities.astype(np.float32).ravel(),
                    np.full(len(weights), n_landmarks),
                )
                yield pa.record_batch({"share": weights, "values": values})

    examples = sample.mapInArrow(extract_examples, "share double, values array<float>")
    table = (
        examples.withColumn("order", xxhash64("share", "values"))
        .toArrow()
        .sort_by("order")
    )
    similarities = (
        pc.list_flatten(table["values"]).to_numpy().reshape(len(table), n_landmarks)
    )
    return table["share"].to_numpy(), similarities


def _select_most_toxic_sentences(
    svm: SentenceSvm, texts: pa.Array, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield signed weights and landmark kernel values for `_build_training_examples`, in small chunks."""
    sentences = Sentences.of(texts)
    word_scores = svm.word_values(sentences)
    text_indices = group_indices(sentences.n_sentences)
    n_to_select = np.clip(
        labels * sentences.n_sentences // _SENTENCES_PER_WITNESS, 1, _MAX_WITNESSES
    )
    ranked = np.lexsort((-reduce_groups(word_scores, sentences.n_words), text_indices))
    selected = ranked[
        concat_ranges(0, sentences.n_sentences) < n_to_select[text_indices]
    ]
    for chunk in np.array_split(selected, len(selected) // 128 + 1):
        n_words = sentences.n_words[chunk]
        is_toxic = labels[text_indices[chunk]]
        word_indices = concat_ranges(group_starts(sentences.n_words)[chunk], n_words)
        words = sentences.vocabulary.take(sentences.codes[word_indices])
        word_sims = svm.landmarks.similarities(words)
        sentence_sims = reduce_groups(word_sims, n_words)
        yield np.where(is_toxic, 1.0, -1.0), sentence_sims

        top_indices = group_argmax(word_scores[word_indices], n_words)[is_toxic]
        obfuscated_words = map(
            _obfuscate_word, words.take(top_indices).to_pylist(), n_words[is_toxic]
        )
        obfuscated_sims = svm.landmarks.similarities(
            pa.array(obfuscated_words, pa.string())
        )
        yield np.full(len(top_indices), _OBFUSCATION_WEIGHT), sentence_sims[
            is_toxic
        ] - word_sims[top_indices] + obfuscated_sims


def _obfuscate_word(word: str, draw: int) -> str:
    """Insert `*` at a position derived from `draw`. No landmark contains it, so it represents any insertion."""
    position = 1 + draw % max(1, len(word) - 1)
    return f"{word[:position]}*{word[position:]}"


def _calibrate(
    sample: DataFrame, get_svm: Callable[[], SentenceSvm], class_sizes: np.ndarray
) -> np.ndarray:
    """Fit logistic calibration weights, reweighting each class to its proportion before sampling."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _SLICE_BYTES):
            has_words, features = get_svm().evidence(batch["text"])
            rows = np.column_stack([np.asarray(batch["toxic"])[has_words], features])
            yield pa.record_batch(
                {"row": to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))}
            )

    rows = np.array(
        sorted(sample.mapInArrow(extract_features, "row array<double>").collect())
    ).reshape(-1, 4)
    labels = rows[:, 0].astype(int)
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return np.array([np.log((sample_counts[1] + 1) / (sample_counts[0] + 2)), 0, 0])
    class_weights = class_sizes / class_sizes.sum() * len(labels) / sample_counts
    return fit_logistic(rows[:, 1:], rows[:, 0], class_weights[labels])

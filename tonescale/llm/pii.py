"""Finding personal data by weak supervision, with built-in functions only.

Patterns propose spans, and labelers vote on them. Expectation-maximisation estimates from their agreement
how reliable each labeler is, and the resulting soft labels train a span classifier that also sees shapes
and neighbouring words (Ratner et al., "Data programming", 2016). No labelled data is needed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    exp,
    explode_outer,
    floor,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tonescale.functions.numeric import array_literal
from tonescale.llm.expressions import or_empty
from tonescale.llm.fitting import fit_logistic, sigmoid
from tonescale.llm.pii_rules import LABELING_FUNCTIONS, find_candidate_spans
from tonescale.llm.runtime import stored
from tonescale.operators.ranking import top_k_per_group

_SURFACE_HASH_BUCKETS = 512
# Every labeler starts as if it had been right on 8 of 10 votes, and is taken to beat chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.55, 0.99)
_EXAMPLE_COST = 10.0
# A span on which all labelers abstain is most likely nothing. It trains as such, at this weight.
_ABSTAIN_WEIGHT = 0.3
# The value of a hashed surface feature, against 1 for a vote. It makes the penalty on them heavier.
_SURFACE_FEATURE_VALUE = 0.3


@dataclass(frozen=True)
class SpanModel:
    """The estimated `reliabilities` of the `LABELERS`, and the `weights` of the classifier's features."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """The personal data in a whole text, as `(start, end, kind, is_base, chance)` by start and kind.

        Base spans are always listed: e-mail addresses, valid IPv4 addresses, card numbers that pass Luhn's
        check and international phone numbers. Others need a `chance` above one half. Spans of different
        kinds may overlap. A null or empty text has none. Tagging needs no shuffle.
        """
        weights = array_literal(self.weights.tolist(), "double")

        def judge(span: Column) -> Column:
            features = concat(_voting_labeler_indices(span), _surface_features(span))
            margin = aggregate(
                features, lit(0.0), lambda total, feature: total + weights[feature]
            )
            fields = (
                span[name].alias(name)
                for name in ("start", "rank", "end", "kind", "is_base")
            )
            return struct(*fields, (1 / (1 + exp(-margin))).alias("chance"))

        judged = transform(find_candidate_spans(or_empty(text)), judge)
        accepted = F.filter(
            judged, lambda span: span["is_base"] | (span["chance"] > 0.5)
        )
        return transform(sort_array(accepted), lambda span: span.dropFields("rank"))


def fit_span_model(documents: DataFrame, examples_per_ballot: int = 100) -> SpanModel:
    """Learn from the candidate spans in the `text` of all rows; other columns are ignored.

    A ballot is a kind of span with the set of labelers that vote on it. Reliabilities come from the counts
    of all ballots, of which there are under 200. The classifier is fitted on a bounded sample: for each
    ballot, `examples_per_ballot` distinct feature vectors with the lowest hashes. Null texts add nothing and
    repeated rows count each time. A model that saw no candidate finds base spans only.
    """
    span = col("span")
    spans = documents.select(
        explode_outer(find_candidate_spans(or_empty("text"))).alias("span")
    ).dropna()
    vectors = spans.select(
        span["kind"].alias("kind"),
        _voting_labeler_indices(span).alias("votes"),
        _surface_features(span).alias("surface"),
    )
    counts = stored(vectors.groupBy("kind", "votes", "surface").count(), "span-counts")

    ballots = sorted(counts.groupBy("votes").agg(F.sum("count").alias("n")).collect())
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(ballots), np.array([row.n for row in ballots])
    )

    at_random = [xxhash64("surface"), "surface"]
    examples = sorted(
        top_k_per_group(
            counts, ["kind", "votes"], at_random, examples_per_ballot, "rank"
        ).collect()
    )
    votes = _build_vote_matrix(examples)
    rows = np.zeros((len(examples), len(LABELING_FUNCTIONS) + _SURFACE_HASH_BUCKETS))
    for row, example in zip(rows, examples):
        np.add.at(row, example.votes + example.surface, 1)
    values = np.where(
        np.arange(rows.shape[1]) < len(LABELING_FUNCTIONS), 1, _SURFACE_FEATURE_VALUE
    )
    is_silent = ~votes.any(axis=1)
    chances = np.where(is_silent, 0, _posterior(votes, reliabilities))
    costs = _EXAMPLE_COST * np.where(is_silent, _ABSTAIN_WEIGHT, 1)
    return SpanModel(
        reliabilities, fit_logistic(rows * values, chances, costs) * values
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 10_000
) -> np.ndarray:
    """Each labeler's chance of being right when it votes, by up to `max_steps` of expectation-maximisation.

    `votes` has a row of 1, -1 and 0 for each ballot, which occurs `counts` times. Labelers are taken to err
    independently, and an abstention says nothing.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    n_votes = counts @ (votes != 0)
    for _ in range(max_steps):
        personal = _posterior(votes, reliabilities)[:, None]
        n_right = counts @ ((votes > 0) * personal + (votes < 0) * (1 - personal))
        updated = np.clip(
            (n_right + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        change = np.abs(updated - reliabilities).max()
        reliabilities = updated
        if change < 1e-7:
            break
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _build_vote_matrix(rows: list) -> np.ndarray:
    fired = np.zeros((len(rows), len(LABELING_FUNCTIONS)))
    for line, row in zip(fired, rows):
        line[row.votes] = 1
    return fired * [labeler.vote for labeler in LABELING_FUNCTIONS]


def _voting_labeler_indices(span: Column) -> Column:
    """The numbers of the labelers that vote on a span. They are also its first features."""
    fired = (
        when((span["kind"] == labeler.kind) & labeler.fires(span), n)
        for n, labeler in enumerate(LABELING_FUNCTIONS)
    )
    return array_compact(array(*fired))


def _surface_features(span: Column) -> Column:
    """Hashed features of a span: its kind alone, and with its shape, its length and the words beside it."""
    shape = span["value"]
    for run, mark in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, run, mark)
    traits = (
        lit(""),
        shape,
        floor(log2(length(span["value"]))),
        lower(regexp_extract(span["before"], r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1)),
        lower(regexp_extract(span["after"], r"\p{L}+", 0)),
    )
    hashes = (F.hash(span["kind"], lit(n), trait) for n, trait in enumerate(traits))
    return array(
        *(
            pmod(code, lit(_SURFACE_HASH_BUCKETS)) + len(LABELING_FUNCTIONS)
            for code in hashes
        )
    )

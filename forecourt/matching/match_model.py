"""Unsupervised match weights, fitted by expectation maximisation over agreement patterns (Fellegi and Sunter, 1969).

A two-class (match / non-match) model falsely matches relatives and people with the same name, as they agree on many
fields. This model uses a separate latent class for each reason that two records can be similar (Winkler, 1993).

A contact value is weaker evidence the more families share it, so its log-likelihood is divided by roughly that count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, when

from forecourt.matching.profiles import (
    CONTACT_FIELDS,
    DIFFERENT,
    EQUAL,
    COMPARISON_FIELDS,
    MISSING,
)
from forecourt.sources.scratch import literal_frame

# Latent classes of pairs and the fields each is expected to agree on. All other fields agree only by chance.
MATCH_CLASSES = {
    "entered again": COMPARISON_FIELDS,
    "moved away": ("last_name", "first_name", "date_of_birth", "email"),
}
NON_MATCH_CLASSES = {
    "relatives": ("last_name", "address", "phone", "email"),
    "twins": ("last_name", "date_of_birth", "address", "phone"),
    "neighbours": ("address",),
    "one phone": ("phone",),
    "one mailbox": ("email",),
    "namesakes": ("last_name", "first_name", "email"),
    "surname and birthday": ("last_name", "date_of_birth"),
    "first name and birthday": ("first_name", "date_of_birth"),
}

# Family counts are rounded down to one of these buckets to bound the number of patterns.
FREQUENCY_BUCKETS = (1, 4, 16, 64)

# Model features for a pair: the agreement level of each field and the frequency bucket of each contact field.
PATTERN_COLUMNS = (
    *COMPARISON_FIELDS,
    *(f"{field}_dilution" for field in CONTACT_FIELDS),
)

_NUM_MATCH_CLASSES = len(MATCH_CLASSES)
_EXPECTED_AGREEMENT_MASK = np.array(
    [
        [[field in fields] for field in COMPARISON_FIELDS]
        for fields in (MATCH_CLASSES | NON_MATCH_CLASSES).values()
    ]
)

# Priors over a field's agreement levels. They act as pseudocounts worth a few pairs to stabilise fits on small data.
_EXPECTED_AGREEMENT_PRIOR = (0, 0.05, 0.02, 0.08, 0.85)
_CHANCE_AGREEMENT_PRIOR = (0, 0.988, 0.001, 0.01, 0.001)
_PRIOR_PAIRS = 5

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


def frequency_bucket(family_count: Column) -> Column:
    """Round a family count down to one of `FREQUENCY_BUCKETS`. Null maps to 1."""
    return greatest(
        lit(1), *[when(family_count >= bucket, bucket) for bucket in FREQUENCY_BUCKETS]
    )


def _levels_and_weights(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = np.ones((len(patterns), len(COMPARISON_FIELDS)))
    weights[
        :, [COMPARISON_FIELDS.index(field) for field in CONTACT_FIELDS]
    ] /= patterns[:, len(COMPARISON_FIELDS) :]
    return patterns[:, : len(COMPARISON_FIELDS)], weights


@dataclass(frozen=True)
class MatchModel:
    """`shares[c]` is the proportion of candidates in class c. `levels[c, f, l]` is the probability of level l on field
    f given class c, or 1 for MISSING, which is uninformative. `patterns` holds the observed `PATTERN_COLUMNS` values.
    """

    patterns: np.ndarray
    shares: np.ndarray
    levels: np.ndarray

    def memberships(self) -> np.ndarray:
        """Return the posterior class probabilities for each pattern."""
        observed_levels, weights = _levels_and_weights(self.patterns)
        likelihoods = (
            self.shares
            * (
                self.levels[:, np.arange(len(COMPARISON_FIELDS)), observed_levels]
                ** weights
            )
            .prod(axis=2)
            .T
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add `match_probability` to the pairs that the model was fitted to."""
        probabilities = (
            self.memberships()[:, :_NUM_MATCH_CLASSES].sum(axis=1).clip(max=1)
        )
        rows = [
            dict(
                zip(PATTERN_COLUMNS, pattern, strict=True),
                match_probability=probability,
            )
            for pattern, probability in zip(
                self.patterns.tolist(), probabilities.tolist(), strict=True
            )
        ]
        schema = (
            "".join(f"{field} int, " for field in PATTERN_COLUMNS)
            + "match_probability double"
        )
        # Safe to broadcast: there are at most 327,680 patterns of nine small integers, and a few hundred in practice.
        return comparisons.join(
            literal_frame(comparisons.sparkSession, rows, schema).hint("broadcast"),
            list(PATTERN_COLUMNS),
        )

    def share_of_matches(self, field: str, level: int) -> float:
        """Return the m-probability: the probability of this agreement level on the field, given a match."""
        class_probs = self.levels[
            :_NUM_MATCH_CLASSES, COMPARISON_FIELDS.index(field), level
        ]
        return float(np.average(class_probs, weights=self.shares[:_NUM_MATCH_CLASSES]))

    def weight(self, field: str, level: int) -> float:
        """Return the match weight in bits, log2(m / u), where u is the probability of this level occurring by chance.

        Non-matching candidates would be a biased baseline, because blocking selected them for agreeing on some fields.
        """
        field_index = COMPARISON_FIELDS.index(field)
        u_probability = self.levels[
            ~_EXPECTED_AGREEMENT_MASK[:, field_index, 0], field_index, level
        ][0]
        return float(np.log2(self.share_of_matches(field, level) / u_probability))


def fit_match_model(comparisons: DataFrame) -> MatchModel:
    """Fit the model to pairs with `PATTERN_COLUMNS`. Only one count per pattern is collected to the driver."""
    rows = sorted(comparisons.groupBy(*PATTERN_COLUMNS).count().collect())
    pattern_counts = np.array(rows, dtype=np.int64).reshape(
        -1, len(PATTERN_COLUMNS) + 1
    )
    return fit_patterns(pattern_counts[:, :-1], pattern_counts[:, -1])


def fit_patterns(patterns: np.ndarray, pair_counts: np.ndarray) -> MatchModel:
    observed_levels, weights = _levels_and_weights(patterns)
    weighted_one_hot = np.eye(EQUAL + 1)[observed_levels] * weights[..., np.newaxis]
    expected_counts = np.zeros((len(patterns), len(_EXPECTED_AGREEMENT_MASK)))
    for _ in range(_MAX_ITERATIONS):
        level_counts = np.einsum("pc,pfl->cfl", expected_counts, weighted_one_hot)
        # Chance agreement is pooled across classes so that each class keeps its intended meaning.
        chance_counts = np.where(_EXPECTED_AGREEMENT_MASK, 0, level_counts).sum(
            axis=0
        ) + np.multiply(_PRIOR_PAIRS, _CHANCE_AGREEMENT_PRIOR)
        level_counts = np.where(
            _EXPECTED_AGREEMENT_MASK,
            level_counts + np.multiply(_PRIOR_PAIRS, _EXPECTED_AGREEMENT_PRIOR),
            chance_counts,
        )
        level_probs = level_counts / level_counts[..., DIFFERENT:].sum(
            axis=2, keepdims=True
        )
        level_probs[..., MISSING] = 1
        class_sizes = expected_counts.sum(axis=0) + _PRIOR_PAIRS
        model = MatchModel(patterns, class_sizes / class_sizes.sum(), level_probs)
        previous_counts = expected_counts
        expected_counts = pair_counts[:, np.newaxis] * model.memberships()
        if (
            np.abs(expected_counts - previous_counts).sum()
            <= _TOLERANCE * pair_counts.sum()
        ):
            break
    return model

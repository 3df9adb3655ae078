"""Boosted tree classifier for PII candidates.

The fitted trees are compiled to a SQL expression, so detection and redaction run as a single projection of built-in
functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    exists,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from forecourt.llm.expressions import null_to_empty
from forecourt.llm.findings import make_finding, redact_findings, resolve_findings
from forecourt.llm.frames import unique_column_name
from forecourt.llm.pii import boosting
from forecourt.llm.pii.candidates import KINDS, candidates
from forecourt.llm.pii.formats import RULES

# One in this many texts is held out of training for calibration.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """Fitted trees, linear calibration of their margin, and the redaction probability threshold for each PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, candidates_col: str) -> Column:
        log_odds = f"{self.slope!r}D * {boosting.margin_sql(self.trees, 'candidate.features')} + {self.intercept!r}D"
        return expr(
            f"transform({candidates_col}, candidate -> 1 / (1 + exp(-({log_odds}))))"
        )

    def threshold(self, kind: Column) -> Column:
        return create_map(
            *[lit(item) for entry in self.thresholds.items() for item in entry]
        )[kind]


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add `pii` (findings sorted by start offset, then kind) and `redacted_text`.

    Well-formed emails, IP addresses, card numbers and international phone numbers are always reported. A candidate is
    included, with its probability as the score, if it meets the threshold for its kind and is not contained in another
    finding. Candidates with the same span are deduplicated, keeping the highest probability.

    Null or empty text has no findings and is returned unchanged. Rows are scanned independently, without truncation and
    regardless of other columns, so duplicate rows get identical results and empty input produces empty output.
    """
    text = null_to_empty(text_col)
    candidates_col = unique_column_name(docs, "candidates")
    scored = zip_with(
        candidates_col,
        model.probabilities(candidates_col),
        lambda c, score: make_finding(c["kind"], c, score),
    )
    accepted = F.filter(
        scored, lambda finding: finding["score"] >= model.threshold(finding["kind"])
    )
    return (
        docs.withColumn(candidates_col, candidates(text))
        .withColumn(
            "pii",
            resolve_findings(
                concat(*[rule.findings(text) for rule in RULES], accepted), KINDS
            ),
        )
        .withColumn("redacted_text", redact_findings(col(text_col), col("pii")))
        .drop(candidates_col)
    )


def fit_pii_model(
    labelled_docs: DataFrame,
    *,
    max_candidates: int = 50_000,
    trees: int = 40,
    depth: int = 4,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Fit a model on `text` and `labels`, an array with the `kind`, `start` and `end` of every PII span in the text.

    max_candidates: maximum number of candidates sampled and collected to the driver for fitting.
    miss_cost: cost of a false negative relative to a false positive. Thresholds minimise total cost on held-out text.
    """

    def matches_candidate(label: Column) -> Column:
        return struct(*[label[field] for field in ("kind", "start", "end")]) == struct(
            "kind", "start", "end"
        )

    sample = (
        labelled_docs.select(
            "labels",
            xxhash64("text").alias("origin"),
            inline(candidates(null_to_empty("text"))),
        )
        .select(
            xxhash64("origin", "kind", "start").alias("draw"),
            "kind",
            "features",
            coalesce(exists("labels", matches_candidate), lit(False)),
            pmod("origin", lit(CALIBRATION_FOLDS)) == 0,
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("the labelled texts hold no candidate to learn from")
    _, kinds, features, labels, held_out = map(np.array, zip(*sample, strict=True))
    fitted_trees = boosting.fit_trees(
        features[~held_out], labels[~held_out], trees, depth
    )
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        boosting.margins(fitted_trees, features[held_out]),
    )
    slope, intercept = boosting.calibrate(margins, labels)
    scores = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_min_cost_threshold(
            scores[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return PiiModel(fitted_trees, slope, intercept, thresholds)


def _select_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = scores >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort([np.abs(thresholds - 1 / (1 + miss_cost)), costs])[0]]
    )

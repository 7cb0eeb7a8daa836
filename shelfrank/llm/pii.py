"""PII detection and redaction, applied to the corpus as a single projection of SQL functions.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
redacted. Looser patterns generate additional candidate spans. Boosted trees compiled to SQL score these
by format and context, and a calibrated threshold for each PII kind decides which to redact.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.boosting import BoostingParams, Forest, fit_forest
from shelfrank.llm.documents import unique_column_name
from shelfrank.llm.expressions import let, or_empty, prefix_scan, substrings
from shelfrank.llm.learning import MAX_LABELLED, LinearModel, calibrate, sigmoid
from shelfrank.llm.pii_candidates import (
    FEATURE_VECTOR,
    FEATURES,
    IS_VALID_SQL,
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_candidate_spans,
)
from shelfrank.operators.ordering import limit_ordered_rows

PII_BOOSTING = BoostingParams(trees=24, depth=5, learning_rate=0.5)

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
MISS_COST = 2.0

_CANDIDATE_THRESHOLDS = np.linspace(0.1, 0.9, 17)


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier. ``scaling`` maps forest scores to log odds; ``thresholds`` are probabilities by kind."""

    forest: Forest
    scaling: LinearModel
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated: DataFrame, max_labelled: int = MAX_LABELLED, miss_cost: float = MISS_COST
) -> PiiModel:
    """Fit on at most ``max_labelled`` candidates from ``text, spans``, labelling those in ``spans`` as positive.

    Two thirds are used to train the trees. The rest are held out to calibrate the scores and select each
    kind's threshold. With no candidates, the model detects only the well-formed spans.
    """
    match_sql = (
        "known.kind = span.kind AND known.start = span.start AND known.end = span.end"
    )
    candidates = annotated.select(
        "spans",
        F.explode_outer(find_candidate_spans(or_empty("text"), LOOSE_GENERATORS)).alias(
            "span"
        ),
    )
    examples = candidates.where("span IS NOT NULL").selectExpr(
        "xxhash64(span) AS draw",
        "span.kind",
        f"coalesce(exists(spans, known -> {match_sql}), false) AS label",
        f"{FEATURE_VECTOR} AS features",
    )
    rows = sorted(limit_ordered_rows(examples, max_labelled, "draw").collect())
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    labels = np.array([row.label for row in rows], float)
    kinds = np.array([row.kind for row in rows], str)
    held_out = np.arange(len(rows)) % 3 == 2

    forest = fit_forest(features[~held_out], labels[~held_out], params=PII_BOOSTING)
    scores = forest.logits(features)[:, None]
    scaling = calibrate(scores[held_out], labels[held_out])
    probabilities = sigmoid(scaling.logits(scores))
    kind_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], miss_cost)
        for kind, mask in kind_masks.items()
    }
    return PiiModel(forest, scaling, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the median of the thresholds that minimise the misclassification cost."""
    predictions = probabilities > _CANDIDATE_THRESHOLDS[:, None]
    costs = miss_cost * (~predictions @ labels) + predictions @ (1 - labels)
    return float(np.median(_CANDIDATE_THRESHOLDS[costs == costs.min()]))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the ``pii`` and ``redacted`` columns without a shuffle.

    ``pii`` is an array of ``kind, start, end, probability, is_base`` structs, sorted by start and kind.
    Offsets are in code points, with an exclusive end. Base (well-formed) spans are always kept; a predicted
    span is dropped if another contains it. ``redacted`` replaces each run of overlapping spans with a tag such
    as ``[PHONE]``. Rows are processed independently; null text yields no spans and an empty ``redacted``.
    """
    strict_col, loose_col, spans_col = (
        unique_column_name(docs, name) for name in ("base", "added", "spans")
    )
    text = or_empty("text")
    score_sql = model.forest.logit_sql([f"features[{i}]" for i in range(len(FEATURES))])
    log_odds_sql = (
        f"{model.scaling.weights[0]:.17e}D * ({score_sql}) + {model.scaling.bias:.17e}D"
    )
    probability_sql = f"transform(array({FEATURE_VECTOR}), features -> 1 / (1 + exp(-({log_odds_sql}))))[0]"
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {value}D" for kind, value in model.thresholds.items()
    )

    def scored_spans_sql(candidates: str, probability: str, is_base: bool) -> str:
        fields = f"span.kind AS kind, span.start AS start, span.end AS end, {probability} AS probability"
        return (
            f"transform({candidates}, span -> struct({fields}, {is_base} AS is_base))"
        )

    selected = F.concat(
        F.expr(
            scored_spans_sql(
                f"filter({strict_col}, span -> {IS_VALID_SQL})", "1D", True
            )
        ),
        F.expr(
            f"filter({scored_spans_sql(loose_col, probability_sql, False)}, span -> span.probability > CASE span.kind {threshold_cases} END)"
        ),
    )
    return (
        docs.withColumns(
            {
                strict_col: find_candidate_spans(text, STRICT_GENERATORS),
                loose_col: find_candidate_spans(text, LOOSE_GENERATORS),
            }
        )
        .withColumn(spans_col, _with_max_prior_end(selected))
        .withColumns(
            {
                "pii": _format_spans(F.col(spans_col)),
                "redacted": _redact_spans(text, F.col(spans_col)),
            }
        )
        .drop(strict_col, loose_col, spans_col)
    )


def _sort_spans(spans: Column, key_fn) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key.alias(f"key{i}") for i, key in enumerate(key_fn(span))),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _with_max_prior_end(spans: Column) -> Column:
    """Sort enclosing spans before nested ones and add ``reach``, the maximum end offset of all preceding spans."""

    def add_max_prior_end(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.array_prepend(sorted_spans["end"], F.lit(0).cast("long")), F.greatest
        )
        return let(
            max_ends,
            lambda ends: F.transform(
                sorted_spans, lambda span, i: span.withField("reach", F.get(ends, i))
            ),
        )

    return let(
        _sort_spans(
            spans, lambda s: (s["start"], -s["end"], ~s["is_base"], -s["probability"])
        ),
        add_max_prior_end,
    )


def _format_spans(spans: Column) -> Column:
    retained = F.filter(
        spans, lambda span: span["is_base"] | (span["end"] > span["reach"])
    )
    output_spans = F.transform(retained, lambda span: span.dropFields("reach"))
    return _sort_spans(
        output_spans,
        lambda span: (
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.cast("long").alias("end"))

    leading_spans = F.filter(spans, lambda span: span["start"] >= span["reach"])
    gaps = F.transform(
        leading_spans, lambda span: make_gap(span["reach"], span["start"])
    )
    unredacted = substrings(
        text,
        F.concat(gaps, F.array(make_gap(F.array_max(spans["end"]), F.length(text)))),
    )
    tags = F.transform(
        leading_spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    segments = F.zip_with(
        unredacted, tags, lambda segment, tag: F.concat_ws("", segment, tag)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)

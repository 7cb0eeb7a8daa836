"""Document quality filter that applies two fixed rules, then boosted trees over text statistics."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.boosting import BoostingParams, Forest, fit_forest
from shelfrank.llm.documents import with_struct_fields
from shelfrank.llm.learning import MAX_LABELLED, collect_labelled_sample, sigmoid
from shelfrank.llm.text_statistics import text_counts
from shelfrank.llm.texts import as_matrix, matrix_to_list_array, iter_text_chunks

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Labels are noisy, so require a higher split gain than would occur by chance.
QUALITY_BOOSTING = BoostingParams(trees=50, depth=4, min_leaf_rows=2, min_gain=4.0)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Feature(NamedTuple):
    """A count, optionally divided by ``per``, with a monotonic constraint: increasing (1), decreasing (-1) or none (0)."""

    count: str
    per: str | None
    monotone: int


FEATURES = (
    Feature("n_words", None, 1),
    Feature("word_chars", "n_words", 0),
    Feature("n_stop_words", "n_words", 1),
    Feature("n_closed_lines", "n_lines", 1),
    Feature("n_symbols", "n_words", -1),
    Feature("n_exclamations", "n_words", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_doubled_words", "n_words", -1),
)


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[count] / (np.maximum(counts[per], 1) if per else 1)
            for count, per, _ in FEATURES
        ]
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    params: BoostingParams = QUALITY_BOOSTING,
) -> Forest:
    """Fit boosted trees on at most ``max_labelled`` documents whose ``quality`` in ``labels`` is 0 or 1.

    With no labelled documents the model is neutral, so only the fixed rules reject rows.
    """

    @F.arrow_udf("array<double>")
    def extract_features(column: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.concatenate(
                [
                    feature_matrix(text_counts(texts))
                    for texts in iter_text_chunks(column)
                ]
            )
        )

    sample = collect_labelled_sample(
        docs.select("doc_id", "text"),
        extract_features("text"),
        labels,
        "quality",
        max_labelled,
    )
    monotone = [feature.monotone for feature in FEATURES]
    return fit_forest(
        as_matrix(sample["features"], len(FEATURES)),
        sample["label"].to_numpy(),
        monotone,
        params,
    )


def score_quality(docs: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``quality_score`` columns without a shuffle.

    A text fails the base rules if it has fewer than 50 words (including null or empty text), or if over half
    of its words are in repeated word trigrams. Any other text is kept if its predicted probability is at
    least ``threshold``. Each row is scored independently on its full text, regardless of its id.
    """
    return with_struct_fields(docs, _make_quality_scorer(model, threshold)("text"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, preserving the input schema."""
    return docs.where(_make_quality_scorer(model, threshold)("text")["kept"])


def _make_quality_scorer(model: Forest, threshold: float):
    counts_schema = ", ".join(f"{name} long" for name in REPORTED_COUNTS)

    @F.arrow_udf(
        f"{counts_schema}, base_failed boolean, kept boolean, quality_score double"
    )
    def score_texts(column: pa.Array) -> pa.Array:
        chunks = []
        for counts in map(text_counts, iter_text_chunks(column)):
            n_words = counts["n_words"]
            failed = (n_words < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
            )
            score = sigmoid(model.logits(feature_matrix(counts)))
            fields = {name: counts[name] for name in REPORTED_COUNTS}
            fields |= {
                "base_failed": failed,
                "kept": ~failed & (score >= threshold),
                "quality_score": score,
            }
            chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(chunks)

    return score_texts

"""Feature extraction for the two co-training views of a document, and the per-view classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.learning import LinearModel, calibrate, fit_sparse_logistic
from shelfrank.llm.text_statistics import text_counts
from shelfrank.llm.texts import Texts, Units, as_matrix, counts_to_offsets, chunk_bounds
from shelfrank.workspace import materialize

VIEWS = ("content", "metadata")

# Numeric features of each view, as (numerator, denominator) pairs of counts.
_RATIOS = {
    "content": (
        ("word_chars", "n_words"),
        ("n_stop_words", "n_words"),
        ("n_symbols", "n_words"),
        ("n_exclamations", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_doubled_words", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
    ),
    "metadata": (
        ("n_bytes", "pages"),
        ("n_lines", "pages"),
        ("n_bytes", "n_lines"),
        ("n_closed_lines", "n_lines"),
        ("n_dup_lines", "n_lines"),
    ),
}

_BUCKETS = 1 << 16
# G statistic threshold, high enough that almost no bucket exceeds it by chance.
_MIN_EVIDENCE = 20.0
_FOLDS = 4


def extract_view_features(
    docs: DataFrame, metadata_cols: tuple[str, ...] = ("source", "lang")
) -> DataFrame:
    """Materialize ``doc_id``, a tie-breaking hash ``draw`` and both views in one pass over the full texts.

    The content view has hashed words and style features. The metadata view has the hashed ``metadata_cols``,
    with null as its own category, plus page size and layout features. Returns one row per input row.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"]):
                chunk = batch[start:stop]
                texts = Texts(chunk["text"])
                counts = text_counts(texts) | {
                    "n_bytes": texts.sizes,
                    "pages": np.ones(len(chunk)),
                }
                metadata_tokens = Units(
                    as_matrix(chunk["facts"], len(metadata_cols)).ravel(),
                    np.full(len(chunk), len(metadata_cols)),
                )
                tokens = {
                    "content": Texts(chunk["text"], lower=True).words,
                    "metadata": metadata_tokens,
                }
                packed = {
                    name: _pack_features(tokens[name], _numeric_features(name, counts))
                    for name in VIEWS
                }
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "draw": chunk["draw"], **packed}
                )

    metadata_hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in metadata_cols)
    ).alias("facts")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("draw"),
        metadata_hashes,
        "text",
    )
    view_fields = ", ".join(
        f"{name} struct<tokens: binary, numbers: binary>" for name in VIEWS
    )
    return materialize(
        input_df.mapInArrow(featurize_batches, f"doc_id long, draw long, {view_fields}")
    )


def _numeric_features(view_name: str, counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.log1p(
        np.column_stack(
            [
                counts[numer] / np.maximum(counts[denom], 1)
                for numer, denom in _RATIOS[view_name]
            ]
        )
    )


def _pack_features(tokens: Units, numeric_features: np.ndarray) -> pa.StructArray:
    """Serialize token buckets and numeric features as binary to avoid per-element overhead in Spark."""
    buckets = Units(
        tokens.keys.astype(np.uint64) % np.uint64(_BUCKETS), tokens.counts
    ).distinct()
    columns = np.split(
        buckets.keys.astype("<u2"), counts_to_offsets(buckets.counts)[1:-1]
    ), numeric_features.astype("<f4")
    arrays = [
        pa.array([row.tobytes() for row in column], pa.binary()) for column in columns
    ]
    return pa.StructArray.from_arrays(arrays, ["tokens", "numbers"])


@dataclass(frozen=True)
class View:
    """One view of a batch of documents: a set of token buckets and a numeric feature vector per document."""

    tokens: Units
    numbers: np.ndarray

    @classmethod
    def read(cls, view_name: str, *columns: pa.Array | pa.ChunkedArray) -> "View":
        token_blobs, numeric_blobs = (
            [
                blob
                for column in columns
                for blob in pc.struct_field(column, field).to_pylist()
            ]
            for field in ("tokens", "numbers")
        )
        counts = np.array([len(blob) // 2 for blob in token_blobs], np.int64)
        matrix = np.frombuffer(b"".join(numeric_blobs), "<f4").reshape(
            -1, len(_RATIOS[view_name])
        )
        return cls(
            Units(np.frombuffer(b"".join(token_blobs), "<u2"), counts),
            matrix.astype(float),
        )

    def occurrences(self, bucket_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bucket of each token whose bucket is selected by ``bucket_mask``."""
        indices = np.flatnonzero(bucket_mask.take(self.tokens.keys))
        return (
            np.searchsorted(np.cumsum(self.tokens.counts), indices, side="right"),
            self.tokens.keys[indices],
        )


@dataclass(frozen=True)
class ViewClassifier:
    """Classifier that sums ``linear`` logits for numeric features and ``bucket_weights`` for token buckets."""

    bucket_weights: np.ndarray
    linear: LinearModel

    def logits(self, view: View) -> np.ndarray:
        rows, buckets = view.occurrences(self.bucket_weights != 0)
        return self.linear.logits(view.numbers) + np.bincount(
            rows, self.bucket_weights[buckets], len(view.numbers)
        )


def fit_view(
    view: View, labels: np.ndarray, n_labelled: int
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit a calibrated classifier and return it with out-of-fold logits for the first ``n_labelled`` rows.

    Those rows have ground-truth labels and are used for calibration. The rest are used only for training.
    """
    folds = np.where(
        np.arange(len(labels)) < n_labelled, np.arange(len(labels)) % _FOLDS, -1
    )
    oof_logits = np.zeros((len(labels), 1))
    for fold in range(_FOLDS):
        oof_logits[folds == fold, 0] = _fit_classifier(
            view, labels, folds != fold
        ).logits(view)[folds == fold]
    calibrator = calibrate(oof_logits[:n_labelled], labels[:n_labelled])
    model = _fit_classifier(view, labels, np.ones(len(labels), bool))
    linear = LinearModel(
        model.linear.weights * calibrator.weights[0],
        model.linear.bias * calibrator.weights[0] + calibrator.bias,
    )
    return ViewClassifier(
        model.bucket_weights * calibrator.weights[0], linear
    ), calibrator.logits(oof_logits[:n_labelled])


def _fit_classifier(
    view: View, labels: np.ndarray, train_mask: np.ndarray
) -> ViewClassifier:
    """Fit logistic regression on the numeric features and informative buckets of the rows in ``train_mask``."""
    bucket_weights = np.zeros(_BUCKETS)
    n_dense = view.numbers.shape[1]
    if not train_mask.any():
        return ViewClassifier(bucket_weights, LinearModel(np.zeros(n_dense), 0.0))
    bucket_mask = _select_informative_buckets(view.tokens, labels, train_mask)
    rows, buckets = view.occurrences(bucket_mask)
    in_train = train_mask[rows]
    sparse_indices = (np.cumsum(train_mask) - 1)[rows[in_train]], (
        np.cumsum(bucket_mask) - 1
    )[buckets[in_train]]
    model = fit_sparse_logistic(
        view.numbers[train_mask], sparse_indices, bucket_mask.sum(), labels[train_mask]
    )
    bucket_weights[bucket_mask] = model.weights[n_dense:]
    return ViewClassifier(
        bucket_weights, LinearModel(model.weights[:n_dense], model.bias)
    )


def _select_informative_buckets(
    tokens: Units, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of buckets whose relative frequency differs significantly between classes (G-test)."""
    class_masks = (
        np.repeat(train_mask & (labels == label), tokens.counts) for label in (0, 1)
    )
    observed = np.stack(
        [np.bincount(tokens.keys[mask], minlength=_BUCKETS) for mask in class_masks]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=0)
    return g_statistic >= _MIN_EVIDENCE

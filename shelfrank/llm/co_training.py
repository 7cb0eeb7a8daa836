"""Semi-supervised document classification with co-training (Blum and Mitchell, 1998).

One classifier uses a page's content, the other its metadata and layout. In each round both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the
other. The two calibrated views are then combined into one probability.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.learning import (
    MAX_LABELLED,
    LinearModel,
    calibrate,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
)
from shelfrank.llm.views import VIEWS, View, ViewClassifier, fit_view
from shelfrank.operators.ordering import top_per_group

# Per-task top rows are first merged in this many groups, so the final merge stays small on any cluster.
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class CoTrainingParams:
    """Co-training hyperparameters. Each view is fitted on at most ``max_labelled + rounds * per_round`` rows."""

    rounds: int = 3
    per_round: int = 300
    confidence: float = 0.95
    max_labelled: int = MAX_LABELLED


@dataclass(frozen=True)
class CoTrainedModel:
    """Per-view classifiers and their combiner. ``received`` counts the pseudo-labels in each view's final fit."""

    classifiers: Mapping[str, ViewClassifier]
    combiner: LinearModel
    received: Mapping[str, int]


def co_train(
    views: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    params: CoTrainingParams = CoTrainingParams(),
) -> CoTrainedModel:
    """Fit a model for the 0/1 column ``target`` of ``labels`` on the output of ``extract_view_features``.

    Pseudo-labels are reselected every round so that early mistakes can be corrected. Their quota grows
    each round and follows the class balance of the true labels. Calibration uses only out-of-fold
    predictions on true labels. With no labels, every probability is 0.5.
    """
    sample = collect_labelled_sample(
        views, F.struct(*VIEWS), labels, target, params.max_labelled
    )
    true_labels = sample["label"].to_numpy()
    labelled = sample.flatten()
    pseudo = {
        name: (labelled[f"features.{name}"][:0], true_labels[:0]) for name in VIEWS
    }
    for round_index in range(params.rounds + 1):
        classifiers, out_of_fold_logits = {}, []
        for name, (rows, pseudo_labels) in pseudo.items():
            view = View.read(name, labelled[f"features.{name}"], rows)
            classifiers[name], logits = fit_view(
                view, np.concatenate((true_labels, pseudo_labels)), len(true_labels)
            )
            out_of_fold_logits.append(logits)
        if round_index < params.rounds:
            total_quota = (round_index + 1) * params.per_round
            positive_quota = round(total_quota * sigmoid(prior_logit(true_labels)))
            quotas = (total_quota - positive_quota, positive_quota)
            pseudo = _exchange_pseudo_labels(
                views,
                sample["doc_id"].to_numpy(),
                classifiers,
                quotas,
                params.confidence,
            )
    pseudo_counts = {
        name: len(pseudo_labels) for name, (_, pseudo_labels) in pseudo.items()
    }
    return CoTrainedModel(
        classifiers,
        calibrate(np.column_stack(out_of_fold_logits), true_labels),
        pseudo_counts,
    )


def classify(views: DataFrame, models: Mapping[str, CoTrainedModel]) -> DataFrame:
    """Return ``doc_id`` and one struct of ``content, metadata, combined`` probabilities per model."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_views = {name: View.read(name, batch[name]) for name in VIEWS}
            columns = {"doc_id": batch["doc_id"]}
            for target, model in models.items():
                logits = np.column_stack(
                    [
                        model.classifiers[name].logits(batch_views[name])
                        for name in VIEWS
                    ]
                )
                probabilities = [
                    sigmoid(scores)
                    for scores in (*logits.T, model.combiner.logits(logits))
                ]
                columns[target] = pa.StructArray.from_arrays(
                    probabilities, [*VIEWS, "combined"]
                )
            yield pa.record_batch(columns)

    fields = ", ".join(
        f"{target} struct<content: double, metadata: double, combined: double>"
        for target in models
    )
    return views.mapInArrow(score_batches, f"doc_id long, {fields}")


def _exchange_pseudo_labels(
    views: DataFrame,
    labelled_ids: np.ndarray,
    classifiers: Mapping[str, ViewClassifier],
    quotas: tuple[int, int],
    min_confidence: float,
) -> dict[str, tuple[pa.ChunkedArray, np.ndarray]]:
    """For each view, return the other view's most confident rows and labels, up to ``quotas[label]`` per class."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                ~np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), labelled_ids)
            )
            for teacher, student in (VIEWS, VIEWS[::-1]):
                logits = (
                    classifiers[teacher]
                    .logits(View.read(teacher, batch[teacher]))
                    .round(9)
                )
                for label, margin in enumerate((-logits, logits)):
                    top_k = np.lexsort((batch["draw"].to_numpy(), -margin))[
                        : quotas[label]
                    ]
                    top_k = top_k[sigmoid(margin[top_k]) >= min_confidence]
                    constant_columns = {
                        "pupil": pa.repeat(student, len(top_k)),
                        "label": np.full(len(top_k), label),
                    }
                    data_columns = {
                        "draw": batch["draw"].take(top_k),
                        "view": batch[student].take(top_k),
                    }
                    yield pa.record_batch(
                        {**constant_columns, "margin": margin[top_k], **data_columns}
                    )

    schema = "pupil string, label long, margin double, draw long, view struct<tokens: binary, numbers: binary>"
    candidates = views.mapInArrow(select_candidates, schema).withColumn(
        "lot", F.spark_partition_id() % _MERGE_GROUPS
    )
    for group_keys in ("pupil, label, lot", "pupil, label"):
        candidates = top_per_group(
            candidates, group_keys, "margin DESC, draw", max(quotas)
        )
    selected = (
        candidates.where(f"rank <= if(label = 0, {quotas[0]}, {quotas[1]})")
        .toArrow()
        .sort_by("draw")
    )
    rows_by_view = {
        name: selected.filter(selected["pupil"].to_numpy() == name) for name in VIEWS
    }
    return {
        name: (rows["view"], rows["label"].to_numpy())
        for name, rows in rows_by_view.items()
    }

"""Co-trained document classifiers (Blum and Mitchell, COLT 1998) and the quality filter built on them.

One classifier uses text content and the other page metadata (see ``quality_views``). In each round both score
every document, and each one's confident predictions on unlabelled documents become pseudo-labels for the other.
Both are calibrated out of fold on ground-truth labels and combined by a final logistic regression.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from filmloom.llm.arrays import lengths_to_offsets, list_array, sigmoid
from filmloom.llm.frames import first_per_key
from filmloom.llm.logistic import FeatureSets, SparseModel, fit_dense, fit_sparse
from filmloom.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
)
from filmloom.llm.tasks import Columns, map_partitions, with_text_columns
from filmloom.llm.texts import Texts
from filmloom.sources.scratch import materialize

VIEWS = ("content", "metadata")
CLASSES, FOLDS = 2, 3
# The teacher (label source) for ground-truth labels. For a pseudo-label, it is the view that predicted it.
ANNOTATOR = "annotator"


def _build_views(texts: Texts, fields: pa.ListArray) -> list[FeatureSets]:
    return [extract_content_features(texts), extract_metadata_features(texts, fields)]


def _hash_fields(fields: Sequence[str]) -> Column:
    return array(
        *(xxhash64(lit(name), col(name).cast("string")) for name in fields)
    ).cast("array<long>")


@dataclass(frozen=True)
class Classifier:
    """A classifier for one target, with a model, calibration (slope and bias) and pseudo-label count per view."""

    models: Sequence[SparseModel]
    calibrations: np.ndarray
    combination: np.ndarray
    pseudo_labels: Mapping[str, int]

    def probabilities(self, views: Sequence[FeatureSets]) -> np.ndarray:
        """Return one row of probabilities per view, followed by a row for the combined prediction."""
        logits = np.array(
            [
                model.logits(feature_sets)
                for model, feature_sets in zip(self.models, views)
            ]
        )
        calibrated = logits * self.calibrations[:, :1] + self.calibrations[:, 1:]
        return sigmoid(
            np.vstack(
                [calibrated, self.combination[:-1] @ calibrated + self.combination[-1]]
            )
        )


@dataclass(frozen=True)
class CoTrainedModel:
    """One classifier per target, and the metadata ``fields`` they use."""

    classifiers: Mapping[str, Classifier]
    fields: Sequence[str]

    def _names(self) -> list[str]:
        return [
            f"{target}_{suffix}"
            for target in self.classifiers
            for suffix in (*VIEWS, "score")
        ]

    def _score(self, texts: Texts, fields: pa.ListArray) -> Columns:
        views = _build_views(texts, fields)
        return dict(
            zip(
                self._names(),
                np.vstack(
                    [clf.probabilities(views) for clf in self.classifiers.values()]
                ),
            )
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add probability columns for each target: ``TARGET_content``, ``TARGET_metadata`` and ``TARGET_score``."""
        schema = ", ".join(f"{name} double" for name in self._names())
        return with_text_columns(
            docs, self._score, schema, text, _hash_fields(self.fields)
        )


def _extract_features(texts: Texts, fields: pa.ListArray) -> Columns:
    return {
        name: list_array(view.sizes, view.features)
        for name, view in zip(VIEWS, _build_views(texts, fields))
    }


def _build_training_examples(
    pages: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Materialize both feature views for up to ``max_docs`` pages, joined to their ``labels`` on ``id``."""
    labels_by_id = labels.groupBy("id").agg(
        collect_set(struct("target", "teacher", "label")).alias("lessons")
    )
    labels_by_id = materialize(
        labels_by_id.orderBy(xxhash64("id")).limit(max_docs), "lessons"
    )
    pages = pages.join(broadcast(labels_by_id), "id").withColumn(
        "digest", xxhash64("text")
    )
    pages = first_per_key(pages, "id", [col("digest"), col("fields")])
    featurized = with_text_columns(
        pages,
        _extract_features,
        "content array<int>, metadata array<int>",
        "text",
        col("fields"),
    )
    return materialize(featurized.drop("text", "fields"), "examples")


def _group_labels_by_teacher(
    examples: pa.Table, target: str
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return row indices and labels per teacher, deduplicated by text. Ground truth overrides pseudo-labels."""
    by_teacher = {teacher: {} for teacher in (ANNOTATOR, *VIEWS)}
    digests, ids, label_records = (
        examples[name].to_pylist() for name in ("digest", "id", "lessons")
    )
    for digest, _, row in sorted(zip(digests, ids, range(len(examples)))):
        for record in (
            record for record in label_records[row] if record["target"] == target
        ):
            by_teacher[record["teacher"]].setdefault(digest, (row, record["label"]))
    for view in VIEWS:
        by_teacher[view] = {
            key: pair
            for key, pair in by_teacher[view].items()
            if key not in by_teacher[ANNOTATOR]
        }
    pair_arrays = {
        teacher: np.array(list(by_digest.values()), np.int64).reshape(-1, 2)
        for teacher, by_digest in by_teacher.items()
    }
    return {
        teacher: (pairs[:, 0], pairs[:, 1].astype(bool))
        for teacher, pairs in pair_arrays.items()
    }


def _fit_classifier(examples: pa.Table, target: str) -> Classifier:
    """Fit each view on ground truth plus the other view's pseudo-labels, and calibrate it on out-of-fold logits."""
    labels_by_teacher = _group_labels_by_teacher(examples, target)
    rows, labels = labels_by_teacher[ANNOTATOR]
    models = []
    calibrations = []
    calibrated = []
    pseudo_label_counts = {}
    for view, teacher in zip(VIEWS, reversed(VIEWS)):
        sizes = pc.list_value_length(examples[view])
        features = pc.list_flatten(examples[view])
        feature_sets = FeatureSets(
            lengths_to_offsets(sizes.to_numpy()), features.to_numpy()
        )
        pseudo_rows, pseudo_labels = labels_by_teacher[teacher]
        oof_logits, fold_models = np.zeros(len(rows)), []
        for fold in range(FOLDS):
            train_mask = np.arange(len(rows)) % FOLDS != fold
            fold_models.append(
                fit_sparse(
                    feature_sets,
                    np.append(rows[train_mask], pseudo_rows),
                    np.append(labels[train_mask], pseudo_labels),
                )
            )
            oof_logits[~train_mask] = fold_models[-1].logits(
                feature_sets, rows[~train_mask]
            )
        slope, bias = fit_dense(oof_logits, labels, prior=np.array([1.0, 0.0]))
        models.append(SparseModel.mean(fold_models))
        calibrations.append((slope, bias))
        calibrated.append(slope * oof_logits + bias)
        pseudo_label_counts[view] = len(pseudo_rows)
    ensemble_weights = fit_dense(
        np.transpose(calibrated), labels, prior=np.array([0.5, 0.5, 0.0])
    )
    return Classifier(
        models, np.array(calibrations), ensemble_weights, pseudo_label_counts
    )


def _fit_classifiers(
    examples: DataFrame, targets: Sequence[str], fields: Sequence[str]
) -> CoTrainedModel:
    """Fit on the bounded-size sample in a single task, collecting only the fitted weights to the driver."""
    schema = to_arrow_schema(examples.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_list = list(batches)
        sample = (
            pa.Table.from_batches(batch_list) if batch_list else schema.empty_table()
        )
        yield {
            "classifiers": [
                pickle.dumps(
                    {target: _fit_classifier(sample, target) for target in targets}
                )
            ]
        }

    (result_row,) = map_partitions(
        examples.coalesce(1), fit_partition, "classifiers binary"
    ).collect()
    return CoTrainedModel(pickle.loads(result_row.classifiers), fields)


def _build_label_struct(target: str, teacher: str, label: Column) -> Column:
    return struct(
        lit(target).alias("target"), lit(teacher).alias("teacher"), label.alias("label")
    )


def _sample_per_group(
    labels: DataFrame, rows_per_group: int, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return a seeded stratified sample of about ``rows_per_group`` rows per group. Assumes few groups."""
    labels = materialize(
        labels.where(col("id").isNotNull() & col("label").isNotNull()).distinct(),
        "lessons",
    )
    with_counts = labels.join(
        broadcast(labels.groupBy(*group_cols).count()), list(group_cols)
    )
    return with_counts.where(
        shiftrightunsigned(xxhash64("id", lit(seed)), 1) / 2.0**63 * col("count")
        < rows_per_group
    )


def _aggregate_true_labels(
    labels: DataFrame, key: str, targets: Sequence[str]
) -> DataFrame:
    means = [avg(col(target).cast("double")) for target in targets]
    votes = [
        _build_label_struct(target, ANNOTATOR, when(mean != 0.5, mean > 0.5))
        for target, mean in zip(targets, means)
    ]
    return (
        labels.groupBy(col(key).alias("id"))
        .agg(array(*votes).alias("votes"))
        .select("id", inline("votes"))
    )


def _select_pseudo_labels(
    scored: DataFrame, key: str, targets: Sequence[str], confidence: float
) -> DataFrame:
    """Use each view's confident predictions as pseudo-labels, unless the other view confidently disagrees."""

    def predict_label(target: str, view: str) -> Column:
        probability = col(f"{target}_{view}")
        return when(probability >= confidence, True).when(
            probability <= 1 - confidence, False
        )

    label_structs = [
        _build_label_struct(
            target,
            view,
            when(
                ~predict_label(target, other_view).eqNullSafe(
                    ~predict_label(target, view)
                ),
                predict_label(target, view),
            ),
        )
        for target in targets
        for view, other_view in zip(VIEWS, reversed(VIEWS))
    ]
    return scored.select(col(key).alias("id"), inline(array(*label_structs)))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    *,
    key: str = "doc_id",
    text: str = "text",
    fields: Sequence[str] = ("source", "lang"),
    rounds: int = 2,
    confidence: float = 0.98,
    max_labelled: int = 20_000,
    pseudo_labels: int = 400,
) -> CoTrainedModel:
    """Train one classifier per target. ``labels`` must contain ``key`` and a 0/1 column for each of ``targets``.

    Training uses a sample of at most ``max_labelled`` labelled documents. Each round scores all unlabelled
    documents and adds about ``pseudo_labels`` per target, view and class, capped at twice the expected total.

    Null labels and labels with no matching document are ignored. Duplicate labels are resolved by majority vote,
    and ties are left unlabelled. Null text is treated as empty, and null is a regular value in a metadata field.
    Rows with a null key are scored but not used for training. With no labels, every probability is 0.5.
    """
    true_labels = _aggregate_true_labels(labels, key, targets).where(
        col("label").isNotNull()
    )
    matched_labels = true_labels.join(
        docs.select(col(key).alias("id")).distinct(), "id", "left_semi"
    )
    pages = docs.select(key, col(text).cast("string"), _hash_fields(fields)).toDF(
        "id", "text", "fields"
    )
    examples = _build_training_examples(
        pages,
        _sample_per_group(matched_labels, max_labelled, ["target"], seed=0),
        max_labelled,
    )
    model = _fit_classifiers(examples, targets, fields)
    for round_num in range(1, rounds + 1):
        candidates = _select_pseudo_labels(
            model.score(docs, text), key, targets, confidence
        ).distinct()
        unlabelled = candidates.join(true_labels, ["id", "target"], "left_anti")
        sampled_labels = _sample_per_group(
            unlabelled, pseudo_labels, ["target", "teacher", "label"], seed=round_num
        )
        expected_count = pseudo_labels * len(targets) * len(VIEWS) * CLASSES
        examples = examples.unionByName(
            _build_training_examples(pages, sampled_labels, 2 * expected_count)
        )
        model = _fit_classifiers(examples, targets, fields)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Add co-trained ``quality`` and ``toxic`` scores and a boolean ``keep`` column to ``docs``.

    A document is rejected if its probability of being low quality, or of being toxic, exceeds 0.5. Existing columns
    of the same name are overwritten. All rows are scored, including duplicates, and empty input returns no rows.
    """
    scored = co_train(docs, labels, ["quality", "toxic"], text=text, **options).score(
        docs, text
    )
    return scored.withColumn(
        "keep", (col("quality_score") >= 0.5) & (col("toxic_score") <= 0.5)
    )

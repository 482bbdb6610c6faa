"""Classifiers over sparse features: a factorisation machine, which at rank 0 is a linear model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.llm.arrays import RaggedArray
from routeflow.llm.batches import with_arrow_columns

_FEATURES_SCHEMA = "feature_ids array<int>, feature_values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors: feature ``ids``, unique within each row, and their ``values``."""

    ids: RaggedArray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        values = RaggedArray.from_arrow(table["feature_values"]).values
        return cls(RaggedArray.from_arrow(table["feature_ids"]), values)

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        return self.ids.to_arrow(), self.ids.holding(self.values).to_arrow()

    def take(self, rows: np.ndarray) -> SparseRows:
        return SparseRows(
            self.ids.take(rows), self.ids.holding(self.values).take(rows).values
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, linear weights and factorised pairwise feature interactions.

    See Rendle, "Factorization machines" (2010).
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        n_steps: int,
        batch_size: int,
        learning_rate: float,
    ) -> FactorizationMachine:
        """Use Adam to minimise the mean log loss on labels in [0, 1], plus an L2 term: each
        feature's squared parameters times half its penalty. With no rows, every probability is 0.5.
        """
        rng = np.random.default_rng(0)
        n_features = len(penalties)
        factors = rng.normal(0, 0.01 if len(labels) else 0, (rank, n_features))
        parameters = [
            p.astype(np.float32) for p in (np.zeros(1), np.zeros(n_features), factors)
        ]
        model = cls(*parameters)
        moments = [np.zeros((2, *p.shape)) for p in parameters]
        for step in range(1, n_steps + 1) if len(labels) else ():
            batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
            grads = model.gradients(rows.take(batch), labels[batch], penalties)
            step_size = learning_rate * (1 - (step - 1) / n_steps)
            step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for parameter, grad, (mean, mean_sq) in zip(
                parameters, grads, moments, strict=True
            ):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.001 * (grad**2 - mean_sq)
                parameter -= step_size * mean / (np.sqrt(mean_sq) + 1e-6)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.logits(rows))

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, penalties: np.ndarray
    ) -> tuple:
        """Return the gradients of the ``fit`` objective for the bias, weights and factors."""
        logits, sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        ids = rows.ids.values.astype(np.intp)
        row_indices = rows.ids.owners
        weighted_errors = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(ids, values, len(self.weights))

        factor_grads = self.factors * (
            penalties - sum_by_feature(weighted_errors * rows.values)
        )
        for grad, row_sums in zip(factor_grads, sums, strict=True):
            grad += sum_by_feature(weighted_errors * row_sums[row_indices])
        return (
            errors.sum(),
            sum_by_feature(weighted_errors) + penalties * self.weights,
            factor_grads,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return logits and factor sums. Interactions equal (squared sum - sum of squares) / 2."""
        ids = rows.ids.values.astype(np.intp)
        x = rows.values
        sums = [rows.ids.sums(factor.take(ids) * x) for factor in self.factors]
        squares = rows.ids.sums((self.factors**2).sum(axis=0).take(ids) * x**2)
        linear = self.bias.astype(float) + rows.ids.sums(self.weights.take(ids) * x)
        return linear + (sum(total**2 for total in sums) - squares) / 2, sums


def collect_examples(
    sample: DataFrame, featurize: Callable[..., SparseRows], *inputs: Column
) -> tuple[SparseRows, np.ndarray]:
    """Extract a bounded sample's features on the executors and collect them with their ``label``.

    Rows are deduplicated and sorted by ``doc_id``, so training does not depend on partitioning.
    """
    sample = with_arrow_columns(
        sample, lambda *arrays: featurize(*arrays).to_arrow(), _FEATURES_SCHEMA, *inputs
    )
    example = F.min(F.struct("feature_ids", "feature_values", "label")).alias("example")
    examples = (
        sample.groupBy("doc_id").agg(example).select("doc_id", "example.*").toArrow()
    )
    order = np.argsort(examples["doc_id"].to_numpy())
    rows = SparseRows.from_arrow(examples).take(order)
    pa.default_memory_pool().release_unused()
    return rows, examples["label"].to_numpy()[order]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

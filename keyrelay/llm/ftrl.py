"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL).

Uses the FTRL-Proximal update (McMahan et al., "Ad click prediction: a view from the trenches",
2013). Each shard of examples trains from the same starting state, and the states are averaged after
every epoch (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", 2010). Only that state, bounded by features times classes, is collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with ``l1`` and ``l2`` regularisation.

    The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``.

        Weights are exactly zero wherever ``|z| <= l1``.
        """
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, examples: DataFrame, shape: tuple[int, int]) -> np.ndarray:
        """Fit weights of ``shape`` (features, classes) to a materialized table of sparse examples.

        ``examples`` has columns ``shard``, ``draw`` (the sort order within a shard), ``label``,
        ``features`` and ``values``.
        """
        num_shards = examples.select("shard").distinct().count()
        state = np.zeros((2, *shape), np.float32)
        for _ in range(self.passes if num_shards else 0):
            deltas = self._one_pass(examples.repartition(num_shards, "shard"), state)
            sums = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            state.flat[sums["cell"].to_numpy()] += (
                sums["change"].to_numpy() / num_shards
            )
        return self.weights(*state)

    def _one_pass(self, examples: DataFrame, state: np.ndarray) -> DataFrame:
        shape = state.shape
        nonzero_indices = np.flatnonzero(state)
        initial_values = state.flat[nonzero_indices]

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = np.zeros(shape, np.float32)
            local_state.flat[nonzero_indices] = initial_values
            shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
            for label, features, values in zip(
                shard["label"], shard["features"], shard["values"]
            ):
                example = (
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
                self._update(*local_state, *example)
            local_state.flat[nonzero_indices] -= initial_values
            changed_indices = np.flatnonzero(local_state)
            return pa.table(
                {"cell": changed_indices, "change": local_state.flat[changed_indices]}
            )

        return examples.groupBy("shard").applyInArrow(
            train_shard, "cell long, change float"
        )

    def _update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        old_z = z.take(features, axis=0)
        old_n = n.take(features, axis=0)
        weights = self.weights(old_z, old_n)
        error = np.exp(log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        n[features] = new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimizing cross-entropy on held-out logits, or 1 if there are none.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on a small
    validation set with no errors.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    return float(
        min(_TEMPERATURES, key=lambda t: -(targets * log_softmax(logits / t)).sum())
    )

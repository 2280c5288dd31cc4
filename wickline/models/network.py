"""Small ReLU regression networks, one per series, trained with Adam on squared error.

Every series is trained for the same number of epochs, with one full-batch gradient step per epoch.

Spark standardises the rows, aggregates those with identical inputs into one weighted point, and hashes the points
into blocks. Each block's gradient is quantised to integers, so the sum over blocks is independent of order. A series
with few blocks runs all its epochs in one task. The blocks of a larger series stay distributed across the cluster, and
each epoch is a Spark job. Both paths produce bit-identical networks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.models.fitted import (
    FittedModels,
    Records,
    to_matrix,
    apply_per_group,
    apply_per_partition,
    spread,
)
from wickline.models.scaling import compute_moments, z_score_expressions
from wickline.models.selection import NUM_FOLDS
from wickline.operators.diagnostics import regression_metrics
from wickline.operators.joins import lookup_join
from wickline.operators.layout import SALT_COLUMN, LayoutOrKeys, Layout
from wickline.operators.rows import union_all
from wickline.schemas import extend_schema
from wickline.scratch import materialize

# Candidate hidden layer sizes for the architecture search, smallest first.
ARCHITECTURES = ("4,4,4", "8,7,4", "10,8,5", "20,13,10")

# Decay rates of Adam's first and second moments (beta1, beta2), and the number of learning rate warm-up steps.
MOMENTUM_DECAY = 0.9
ENERGY_DECAY = 0.99
WARM_UP_STEPS = 10

# Fixed-point scale: gradients are multiplied by this and rounded to integers before they are summed.
GRADIENT_SCALE = 2**16

_NO_FOLD = -1
# The networks for one series and architecture, one per held-out fold, are stacked and trained together.
_STATE_SCHEMA = "folds array<int>, state array<float>"


def _layer_sizes(num_inputs: int, layers: str) -> list[int]:
    return [num_inputs, *map(int, layers.split(",")), 1]


def _unflatten_weights(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split stacked weight vectors into one view per layer, with shape (networks, inputs + 1, outputs) and the bias last."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(sizes)]
    flat_layers = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]]), axis=1
    )
    return [
        layer.reshape(len(weights), *shape) for layer, shape in zip(flat_layers, shapes)
    ]


class _Backpropagation:
    """Computes gradients of stacked networks on up to `max_points` points, reusing buffers across blocks and epochs.

    The layers are so narrow that handling biases separately would cost more than the matrix multiplications. The
    inputs of each hidden layer therefore end in a column of ones, which folds the bias into the multiplication.
    """

    def __init__(self, layers: Sequence[np.ndarray], max_points: int) -> None:
        *self.hidden, self.last = layers
        widths = [
            *(layer.shape[1] for layer in self.hidden[1:]),
            self.last.shape[1] - 1,
        ]
        self.values = [
            np.ones((len(self.last), max_points, width), np.float32) for width in widths
        ]
        self.errors = [np.empty_like(activations) for activations in self.values]
        self.zeros = [np.zeros_like(activations[0]) for activations in self.values]

    def gradient(
        self, x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return a flat gradient per network. `x` ends in a column of ones; `sample_weights` has shape (networks, points)."""
        inputs, num_points = [x], len(x)
        for layer, activations, zeros in zip(self.hidden, self.values, self.zeros):
            activations = activations[:, :num_points]
            np.matmul(inputs[-1], layer, out=activations[:, :, : layer.shape[2]])
            inputs.append(np.maximum(activations, zeros[:num_points], out=activations))
        error = (
            inputs[-1] @ self.last[:, :-1] + self.last[:, -1:] - y[:, None]
        ) * sample_weights[:, :, None]
        gradients = [np.einsum("npo->no", error), inputs[-1].mT @ error]
        upstream_grad = np.einsum(
            "np,ni->npi",
            error[:, :, 0],
            self.last[:, :-1, 0],
            out=self.errors[-1][:, :num_points],
        )
        for depth, layer in reversed(list(enumerate(self.hidden))):
            upstream_grad *= inputs[depth + 1] > 0
            error = upstream_grad[:, :, : layer.shape[2]]
            gradients.append(inputs[depth].mT @ error)
            if depth:
                upstream_grad = np.matmul(
                    error, layer.mT.copy(), out=self.errors[depth - 1][:, :num_points]
                )
        return np.concatenate(
            [grad.reshape(len(sample_weights), -1) for grad in reversed(gradients)],
            axis=1,
        )


def _forward_pass(network: dict, inputs: np.ndarray) -> np.ndarray:
    """Predict with a stored network. Sums term by term because matrix multiplication can round identical rows differently."""
    means = np.array(network["means"])
    deviations = np.array(network["deviations"], float)
    activations = (inputs - means[:-1]) / np.nan_to_num(deviations[:-1], nan=np.inf)
    layers = _unflatten_weights(
        np.array([network["weights"]]), _layer_sizes(inputs.shape[1], network["layers"])
    )
    for depth, (layer,) in enumerate(layers):
        activations = np.maximum(activations, 0) if depth else activations
        activations = sum(
            (
                activation[:, None] * weights
                for activation, weights in zip(activations.T, layer)
            ),
            layer[-1],
        )
    return activations[:, 0] * np.nan_to_num(deviations[-1]) + means[-1]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and the Adam update (Kingma and Ba 2015). The state holds the weights and both moment estimates.

    A series with more than `task_blocks` blocks may be distributed across tasks, which does not affect the result.
    """

    passes: int = 200
    learning_rate: float = 0.03
    block_rows: int = 1024
    task_blocks: int = 256
    seed: int = 0

    def first_state(self, sizes: Sequence[int], num_networks: int) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        layers = [
            np.append(
                rng.normal(0, math.sqrt(1 / n_in), n_in * n_out), np.full(n_out, 0.1)
            )
            for n_in, n_out in pairwise(sizes)
        ]
        state = np.zeros((3, num_networks, sum(map(len, layers))), np.float32)
        state[0] = np.concatenate(layers)
        return state

    def step(self, state: np.ndarray, gradient_sum: np.ndarray, epoch: int) -> None:
        """Apply the Adam update for `epoch` (1-based) in place. The learning rate warms up, then decays over the second half."""
        (weights, first_moment, second_moment), gradient = state, (
            gradient_sum / GRADIENT_SCALE
        ).astype(np.float32)
        first_moment += (1 - MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - ENERGY_DECAY) * (gradient * gradient - second_moment)
        rate = self.learning_rate * min(
            1, 2 * (1 - (epoch - 1) / self.passes), epoch / WARM_UP_STEPS
        )
        bias_corrected_rate = (
            rate * math.sqrt(1 - ENERGY_DECAY**epoch) / (1 - MOMENTUM_DECAY**epoch)
        )
        weights -= bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


class _TrainingBlock:
    """A block of training points, each packed as its inputs, label, fold and row count."""

    def __init__(
        self, points: np.ndarray, sizes: Sequence[int], folds: Sequence[int]
    ) -> None:
        points = points.reshape(-1, sizes[0] + 3)
        self.x = np.column_stack((points[:, :-3], np.ones(len(points), points.dtype)))
        self.y, fold_ids, row_counts = points[:, -3:].T.copy()
        self.shares = row_counts * (fold_ids != np.array(folds)[:, None])

    def gradient(self, backprop: _Backpropagation) -> np.ndarray:
        return np.rint(
            backprop.gradient(self.x, self.y, self.shares) * GRADIENT_SCALE
        ).astype(np.int64)


@dataclass(frozen=True)
class _GradientDescent:
    """Executor-side training logic, applied to rows that pair a block with a stack of networks."""

    training: TrainingConfig
    inputs: int

    def _state(self, stack: dict) -> tuple[np.ndarray, list[int]]:
        sizes = _layer_sizes(self.inputs, stack["layers"])
        num_networks = len(stack["folds"])
        if not len(stack["state"]):
            return self.training.first_state(sizes, num_networks), sizes
        return np.array(stack["state"], np.float32).reshape(3, num_networks, -1), sizes

    def all_passes(self, group: pa.Table) -> Iterator[dict]:
        (stack,) = group.drop_columns("points").slice(0, 1).to_pylist()
        state, sizes = self._state(stack)
        blocks = [
            _TrainingBlock(points.values.to_numpy(), sizes, stack["folds"])
            for points in group["points"]
        ]
        backprop = _Backpropagation(
            _unflatten_weights(state[0], sizes), max(len(block.y) for block in blocks)
        )
        for epoch in range(1, self.training.passes + 1):
            self.training.step(
                state, sum(block.gradient(backprop) for block in blocks), epoch
            )
        yield stack | {"state": state.ravel()}

    def sum_gradients(self, rows: Records) -> Records:
        partial_sums = {}
        for row in rows:
            state, sizes = self._state(row)
            block = _TrainingBlock(row["points"], sizes, row["folds"])
            gradient = block.gradient(
                _Backpropagation(_unflatten_weights(state[0], sizes), len(block.y))
            )
            stack = {
                "key": row["key"],
                "layers": row["layers"],
                "folds": row["folds"].copy(),
                "state": state.ravel(),
            }
            total = partial_sums.setdefault(
                (*row["key"].values(), row["layers"]), stack | {"gradient": 0}
            )
            total["gradient"] += gradient.ravel()
        yield from partial_sums.values()

    def one_pass(self, epoch: int, partial_sums: pa.Table) -> Iterator[dict]:
        (stack,) = partial_sums.drop_columns("gradient").slice(0, 1).to_pylist()
        state, _ = self._state(stack)
        gradient = sum(
            partial_sum.values.to_numpy() for partial_sum in partial_sums["gradient"]
        )
        self.training.step(state, gradient.reshape(state[0].shape), epoch)
        yield stack | {"state": state.ravel()}


@dataclass(frozen=True)
class NetworkModels(FittedModels):
    """Per-series networks. Each row holds `layers`, the flattened `weights`, and the training `means` and `deviations` (label last)."""

    def predict(self, df: DataFrame, by: LayoutOrKeys | None = None) -> DataFrame:
        """Add `layers` and `predicted`, which is null if any feature is null. Series without a network are dropped.

        Identical features give bit-identical predictions, so rules that compare predictions see no spurious increases.
        """
        features, columns = self.features, df.columns

        def score_shard(shard: pa.Table, networks: pa.Table) -> pa.Table:
            chunks = np.array_split(
                to_matrix(shard, features), 1 + shard.num_rows // 2000
            )
            predictions = [
                _forward_pass(network, chunk)
                for network in networks.to_pylist()
                for chunk in chunks
            ]
            network_indices, row_indices = np.indices(
                [networks.num_rows, shard.num_rows]
            ).reshape(2, -1)
            scored = (
                shard.select(columns)
                .take(row_indices)
                .append_column("layers", networks["layers"].take(network_indices))
            )
            return scored.append_column(
                "predicted",
                pa.array(np.concatenate([[], *predictions]), from_pandas=True),
            )

        schema = extend_schema(df, {"layers": "string", "predicted": "double"})
        layout = Layout.of(df, by or self.keys)
        shard_keys = [*layout.keys, SALT_COLUMN]
        salted_dfs = layout.salted(df), layout.replicated(self.table)
        left, right = (
            spread(salted_df, shard_keys).groupBy(*shard_keys)
            for salted_df in salted_dfs
        )
        return left.cogroup(right).applyInArrow(score_shard, schema)


class Trainer:
    """Prepares the training data of every series once, for reuse across fits.

    A zero-based `fold` column is required only for `search`.
    """

    def __init__(
        self,
        train: DataFrame,
        by: LayoutOrKeys,
        features: Sequence[str],
        label: str = "label",
        training: TrainingConfig = TrainingConfig(),
    ):
        self.layout = Layout.of(train, by)
        self.features = list(features)
        self.label = label
        self.training = training
        self.keys = list(self.layout.keys)
        columns = [*features, label]
        fold = F.col("fold") if "fold" in train.columns else F.lit(0).alias("fold")
        self.rows = train.select(*self.keys, fold, *columns).dropna(subset=columns)
        self.scales = materialize(
            compute_moments(self.rows, self.keys, columns), "network-scales"
        )

        grouped = self.rows.groupBy(*self.keys, "fold", *features)
        weighted_df = self.layout.attach(
            grouped.agg(F.avg(label).alias(label), F.count("*").alias("_rows")),
            self.scales,
        )
        # Casting to single precision masks rounding differences from Spark's summation order, so reruns are reproducible.
        point_sql = ", ".join(
            f"float(coalesce({expr}, 0))"
            for expr in (*z_score_expressions(columns), "fold", "_rows")
        )
        block_id = F.pmod(
            F.xxhash64(*features, "fold"), F.ceil(F.col("n") / training.block_rows)
        ).alias("_block")
        points = F.expr(
            f"flatten(sort_array(collect_list(array({point_sql})))) AS points"
        )
        blocks_df = weighted_df.groupBy(*self.keys, block_id).agg(points)
        self.blocks, self.tasks = blocks_df.drop("_block"), Layout.bounded(
            train, self.keys, training.task_blocks
        )
        if self.layout.longest > training.block_rows * training.task_blocks:
            self.blocks = materialize(self.blocks, "network-blocks")
            self.tasks = Layout.measure(self.blocks, self.keys, training.task_blocks)

    def _in_one_task(
        self, blocks_df: DataFrame, stacks_df: DataFrame, optimizer: _GradientDescent
    ) -> DataFrame:
        group_keys = [*self.keys, "layers"]
        return apply_per_group(
            spread(blocks_df.join(stacks_df, self.keys), group_keys),
            group_keys,
            optimizer.all_passes,
            _STATE_SCHEMA,
        )

    def _across_tasks(
        self, blocks_df: DataFrame, stacks_df: DataFrame, optimizer: _GradientDescent
    ) -> DataFrame:
        """Train across tasks, shuffling one gradient per task and stack instead of the blocks. Each epoch is materialised."""
        for epoch in range(1, self.training.passes + 1):
            joined_df = lookup_join(blocks_df, stacks_df, self.keys).withColumn(
                "key", F.struct(*self.keys)
            )
            gradients_df = apply_per_partition(
                joined_df,
                optimizer.sum_gradients,
                f"layers string, {_STATE_SCHEMA}, gradient array<long>",
            )
            gradients_df = gradients_df.select(
                "key.*", *gradients_df.drop("key").columns
            )
            stacks_df = apply_per_group(
                gradients_df,
                [*self.keys, "layers"],
                partial(optimizer.one_pass, epoch),
                _STATE_SCHEMA,
            )
            stacks_df = materialize(stacks_df, "network-states")
        return stacks_df

    def _train(self, shapes: DataFrame, folds: list[int]) -> DataFrame:
        """Train a network for each (keys, layers) row and each fold, holding that fold out."""
        empty_state = F.array().cast("array<float>").alias("state")
        untrained_df = shapes.select(
            *self.keys, "layers", F.lit(folds).alias("folds"), empty_state
        )
        optimizer = _GradientDescent(self.training, len(self.features))
        trained_dfs = [
            (self._in_one_task if layout.all_short else self._across_tasks)(
                blocks_df, stacks_df, optimizer
            )
            for (blocks_df, layout), (stacks_df, _) in zip(
                self.tasks.parts(self.blocks), self.tasks.parts(untrained_df)
            )
        ]
        networks_df = union_all(*trained_dfs).selectExpr(
            "*", "posexplode(folds) AS (_place, fold)"
        )
        num_weights_sql = f"int(size(state) / {3 * len(folds)})"
        fold_weights_sql = f"slice(state, _place * {num_weights_sql} + 1, {num_weights_sql}) AS weights"
        weights_df = networks_df.selectExpr(
            *self.keys, "layers", "fold", fold_weights_sql
        )
        return materialize(
            self.layout.attach(weights_df, self.scales.drop("n")), "networks"
        )

    def fit(self, layers: str | DataFrame = ARCHITECTURES[-1]) -> NetworkModels:
        """Train on all rows. `layers` is one architecture for every series, or a (keys, layers) DataFrame with one per series."""
        shapes = (
            self.scales.withColumn("layers", F.lit(layers))
            if isinstance(layers, str)
            else layers
        )
        return NetworkModels(
            self._train(shapes, [_NO_FOLD]).drop("fold"), self.keys, self.features
        )

    def search(
        self, shapes: Sequence[str] = ARCHITECTURES, folds: int = NUM_FOLDS
    ) -> DataFrame:
        """Cross-validate architectures, returning `cv_r2` and a `chosen` flag per series and `layers`. Ties go to the first listed."""
        fold_layout = self.layout.within("fold")
        candidates = F.lit(list(shapes))
        networks_df = self._train(
            self.scales.withColumn("layers", F.explode(candidates)), list(range(folds))
        )
        predictions_df = NetworkModels(
            networks_df, fold_layout.keys, self.features
        ).predict(self.rows, fold_layout)
        scores = regression_metrics(
            predictions_df, [*fold_layout.keys, "layers"], self.label
        ).groupBy(*self.keys, "layers")
        scores = scores.agg(F.sum("n").alias("train_rows"), F.avg("r2").alias("cv_r2"))
        sort_order = F.desc("cv_r2"), F.array_position(candidates, F.col("layers"))
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*sort_order))
        return materialize(scores.withColumn("chosen", rank == 1), "network-search")

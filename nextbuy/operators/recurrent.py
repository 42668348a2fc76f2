"""A recurrent network that reads a customer's steps in order and predicts the days to the next purchase.

An LSTM layer reads the sequence, a dense layer and one output turn its last state into
days. The network is trained under absolute error by Adam. Each update is one Spark job:
tasks compute the gradient of their customers, Spark sums it up, and the driver moves the weights,
whose number does not depend on the data. So the result doesn't depend on the partitioning either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators.model import early_stop, label_scale, sequence_length, split_customers
from nextbuy.sources.storage import cut

UNITS, DENSE = 40, 90
#: Customers whose states are held at a time.
BLOCK = 1024

Weights = dict[str, np.ndarray]


def new_weights(channels: int, start: float, seed: int) -> Weights:
    """Random weights; the output begins at ``start``, and the memory gate open."""
    rng = np.random.default_rng(seed)
    uniform = lambda a, b: rng.uniform(-1, 1, (a, b)) * np.sqrt(6 / (a + b))
    bias = np.zeros(4 * UNITS)
    bias[UNITS : 2 * UNITS] = 1
    recurrent = np.concatenate([np.linalg.qr(rng.standard_normal((UNITS, UNITS)))[0] for _ in range(4)], axis=1)
    return {
        "inputs": uniform(channels, 4 * UNITS), "recurrent": recurrent, "bias": bias,
        "dense": uniform(UNITS, DENSE), "dense_bias": np.zeros(DENSE),
        "out": uniform(DENSE, 1)[:, 0] * 0.1, "out_bias": np.array([start]),
    }


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _shaped(flat: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([w.size for w in like.values()])
    return {name: part.reshape(w.shape) for (name, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


def _begun(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Customers in the order of their first step with a purchase, and how many rows of ``_states`` each step has."""
    first = (x != 0).any(2).argmax(1)
    order = np.argsort(first, kind="stable")
    return order, 1 + np.searchsorted(first[order], np.arange(x.shape[1]), side="right")


def _states(w: Weights, x: np.ndarray, order: np.ndarray, begun: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Last state of each customer, in ``order``, with the inputs and the states of each step that the gradient needs.

    Before their first purchase all customers are in the same state. So row 0 stands for someone who never buys, and
    the others branch off from it at their first purchase.
    """
    rows = np.concatenate([np.zeros_like(x[:1]), x[order]])
    inputs = np.concatenate([rows[:n, step] for step, n in enumerate(begun)])
    # sigmoid(z) = 0.5 + 0.5 * tanh(0.5 * z), so one tanh serves all gates.
    half = np.repeat(np.array([0.5, 0.5, 1, 0.5], x.dtype), UNITS)
    recurrent = w["recurrent"] * half
    driven = np.split(inputs @ (w["inputs"] * half) + w["bias"] * half, np.cumsum(begun)[:-1])
    h = c = np.zeros((1, UNITS), x.dtype)
    states = []
    for n, gates in zip(begun, driven):
        h, c = (np.concatenate([a, np.repeat(a[:1], n - len(a), axis=0)]) for a in (h, c))
        gates += h @ recurrent
        np.tanh(gates, out=gates)
        for sigmoid in (gates[:, : 2 * UNITS], gates[:, 3 * UNITS :]):
            sigmoid *= 0.5
            sigmoid += 0.5
        take, keep, new, give = (gates[:, k * UNITS : (k + 1) * UNITS] for k in range(4))
        before, c = c, keep * c + take * new
        states.append((h, before, gates, np.tanh(c)))
        h = give * states[-1][-1]
    return h[1:], inputs, states


def _output(w: Weights, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(h @ w["dense"] + w["dense_bias"], 0)
    return hidden @ w["out"] + w["out_bias"], hidden


def forward(w: Weights, x: np.ndarray) -> np.ndarray:
    """Predictions for ``x`` (customers, steps, channels)."""
    order, begun = _begun(x)
    found = np.empty(len(x), x.dtype)
    found[order] = _output(w, _states(w, x, order, begun)[0])[0]
    return found


def gradient(w: Weights, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Sum over customers of the gradient of the absolute error, as one flat array, and that error."""
    order, begun = _begun(x)
    last, inputs, states = _states(w, x, order, begun)
    found, hidden = _output(w, last)
    difference = found - y[order]
    error = np.sign(difference).astype(x.dtype)
    up = np.outer(error, w["out"]) * (hidden > 0)
    dh = np.concatenate([np.zeros_like(last[:1]), up @ w["dense"].T])
    dc, slopes = np.zeros_like(dh), []
    for n, (h, before, gates, shown) in zip(reversed(begun), reversed(states)):
        # What customers pass back beyond their first purchase goes to the row that they branched off from.
        for a in (dh, dc):
            a[0] += a[n:].sum(0)
        dh, dc = dh[:n], dc[:n]
        take, keep, new, give = (gates[:, k * UNITS : (k + 1) * UNITS] for k in range(4))
        dc = dc + dh * give * (1 - shown**2)
        dz = gates * (1 - gates)
        dz[:, :UNITS] *= dc * new
        dz[:, UNITS : 2 * UNITS] *= dc * before
        dz[:, 2 * UNITS : 3 * UNITS] = dc * take * (1 - new**2)
        dz[:, 3 * UNITS :] *= dh * shown
        slopes.append(dz)
        dh, dc = dz @ w["recurrent"].T, dc * keep
    dz = np.concatenate(slopes[::-1])
    g = {
        "inputs": inputs.T @ dz, "recurrent": np.concatenate([h for h, *_ in states]).T @ dz, "bias": dz.sum(0),
        "dense": last.T @ up, "dense_bias": up.sum(0), "out": error @ hidden, "out_bias": np.array([error.sum()]),
    }
    return _flat({name: g[name] for name in w}), float(np.abs(difference).sum())


def _blocks(batches: Iterator[pa.RecordBatch], n_steps: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            rows = whole.slice(start, BLOCK)
            yield rows, rows.column("values").flatten().to_numpy().reshape(rows.num_rows, n_steps, -1)


@dataclass
class RecurrentModel:
    weights: Weights
    input_scale: list[float]
    label_scale: float
    n_steps: int

    def inputs(self, seqs: DataFrame) -> DataFrame:
        """``seqs`` with each sequence as one array ``values``, every channel divided by its scale."""
        n = F.size("sequence")
        wrong = F.raise_error(F.format_string(f"model expects {self.n_steps} steps, a sequence has %d", n))
        checked = F.when(n == self.n_steps, F.col("sequence")).otherwise(wrong)
        scale = F.array(*[F.lit(s) for s in self.input_scale])
        return seqs.withColumn("values", F.flatten(F.transform(checked, lambda s: F.zip_with(s, scale, lambda a, b: a / b))))

    def predict(self, seqs: DataFrame, *keep: str) -> DataFrame:
        """(customer_id, ``keep`` columns, y_pred) in days."""
        weights, scale, n_steps = self.weights, self.label_scale, self.n_steps
        read = self.inputs(seqs).select("customer_id", *keep, "values")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, x in _blocks(batches, n_steps):
                yield rows.drop_columns(["values"]).append_column("y_pred", pa.array(forward(weights, x) * scale))

        kinds = ", ".join(f"{name} {kind}" for name, kind in read.drop("values").dtypes)
        return read.mapInArrow(run, f"{kinds}, y_pred double")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, list(w.shape), w.ravel().tolist()) for name, w in self.weights.items()]
        rows += [("input_scale", [], self.input_scale), ("label_scale", [], [self.label_scale]), ("n_steps", [], [float(self.n_steps)])]
        spark.createDataFrame(rows, "name string, shape array<int>, numbers array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> RecurrentModel:
        rows = {r["name"]: (r["shape"], r["numbers"]) for r in spark.read.parquet(path).collect()}
        scale, label, steps = (rows.pop(name)[1] for name in ("input_scale", "label_scale", "n_steps"))
        return RecurrentModel({k: np.array(v).reshape(shape) for k, (shape, v) in rows.items()}, scale, label[0], int(steps[0]))


def _error_and_gradient(rows: DataFrame, weights: Weights, n_steps: int, learn: bool) -> tuple[float, np.ndarray]:
    """Mean absolute error of scaled labels over ``rows`` (values, label), and its gradient if asked for."""
    weights = {name: w.astype("float32") for name, w in weights.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + (sum(w.size for w in weights.values()) if learn else 0))
        for part, x in _blocks(batches, n_steps):
            y = part.column("label").to_numpy()
            total[0] += len(y)
            if learn:
                change, error = gradient(weights, x, y)
                total[2:] += change
            else:
                error = float(np.abs(forward(weights, x) - y).sum())
            total[1] += error
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["total"])

    sums = rows.select("values", "label").mapInArrow(run, "total array<double>")
    total = sums.select(Summarizer.sum(array_to_vector("total"))).first()[0].toArray()
    return total[1] / max(total[0], 1), total[2:] / max(total[0], 1)


def train_recurrent(
    train: DataFrame, config: StudyConfig = DEFAULT, updates: int = 4, rate: float = 0.004
) -> tuple[RecurrentModel, DataFrame]:
    """Train on labelled sequences; returns the model of the pass to keep and (pass, train_mae, val_mae) in days.

    A share of the customers only chooses the pass. In each pass, every other customer takes part in one of ``updates``
    updates of the weights.
    """
    spark, n_steps = train.sparkSession, sequence_length(train)
    parts = split_customers(train, config.validation_fraction, config.seed + 1, "part")
    channels = len(train.first()["sequence"][0])
    highest = train.select(F.explode("sequence").alias("s")).agg(*[F.max(F.abs(F.col("s")[k])) for k in range(channels)]).first()
    scale, start = label_scale(train), train.agg(F.median("next_pur_day")).first()[0]
    model = RecurrentModel(new_weights(channels, start / scale, config.seed), [float(h or 1) for h in highest], scale, n_steps)
    turn = F.pmod(F.xxhash64("customer_id", F.lit(config.seed)), F.lit(updates)).alias("turn")
    label = (F.col("next_pur_day") / scale).alias("label")
    values = F.col("values").cast("array<float>").alias("values")
    # A left join never sends the sequences to every task, however small their files.
    rows = model.inputs(train).join(parts, "customer_id", "left").select("customer_id", values, label, "part", turn)
    rows = cut(rows, "recurrent-inputs")
    # The written files are small, as most steps are zeros, and would keep only a few cores busy. In order of turns, an
    # update skips the cached rows of the others.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, "customer_id").sortWithinPartitions("part", "turn").persist()
    fitted, validation = rows.where("part = 'train'"), rows.where("part = 'test'")

    flat = _flat(model.weights)
    mean, spread, moved, history, curve = 0.0, 0.0, 0, [], []
    for number in range(config.max_iter):
        errors = []
        for k in range(updates):
            error, slope = _error_and_gradient(fitted.where(F.col("turn") == k), _shaped(flat, model.weights), n_steps, True)
            slope = slope / max(1.0, float(np.linalg.norm(slope)))
            moved += 1
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            flat = flat - rate * (mean / (1 - 0.9**moved)) / (np.sqrt(spread / (1 - 0.999**moved)) + 1e-7)
            errors.append(error * scale)
        history.append(flat)
        val_error = _error_and_gradient(validation, _shaped(flat, model.weights), n_steps, False)[0] * scale
        curve.append((number, float(np.mean(errors)), float(val_error)))
        values = [v for _, _, v in curve]
        if number - early_stop(values, config.min_delta, config.patience)[0] >= config.patience:
            break
    rows.unpersist()
    best = early_stop([v for _, _, v in curve], config.min_delta, config.patience)[1]
    model.weights = _shaped(history[best], model.weights)
    return model, spark.createDataFrame(curve, "pass int, train_mae double, val_mae double")

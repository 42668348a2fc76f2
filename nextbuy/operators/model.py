"""Next-purchase regressor on step sequences, with Spark MLlib.

Features are the flattened step sequence (steps x 6 values) without the
positions that hold the same value for every training customer, such as case
counts from before the first case: no tree can split on them. The regressor
is a gradient-boosted tree ensemble trained under absolute-error loss. With
absolute loss every boosting step moves a prediction by at most the step
size in label units, so labels are divided by their training standard
deviation first; the scale is saved with the model and predictions are
reported in days.

Early stopping uses a learning curve on validation customers drawn from the
training customers only, so the test score stays unbiased.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VarianceThresholdSelector, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators.joins import with_global_rank
from nextbuy.sources.storage import cut

CURVE_COLUMNS = ["iteration", "train_mae", "train_mse", "val_mae", "val_mse"]


def split_customers(rows: DataFrame, fraction: float = 0.3, seed: int = 42, name: str = "split") -> DataFrame:
    """(customer_id, split): exactly ceil(fraction * n) customers are 'test'.

    Customers are ordered by a seeded hash of their id (ties by id) and the
    first ceil(fraction * n) are chosen, so the split depends only on the
    seed and the ids: not on the label, the row order or the partitioning.
    """
    ids = rows.select("customer_id").distinct()
    keyed = ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = with_global_rank(keyed, [F.col("_h").asc(), F.col("customer_id").asc()], "_rank")
    n = ranked.count()
    m = math.ceil(fraction * n)
    return ranked.select("customer_id", F.when(F.col("_rank") < m, "test").otherwise("train").alias(name))


def with_features(seqs: DataFrame, positions: Sequence[int] | None = None) -> DataFrame:
    """Add the flattened sequence, or its values at ``positions`` only, as an MLlib vector column ``features``."""
    return _at_positions(seqs.withColumn("features", array_to_vector(F.flatten("sequence"))), positions)


def _at_positions(rows: DataFrame, positions: Sequence[int] | None) -> DataFrame:
    if positions is None:
        return rows
    slicer = VectorSlicer(inputCol="_values", outputCol="features", indices=list(positions))
    return slicer.transform(rows.withColumnRenamed("features", "_values")).drop("_values")


def varying_positions(seqs: DataFrame) -> list[int] | None:
    """Positions of the flattened sequence whose values differ between customers; None, for all of them, if none does."""
    selector = VarianceThresholdSelector(featuresCol="features", outputCol="_varying", varianceThreshold=0.0)
    return sorted(selector.fit(with_features(seqs)).selectedFeatures) or None


def sequence_length(seqs: DataFrame) -> int:
    lengths = seqs.agg(F.min(F.size("sequence")), F.max(F.size("sequence"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"sequences have different lengths: {lengths[0]}..{lengths[1]}")
    return int(lengths[0])


@dataclass
class TrainedModel:
    """A fitted regressor with the label scale, the sequence length it expects and the positions it reads (None: all)."""

    model: GBTRegressionModel
    label_scale: float
    n_steps: int
    positions: list[int] | None = None

    def predict(self, seqs: DataFrame, *keep: str) -> DataFrame:
        """(customer_id, ``keep`` columns, y_pred) in days; the job fails on a sequence of another length."""
        n = F.size("sequence")
        wrong = F.raise_error(F.format_string(f"model expects {self.n_steps} steps, a sequence has %d", n))
        checked = seqs.withColumn("sequence", F.when(n == self.n_steps, F.col("sequence")).otherwise(wrong))
        out = self.model.transform(with_features(checked, self.positions))
        return out.select("customer_id", *keep, (F.col("prediction") * F.lit(self.label_scale)).alias("y_pred"))

    def after(self, iterations: int) -> TrainedModel:
        """The model as it stood after its first boosting iterations."""
        jvm, fitted = SparkSession.getActiveSession()._jvm, self.model._java_obj
        trees, weights = fitted.trees()[:iterations], fitted.treeWeights()[:iterations]
        first = jvm.org.apache.spark.ml.regression.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures())
        return TrainedModel(GBTRegressionModel(first), self.label_scale, self.n_steps, self.positions)

    def save(self, path: str) -> None:
        self.model.write().save(f"{path}/model")
        meta = {"label_scale": self.label_scale, "n_steps": self.n_steps, "positions": self.positions}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").parquet(
            f"{path}/meta"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> TrainedModel:
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        fitted = GBTRegressionModel.load(f"{path}/model")
        return TrainedModel(fitted, meta["label_scale"], meta["n_steps"], meta.get("positions"))


def _regressor(config: StudyConfig, max_iter: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol="_label",
        lossType="absolute",
        maxIter=max_iter,
        maxDepth=config.max_depth,
        stepSize=config.step_size,
        seed=config.seed,
    )


def label_scale(train: DataFrame) -> float:
    std = train.agg(F.stddev_samp("next_pur_day")).first()[0]
    return float(std) if std and std > 0 else 1.0


def fit_regressor(train: DataFrame, config: StudyConfig = DEFAULT, max_iter: int | None = None, scale: float | None = None) -> TrainedModel:
    """Fit the regressor on labelled sequences (customer_id, sequence, next_pur_day)."""
    n_steps = sequence_length(train)
    s = label_scale(train) if scale is None else scale
    # Spread the rows over every core: after upstream joins the (small)
    # training table can arrive in one partition, which would make each
    # boosting iteration single-threaded.
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    positions = varying_positions(train)
    data = with_features(train).withColumn("_label", F.col("next_pur_day") / F.lit(s)).repartition(parallelism)
    model = _regressor(config, max_iter or config.max_iter).fit(_at_positions(data, positions))
    return TrainedModel(model, s, n_steps, positions)


def learning_curve(trained: TrainedModel, fit_set: DataFrame, validation: DataFrame) -> DataFrame:
    """Train and validation MAE and MSE in days after each boosting iteration (from 0)."""
    s = trained.label_scale

    def errors(df: DataFrame) -> list[list[float]]:
        label = (F.col("next_pur_day") / F.lit(s)).alias("_label")
        data = with_features(df, trained.positions).select("features", label).persist()
        found = [trained.model.evaluateEachIteration(data, loss) for loss in ("absolute", "squared")]
        data.unpersist()
        return found

    (tr_abs, tr_sq), (va_abs, va_sq) = errors(fit_set), errors(validation)
    rows = [
        (i, tr_abs[i] * s, tr_sq[i] * s * s, va_abs[i] * s, va_sq[i] * s * s) for i in range(len(tr_abs))
    ]
    spark = fit_set.sparkSession
    return spark.createDataFrame(
        rows, "iteration int, train_mae double, train_mse double, val_mae double, val_mse double"
    )


def early_stop(val_mae: list[float], min_delta: float = 0.02, patience: int = 50) -> tuple[int, int]:
    """(kept_iteration, best_iteration) from validation MAE by iteration.

    An iteration improves when it beats the best value so far by more than
    ``min_delta`` (iteration 0 always does); the walk stops after
    ``patience`` iterations in a row without improvement. kept is the last
    improving iteration; best is the earliest iteration with the lowest value.
    """
    kept, best_val, misses = 0, math.inf, 0
    for i, v in enumerate(val_mae):
        if i == 0 or v < best_val - min_delta:
            kept, best_val, misses = i, v, 0
        else:
            misses += 1
            if misses >= patience:
                break
    best = min(range(len(val_mae)), key=lambda i: (val_mae[i], i))
    return kept, best


def early_stop_choice(curve: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """One row (kept_iteration, best_iteration) from a learning curve (at most max_iter rows)."""
    vals = [r["val_mae"] for r in curve.orderBy("iteration").select("val_mae").collect()]
    kept, best = early_stop(vals, config.min_delta, config.patience)
    return curve.sparkSession.createDataFrame([(kept, best)], "kept_iteration int, best_iteration int")


@dataclass
class TrainingRun:
    split: DataFrame
    curve: DataFrame
    kept_iteration: int
    best_iteration: int
    model: TrainedModel
    validation: DataFrame  # labelled sequences of customers that the trees were not fitted on


def train_with_early_stopping(
    seqs: DataFrame, config: StudyConfig = DEFAULT, split: DataFrame | None = None
) -> TrainingRun:
    """Split (unless given), fit once with a validation curve and keep the trees up to the chosen iteration."""
    if split is None:
        split = cut(split_customers(seqs, config.test_fraction, config.seed), "split")
    train = seqs.join(split.where(F.col("split") == "train"), "customer_id", "left_semi")
    val_split = split_customers(train, config.validation_fraction, config.seed + 1, "part")
    val_split = cut(val_split, "validation_split")
    fit_set = cut(train.join(val_split.where(F.col("part") == "train"), "customer_id", "left_semi"), "fit_set")
    validation = cut(train.join(val_split.where(F.col("part") == "test"), "customer_id", "left_semi"), "validation")
    scale = label_scale(fit_set)
    full = fit_regressor(fit_set, config, scale=scale)
    curve = learning_curve(full, fit_set, validation)
    vals = [r["val_mae"] for r in curve.orderBy("iteration").collect()]
    kept, best = early_stop(vals, config.min_delta, config.patience)
    return TrainingRun(split, curve, kept, best, full.after(kept + 1), validation)


def predict_test(run: TrainingRun, seqs: DataFrame) -> DataFrame:
    """(customer_id, next_pur_day, y_pred) for the test customers."""
    test = seqs.join(run.split.where(F.col("split") == "test"), "customer_id", "left_semi")
    return run.model.predict(test, "next_pur_day")


def predict_external(seqs: DataFrame, make_predict_fn, n_steps: int, batch_size: int = 1024) -> DataFrame:
    """Score sequences with a model trained elsewhere, as Arrow batches.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from a float array of shape (batch, n_steps, 6) to predictions
    of shape (batch,). The sequence arrives as one tensor per row.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    udf = predict_batch_udf(
        make_predict_fn, return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[n_steps, 6]]
    )
    return seqs.select("customer_id", udf(F.flatten("sequence")).alias("y_pred"))

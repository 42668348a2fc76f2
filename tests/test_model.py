import math

import pytest
from pyspark.sql import functions as F

from nextbuy.config import StudyConfig
from nextbuy.operators import model
from nextbuy.operators.evaluation import regression_metrics


def test_split_sizes_and_stability(spark):
    ids = spark.range(11).select(F.col("id").alias("customer_id"))
    split = model.split_customers(ids, 0.3, 42)
    assert split.where("split = 'test'").count() == 4
    again = model.split_customers(ids.repartition(5), 0.3, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_does_not_depend_on_label(spark):
    a = spark.range(100).select(F.col("id").alias("customer_id"), F.lit(1).alias("next_pur_day"))
    b = spark.range(100).select(F.col("id").alias("customer_id"), (F.col("id") * 7 % 13).alias("next_pur_day"))
    assert sorted(model.split_customers(a).collect()) == sorted(model.split_customers(b).collect())


def test_early_stop_rules():
    assert model.early_stop([5.00, 4.00, 3.99, 4.10, 3.00], min_delta=0.02, patience=2) == (1, 4)
    assert model.early_stop([3.0], 0.02, 50) == (0, 0)


def _planted(spark, n=3000):
    # Made-up sequences: six hashed integers in 0..99 per customer, label = their sum.
    vals = [F.pmod(F.xxhash64(F.col("id"), F.lit(j)), F.lit(100)).cast("double") for j in range(6)]
    rows = spark.range(n).select(
        F.col("id").alias("customer_id"),
        F.array(F.array(*vals)).alias("sequence"),
    )
    return rows.withColumn("next_pur_day", F.aggregate(F.col("sequence")[0], F.lit(0.0), lambda a, x: a + x).cast("int"))


def test_regressor_beats_its_first_iteration_on_planted_signal(spark):
    seqs = _planted(spark)
    split = model.split_customers(seqs, 0.2, 7, "part")
    fit_set = seqs.join(split.where("part = 'train'"), "customer_id", "left_semi")
    val = seqs.join(split.where("part = 'test'"), "customer_id", "left_semi")
    trained = model.fit_regressor(fit_set, StudyConfig(max_iter=20, step_size=0.3))
    curve = model.learning_curve(trained, fit_set, val).orderBy("iteration").collect()
    assert len(curve) == 20 and [r["iteration"] for r in curve] == list(range(20))
    assert curve[-1]["val_mae"] <= 0.75 * curve[0]["val_mae"]
    for r in curve:
        assert r["val_mse"] >= r["val_mae"] ** 2 - 1e-9


def test_save_and_load_preserve_predictions(spark, scratch):
    seqs = _planted(spark, 300)
    trained = model.fit_regressor(seqs, StudyConfig(max_iter=5))
    trained.save(f"{scratch}/m")
    back = model.TrainedModel.load(spark, f"{scratch}/m")
    a = sorted(trained.predict(seqs).collect())
    b = sorted(back.predict(seqs).collect())
    assert a == b and all(not math.isnan(r["y_pred"]) for r in a)


def test_predict_rejects_other_sequence_lengths(spark):
    seqs = _planted(spark, 100)
    trained = model.fit_regressor(seqs, StudyConfig(max_iter=2))
    longer = seqs.withColumn("sequence", F.concat("sequence", "sequence"))
    with pytest.raises(Exception, match="expects 1 steps, a sequence has 2"):
        trained.predict(longer).collect()


def test_kept_trees_have_the_error_of_the_curve(spark):
    seqs = _planted(spark, 1000)
    trained = model.fit_regressor(seqs, StudyConfig(max_iter=12, step_size=0.3))
    curve = model.learning_curve(trained, seqs, seqs).where("iteration = 4").first()
    found = regression_metrics(trained.after(5).predict(seqs, "next_pur_day")).first()
    assert math.isclose(found["mae"], curve["val_mae"]) and math.isclose(found["mse"], curve["val_mse"])
    assert len(trained.after(5).model.trees) == 5 and len(trained.model.trees) == 12


def test_external_model_scores_whole_sequences(spark):
    seqs = _planted(spark, 50)

    def make_predict_fn():
        return lambda x: x.sum(axis=(1, 2))

    found = model.predict_external(seqs, make_predict_fn, 1).join(seqs, "customer_id").collect()
    assert len(found) == 50 and all(r["y_pred"] == r["next_pur_day"] for r in found)


def test_values_that_never_differ_are_left_out_of_the_trees(spark):
    # Made-up customers; only the second and the last value of a step tell them apart.
    cells = F.expr("array(array(7D, id % 11, 0D, 0D, 0D, id % 3))").alias("sequence")
    seqs = spark.range(400).select(F.col("id").alias("customer_id"), cells, (F.col("id") % 11 * 5 + 1).cast("int").alias("next_pur_day"))
    config = StudyConfig(max_iter=5)
    trained = model.fit_regressor(seqs, config, scale=1.0)
    assert trained.positions == [1, 5] and trained.model.numFeatures == 2
    whole = model.with_features(seqs).withColumn("_label", F.col("next_pur_day").cast("double"))
    expected = model._regressor(config, 5).fit(whole).transform(whole).select("customer_id", "prediction")
    for a, b in zip(sorted(trained.predict(seqs).collect()), sorted(expected.collect()), strict=True):
        assert a[0] == b[0] and math.isclose(a[1], b[1])
    same = seqs.withColumn("sequence", F.expr("array(array(1D, 2D))"))
    assert model.fit_regressor(same, config).positions is None

import numpy as np
from pyspark.sql import functions as F

from nextbuy.operators import scoring


def _panel(spark, values):
    return spark.createDataFrame([(i, 1, v, 1, 1) for i, v in enumerate(values)], "customer_id bigint, step int, revenue bigint, frequency bigint, qty bigint")


def _scores(spark, values, k):
    panel = _panel(spark, values)
    scorers = scoring.fit_step_scorers(panel, {"revenue": k})
    scored = scoring.apply_scorers(panel, scorers)
    return [r["m_score"] for r in scored.orderBy("customer_id").collect()], scorers


def test_three_separated_groups(spark):
    got, _ = _scores(spark, [1, 2, 3, 100, 101, 102, 1000, 1001, 1002], 3)
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_fewer_distinct_values_than_clusters(spark):
    got, scorers = _scores(spark, [1, 1, 2], 3)
    assert got == [1, 1, 2]
    assert scorers.count() == 2


def _check_kmeans_conditions(values, scorers_rows):
    centres = [r["centre"] for r in sorted(scorers_rows, key=lambda r: r["score"])]
    for r in scorers_rows:
        members = [v for v in values if r["min_value"] <= v <= r["max_value"]]
        assert len(members) == r["cells"]
        assert abs(sum(members) / len(members) - r["centre"]) <= 1e-9 * max(1, abs(r["centre"]))
        for v in members:
            own = abs(v - r["centre"])
            assert all(own <= abs(v - c) + 1e-9 for c in centres)


def test_fixed_point_on_skewed_values(spark):
    # Heavy-tailed made-up values: the clusters must still meet the k-means conditions.
    values = [int(1.3**i) % 997 + (i % 7) * 50 for i in range(400)] + [5000, 7000, 20000]
    panel = _panel(spark, values)
    scorers = scoring.fit_step_scorers(panel, {"revenue": 4})
    rows = scorers.collect()
    assert len(rows) == 4
    _check_kmeans_conditions(values, rows)


def test_cluster_summary_laws(spark):
    values = [3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377]
    panel = _panel(spark, values)
    scorers = scoring.fit_step_scorers(panel, {"revenue": 3})
    summary = scoring.cluster_summary(panel, scorers).orderBy("score").collect()
    centres = {r["score"]: r["centre"] for r in scorers.collect()}
    for r in summary:
        assert r["min_value"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max_value"]
        assert r["mean"] == centres[r["score"]]
    assert sum(r["cells"] for r in summary) == len(values)


def test_quartiles_interpolate_between_members(spark):
    # Two clusters; repeated values and a group larger than one partition's share.
    low, high = [1, 2, 2, 2, 3, 7, 9], [1000, 1001, 1001, 1010]
    panel = _panel(spark, low + high)
    summary = scoring.cluster_summary(panel, scoring.fit_step_scorers(panel, {"revenue": 2})).orderBy("score").collect()
    assert [(r["q25"], r["q50"], r["q75"]) for r in summary] == [
        tuple(float(np.quantile(group, q)) for q in (0.25, 0.5, 0.75)) for group in (low, high)
    ]


def test_saved_scorers_score_identically(spark, scratch):
    panel = _panel(spark, [1, 2, 3, 100, 101, 102, 1000, 1001, 1002])
    scorers = scoring.fit_step_scorers(panel, {"revenue": 3})
    cal = spark.createDataFrame([("2020-01-01", 1)], "day string, step int").select(F.to_date("day").alias("day"), "step")
    scoring.save_scorers(scorers, cal, f"{scratch}/state")
    back, _ = scoring.load_scorers(spark, f"{scratch}/state")
    assert sorted(back.collect()) == sorted(scorers.collect())
    a = scoring.apply_scorers(panel, scorers).collect()
    b = scoring.apply_scorers(panel, back).collect()
    assert sorted(a) == sorted(b)


def test_few_rounds_are_left_after_the_summary(spark, monkeypatch):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.lognormal(10, 1.2, 20_000), -rng.lognormal(8, 1, 500)]).astype(int).tolist()
    rounds, plain = [], scoring._round
    monkeypatch.setattr(scoring, "_round", lambda *args: rounds.append(1) or plain(*args))
    rows = scoring.fit_step_scorers(_panel(spark, values), {"revenue": 4}).collect()
    _check_kmeans_conditions(values, rows)
    assert len(rows) == 4 and len(rounds) <= 10

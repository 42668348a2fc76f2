"""The recurrent network: its gradient, what it learns from the order of steps, and saving."""

from dataclasses import replace

import numpy as np
import pytest

from nextbuy.config import DEFAULT
from nextbuy.operators import recurrent


def test_gradient_matches_small_changes():
    rng = np.random.default_rng(0)
    weights = recurrent.new_weights(3, 0.5, 1)
    x, y, flat = rng.random((4, 6, 3)), rng.random(4) * 3, recurrent._flat(weights)
    slope, _ = recurrent.gradient(weights, x, y)
    for k in rng.integers(0, len(flat), 80):
        step = np.zeros_like(flat)
        step[k] = 1e-6
        above, below = (recurrent.gradient(recurrent._shaped(flat + s, weights), x, y)[1] for s in (step, -step))
        assert slope[k] == pytest.approx((above - below) / 2e-6, abs=1e-6)


def test_steps_before_the_first_purchase_are_read_once_for_all():
    rng = np.random.default_rng(5)
    x, y = rng.random((5, 6, 3)), rng.random(5) * 3
    weights = {name: w + 0.1 * rng.random(w.shape) for name, w in recurrent.new_weights(3, 0.5, 1).items()}
    for customer, first in enumerate((4, 0, 2, 5)):
        x[customer, :first] = 0
    x[4] = 0
    assert recurrent._begun(x)[1].tolist() == [3, 3, 4, 4, 5, 6]
    together, error = recurrent.gradient(weights, x, y)
    # A trace of a purchase in the first step keeps a customer from sharing steps.
    x[:, 0, 0] += 1e-12
    assert recurrent._begun(x)[1].tolist() == [6] * 6
    alone, same_error = recurrent.gradient(weights, x, y)
    assert together == pytest.approx(alone, abs=1e-8) and error == pytest.approx(same_error)


def test_learns_from_the_order_of_steps_however_rows_are_partitioned(spark, scratch):
    """The wait depends on which of two steps came first; both hold the same values, so sums over steps say nothing."""
    rng, rows = np.random.default_rng(3), []
    for customer in range(300):
        first, second = sorted(rng.choice(8, 2, replace=False).tolist())
        early = int(rng.integers(2))
        steps = [[0.0, 0.0] for _ in range(8)]
        steps[first][early], steps[second][1 - early] = 1.0, 1.0
        rows.append((customer, steps, 10 + 40 * early))
    seqs = spark.createDataFrame(rows, "customer_id bigint, sequence array<array<double>>, next_pur_day int")
    config = replace(DEFAULT, max_iter=25)
    errors = []
    for parts in (1, 5):
        fitted, curve = recurrent.train_recurrent(seqs.repartition(parts), config, rate=0.01)
        found = fitted.predict(seqs, "next_pur_day").collect()
        errors.append(np.mean([abs(r["y_pred"] - r["next_pur_day"]) for r in found]))
        assert curve.count() == 25
    assert errors[0] < 10 and errors[1] == pytest.approx(errors[0], rel=0.01)
    fitted.save(spark, f"{scratch}/model")
    again = recurrent.RecurrentModel.load(spark, f"{scratch}/model").predict(seqs, "next_pur_day").collect()
    assert sorted(again) == sorted(found)

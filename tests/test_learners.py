"""Boosted trees against a plain search over all splits, and models that are saved and read."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promolift.operators.learners import Bins, BoostedTrees, Encoding, Forest, linear, spread


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    return pd.DataFrame({
        "a": draw.integers(0, 12, 400).astype(float),
        "b": draw.normal(size=400),
        "c": draw.choice(["x", "y", "z", None], 400),
    })


def _plain_first_step(rows, target, weight, least):
    """Leaf means after the one split that lowers the weighted squared error most, found by trying all."""
    options = [(rows["a"] <= v) for v in sorted(rows["a"].unique())[:-1]] + [rows["c"] != level for level in ("y", "z")]
    best = None
    for near in options:
        near = near.to_numpy()
        if min(near.sum(), (~near).sum()) < least:
            continue
        fitted = np.where(near, np.average(target[near], weights=weight[near]), np.average(target[~near], weights=weight[~near]))
        error = (weight * (target - fitted) ** 2).sum()
        if best is None or error < best[0] - 1e-9:
            best = (error, fitted)
    return best[1]


@pytest.mark.parametrize("seed", range(5))
def test_first_split_is_the_best_of_all(rows, seed):
    draw = np.random.default_rng(seed)
    target = rows["a"].to_numpy() * draw.normal() + 5 * draw.normal() * (rows["c"] == "z").to_numpy() + draw.normal(size=len(rows))
    weight = draw.uniform(0.5, 3, len(rows))
    customers = Encoding.of(rows, ["a"], ["c"])(rows)
    model = BoostedTrees(n_trees=1, learning_rate=1.0, max_leaves=2, min_rows_per_leaf=30)(customers, target, weight)
    assert model(customers) == pytest.approx(_plain_first_step(rows, target, weight, 30))


def test_leaves_keep_their_least_rows(rows):
    customers = Encoding.of(rows, ["a", "b"], ["c"])(rows)
    target = np.random.default_rng(1).normal(size=len(rows))
    model = BoostedTrees(n_trees=1, max_leaves=31, min_rows_per_leaf=40)(customers, target, np.ones(len(rows)))
    sizes = pd.Series(model(customers)).value_counts()
    assert 2 <= len(sizes) <= 10 and sizes.min() >= 40


def test_saved_model_predicts_alike_and_takes_unknown_levels(rows):
    encoding = Encoding.of(rows, ["a", "b"], ["c"])
    customers = encoding(rows)
    model = BoostedTrees(n_trees=10, min_rows_per_leaf=20, classify=True)(customers, (rows["a"] > 6).to_numpy(float), np.ones(len(rows)))
    saved = json.loads(json.dumps({"encoding": asdict(encoding), "model": asdict(model)}))
    again = Forest(**saved["model"])
    assert np.array_equal(again(Encoding(**saved["encoding"])(rows)), model(customers))
    # A level that the model has never met counts like a missing one.
    new, missing = (again(Encoding(**saved["encoding"])(rows.assign(c=c))) for c in ("unheard of", None))
    assert np.array_equal(new, missing)


@pytest.mark.parametrize("most", [1, 2, 32, 33, 90])
def test_every_row_gets_the_value_of_its_leaf(rows, most):
    customers = Encoding.of(rows, ["a", "b"], ["c"])(rows)
    model = BoostedTrees(n_trees=4, max_leaves=most, min_rows_per_leaf=2)(customers, np.random.default_rng(2).normal(size=len(rows)), np.ones(len(rows)))
    assert max(map(len, model.values)) == most
    bins, expected = Bins(customers.encoding), np.full(len(rows), model.base)
    for splits, steps in zip(model.splits, model.values):
        leaf = np.zeros(len(rows), int)
        for new, (old, at) in enumerate(splits, 1):
            column = customers.bins[:, bins.column[at]]
            leaf[(leaf == old) & (column > at if bins.ordered[at] else column != at)] = new
        expected += np.array(steps)[leaf]
    assert np.array_equal(model(customers), expected)


def test_few_or_no_rows_give_a_constant(rows):
    customers = Encoding.of(rows, ["a"], [])(rows)
    few = customers[np.arange(10)]
    assert np.all(BoostedTrees()(few, np.arange(10.0), np.ones(10))(customers) == 4.5)
    assert np.all(BoostedTrees()(customers[np.arange(0)], np.zeros(0), np.zeros(0))(customers) == 0)


@pytest.mark.parametrize("classify", [False, True])
def test_customers_drawn_repeatedly_count_as_often(classify):
    draw = np.random.default_rng(8)
    # Enough rows for columns to be counted together.
    rows = pd.DataFrame({"a": draw.normal(size=6000), "b": draw.normal(size=6000), "c": draw.choice(["x", "y", "z"], 6000)})
    drawn = draw.integers(0, 6000, 6000)
    encoding = Encoding.of(rows, ["a", "b"], ["c"])
    target = (rows["a"] + rows["b"] * (rows["c"] == "y") > 0.5).to_numpy(float)[drawn]
    learner, weight = BoostedTrees(n_trees=5, classify=classify), 1 + drawn % 3
    again, copied = encoding(rows)[drawn], encoding(rows.iloc[drawn].reset_index(drop=True))
    assert len(again.distinct()[0][0]) < 4000 and len(copied.distinct()[0][0]) == 6000
    assert learner(again, target, weight)(again) == pytest.approx(learner(copied, target, weight)(copied))


def test_blocks_are_fitted_in_tasks_of_their_own(spark):
    customers = spark.range(4000).selectExpr("id % 2 as campaign_id", "floor(id / 2) % 4 as block", "id")
    dealt = spread(customers, "campaign_id", "block").groupBy("campaign_id", "block").applyInPandas(
        lambda rows: rows.head(1)[["campaign_id", "block"]], "campaign_id long, block long"
    )
    assert dealt.select(F.spark_partition_id()).distinct().count() == 8


def test_linear_finds_a_linear_rule(rows):
    target = 3 * rows["a"].to_numpy() - rows["b"].to_numpy() + 7 * (rows["c"] == "y").to_numpy()
    customers = Encoding.of(rows, ["a", "b"], ["c"])(rows)
    assert linear(customers, target, np.ones(len(rows)))(customers) == pytest.approx(target, abs=0.3)

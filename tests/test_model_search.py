"""Searches over many models, in tasks of their own and spread over the cluster."""

import numpy as np
import pytest
from pricewise.plans import training


def test_grid_scores_every_candidate_on_every_fold(spark, small):
    grid = dict(learning_rate=[0.5, 0.1], max_depth=[3], n_estimators=[5, 10], reg_alpha=[0.1], reg_lambda=[0.1, 1.0])
    rows = training.grid_search_cv(spark, small, grid=grid).collect()
    assert {(r.candidate, r.fold) for r in rows} == {(c, k) for c in range(8) for k in range(3)} and len(rows) == 24
    assert len({(r.fold, r.n_validation) for r in rows}) == 3
    fast = [r.r2 for r in rows if r.learning_rate == 0.5 and r.n_estimators == 10]
    assert all(0.5 < r2 <= 1 for r2 in fast)
    assert len(training.param_grid()) == 216


def test_best_candidate_is_refitted(spark, small):
    grid = dict(learning_rate=[0.5, 0.01], max_depth=[3], n_estimators=[12], reg_alpha=[0.1], reg_lambda=[1.0])
    row = training.best_candidate_refit(spark, small, grid=grid).first()
    assert (row.candidate, row.learning_rate) == (0, 0.5) and row.test_r2 >= 0.7 and row.test_rmse > 0
    both = {r.split: r for r in training.tune_boosted_model(spark, small, grid=grid).collect()}
    assert both.keys() == {"train", "test"} and both["test"].r2 == pytest.approx(row.test_r2)
    assert both["train"].pearson_r > 0.8 and both["train"].cv_r2 == pytest.approx(row.cv_r2)

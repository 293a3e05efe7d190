"""Rating models: features, the hash split, least squares against a direct solve,
and the forest's acceptance rules."""

from __future__ import annotations

import numpy as np
import pytest

from support import assert_same_rows, data_dir, duck
from ratelake.plans import models as Mo
from ratelake.plans.curate import CURATE_LISTINGS_SQL
from ratelake.schemas import FEATURE_COLUMNS

SCALE = "sf0.01"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [(Mo.training_rows, Mo.TRAINING_ROWS_SQL), (Mo.train_test_sides, Mo.TRAIN_TEST_SIDES_SQL)],
    ids=["training_rows", "train_test_sides"],
)
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)


def _train_arrays(sf):
    con = duck(sf)
    rows = con.execute(
        f"SELECT t.features, t.label, s.split FROM ({Mo.TRAINING_ROWS_SQL}) t "
        f"JOIN ({Mo.TRAIN_TEST_SIDES_SQL}) s USING (row_id)"
    ).fetchall()
    train = [(f, y) for f, y, s in rows if s == "train"]
    test = [(f, y) for f, y, s in rows if s == "test"]
    return train, test


def test_linear_matches_direct_least_squares(spark):
    sf = data_dir(SCALE)
    train, test = _train_arrays(sf)
    X = np.array([[1.0] + list(f) for f, _ in train])
    y = np.array([y for _, y in train])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = Mo.linear_fit(spark, sf).first()
    assert got.n_train == len(train)
    assert got.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    assert got.coefficients == pytest.approx(list(beta[1:]), rel=1e-6, abs=1e-8)
    Xt = np.array([[1.0] + list(f) for f, _ in test])
    yt = np.array([y for _, y in test])
    rmse = float(np.sqrt(np.mean((yt - Xt @ beta) ** 2)))
    r = Mo.linear_rmse(spark, sf).first()
    assert r.n_test == len(test) and r.rmse == pytest.approx(rmse, rel=1e-6)
    full = Mo.linear_rating_model(spark, sf).first()
    assert full.rmse == pytest.approx(rmse, rel=1e-6)
    assert full.n_rated == len(train) + len(test)
    r2 = 1 - np.mean((yt - Xt @ beta) ** 2) / np.var(yt)
    assert full.r2 == pytest.approx(r2, rel=1e-6)
    preds = {p.row_id: p.prediction for p in Mo.linear_predictions(spark, sf).collect()}
    assert len(preds) == len(test)


def test_forest_acceptance(spark):
    sf = data_dir(SCALE)
    comp = {r.model: r for r in Mo.model_comparison(spark, sf).collect()}
    lin, forest = comp["linear"], comp["forest"]
    assert lin.n_train == forest.n_train and lin.n_test == forest.n_test
    assert forest.r2 > 0 and forest.rmse <= 1.1 * lin.rmse
    imp = {r.feature: r.importance_pct for r in Mo.forest_importances(spark, sf).collect()}
    assert all(v >= 0 for v in imp.values()) and abs(sum(imp.values()) - 100) < 1e-6
    assert imp["city_avg_rating"] + imp["is_claimed"] + imp["is_gluten_free"] > 50
    fit = Mo.forest_fit(spark, sf).first()
    assert fit.n_trees == 50 and fit.max_depth == 5 and fit.test_r2 > 0


def test_unrated_listings_get_the_least_squares_forecast(spark):
    sf = data_dir(SCALE)
    curated = duck(sf).execute(CURATE_LISTINGS_SQL).df()
    features = curated[FEATURE_COLUMNS].to_numpy(float)
    X = np.column_stack([np.ones(len(curated)), features])
    rated = curated["avg_rating"].to_numpy() > 0
    weights = np.linalg.lstsq(X[rated], curated["avg_rating"].to_numpy()[rated], rcond=None)[0]
    want = dict(zip(curated["row_id"][~rated], X[~rated] @ weights))
    got = {r.row_id: r.predicted_rating for r in Mo.unrated_forecast(spark, sf).collect()}
    assert got == pytest.approx(want, abs=1e-8)


def test_forecast_without_any_rating_is_null(spark):
    columns = {c: 1.0 for c in FEATURE_COLUMNS}
    row = {"row_id": 1, "restaurant_name": "a", "country": "b", "city": "c", "avg_rating": 0.0}
    curated = spark.createDataFrame([row | columns])
    assert [r.predicted_rating for r in Mo.forecast_unrated(curated).collect()] == [None]
    constant = spark.createDataFrame([row | columns, row | columns | {"row_id": 2, "avg_rating": 4.0}])
    assert [r.predicted_rating for r in Mo.forecast_unrated(constant).collect()] == [pytest.approx(4.0)]

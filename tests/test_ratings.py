"""Ratings cleanup, the seeded split and ALS on planted low-rank data (made up for the test)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.plans import ratings as R


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(42)
    users, items = rng.uniform(0.5, 1.5, (100, 2)), rng.uniform(0.5, 1.5, (60, 2))
    full = users @ items.T
    rows = [(str(u), int(i), float(full[u, i])) for u in range(100) for i in range(60) if rng.random() < 0.6]
    rows += [("x", 1, 3.0), (" 7 ", 2, float(full[7, 2])), ("500", 3, 2.0), ("1.5", 4, 1.0), ("8", 5, None)]
    raw = spark.createDataFrame(rows, "users string, movie_id int, rating float")
    split = R.split_ratings(R.clean_ratings(raw))
    train = R.train_side(split).cache()
    model = R.fit_als(train)
    return raw, split, train, model


def test_clean_and_bad_ids(spark):
    raw = spark.createDataFrame(
        [("1", 1, 1.0), (" 2 ", 1, 1.0), ("x", 1, 1.0), ("", 1, 1.0), ("17.0", 1, 1.0), ("1.5", 1, 1.0),
         ("-3", 1, 1.0), ("9999999999", 1, 1.0), ("n/a", 1, None), ("x", 2, 2.0), ("4", 2, None)],
        "users string, movie_id int, rating float")
    assert sorted(r.user_id for r in R.clean_ratings(raw).collect()) == [-3, 1, 2, 4]
    bad = {r.users: r.rows for r in R.bad_user_ids(raw).collect()}
    assert bad == {"x": 2, "": 1, "17.0": 1, "1.5": 1, "9999999999": 1, "n/a": 1}
    assert R.clean_ratings(raw).count() + sum(bad.values()) == raw.count()


def test_split_is_repeatable_and_partition_free(spark):
    rows = [(u, m, float(m % 5)) for u in range(100) for m in range(120)]
    clean = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    a = R.split_ratings(clean)
    b = R.split_ratings(clean.repartition(5, "movie_id").orderBy(F.rand(1)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    share = a.where("split = 'test'").count() / a.count()
    assert 0.185 <= share <= 0.215
    assert a.count() == clean.count()


def test_als_learns_planted_structure(planted):
    raw, split, train, model = planted
    preds = R.holdout_predictions(model, R.test_side(split))
    scored = R.holdout_rmse(preds, train).first()
    assert scored.scored == preds.count() > 0
    assert scored.rmse < scored.baseline_rmse
    train_rmse = R.holdout_rmse(R.holdout_predictions(model, train), train).first()
    assert train_rmse.rmse < train_rmse.baseline_rmse
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_unseen_users_are_dropped(planted, spark):
    _, _, train, model = planted
    unseen = spark.createDataFrame([(777, 3, 2.0), (1, 9999, 1.0)], "user_id int, movie_id int, rating float")
    assert R.holdout_predictions(model, unseen).count() == 0


def test_recommendations_are_the_best_by_factors(planted):
    _, _, train, model = planted
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    ids = np.array(sorted(itf))
    mat = np.stack([itf[i] for i in ids])
    recs = R.recommend_users(model).collect()
    assert {r.user_id for r in recs} == set(uf)
    for r in recs[:20]:
        movies = [e.movie_id for e in r.recommendations]
        scores = [e.rating for e in r.recommendations]
        assert len(set(movies)) == 3 and scores == sorted(scores, reverse=True)
        all_scores = mat @ uf[r.user_id]
        assert min(scores) >= np.max(all_scores[~np.isin(ids, movies)]) - 1e-4
    items = R.recommend_items(model).collect()
    assert {r.movie_id for r in items} == set(itf) and all(len(r.recommendations) == 3 for r in items)


def test_export_appends_maps(planted, spark, scratch):
    raw, *_ = planted
    src = f"{scratch}/ratings"
    raw.write.parquet(src)
    out = f"{scratch}/recs"
    rows = R.recommendation_export(spark, "parquet", {"path": src}, "parquet", {"path": out})
    stored = spark.read.parquet(out)
    assert stored.schema.simpleString() == "struct<user_id:int,recommendations:map<int,float>>"
    assert stored.count() == rows.count()
    assert all(len(r.recommendations) == 3 for r in stored.collect())


def test_movie_rating_summary(spark):
    raw = spark.createDataFrame([("1", 5, 4.0), ("1", 5, None), ("x", 5, 2.0), ("2", 6, None)], "users string, movie_id int, rating float")
    got = {r.movie_id: (r.ratings, r.avg_rating, r.raters) for r in R.movie_rating_summary(raw).collect()}
    assert got == {5: (2, 3.0, 2), 6: (0, None, 1)}


def test_fits_are_repeatable(planted):
    _, split, train, model = planted
    again = R.fit_als(R.train_side(split))
    first = {(r.side, r.id): list(r.features) for r in R.factors(model).collect()}
    second = {(r.side, r.id): list(r.features) for r in R.factors(again).collect()}
    assert first == second


def test_parameter_search_compares_all_settings_on_the_same_rows(spark):
    rng = np.random.default_rng(3)
    likes, traits = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    rows = [(u, m, float(likes[u] @ traits[m] + 3)) for u in range(60) for m in range(40) if rng.random() < 0.5]
    clean = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    found = R.search_als_parameters(clean, ranks=(1, 3), regularisations=(0.01, 3.0)).collect()
    assert len(found) == 4 and len({r.scored for r in found}) == 1 and found[0].scored > 0
    best = min(found, key=lambda r: r.validation_rmse)
    assert [r for r in found if r.chosen] == [best] and best["rank"] == 3 and best.regularisation == 0.01
    assert best.test_rmse < 1 and all(r.test_rmse is None for r in found if not r.chosen)

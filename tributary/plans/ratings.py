"""Ratings cleanup, a repeatable train/test split, and explicit-feedback ALS.

Raw ratings hold the user id as text. The cast is lenient: surrounding
spaces are removed and only an optionally signed decimal integer within int
range becomes an id; anything else is null and set aside, never an error.

The split hashes each row's values with the seed, so it depends neither on
partitioning nor on row order, and reruns give the same sides. Identical rows
always land on the same side.

The model is MLlib's ALS (rank 10, 5 iterations, regularisation 0.01). Scores
are dot products of user and movie factors; recommendations come from
`recommendForAllUsers` / `recommendForAllItems`, which compute blocked top-k
per user or item without materialising all pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.maps import entries_to_map
from tributary.functions.numbers import parse_int
from tributary.operators.caching import cached
from tributary.operators.joins import pair_sum_counts
from tributary.operators.similarity import most_similar
from tributary.session import scratch_path
from tributary.sources.external import append_external, read_external
from tributary.sources.sinks import stored

DEFAULT_SEED = 42
DEFAULT_WEIGHTS = (0.8, 0.2)
# Resolution of the hash-based split: values fall in [0, 2^30).
_SPLIT_BUCKETS = 1 << 30


def parse_user_id(users: str = "users") -> F.Column:
    """Lenient int from user-id text; null for 'x', '', '1.5', '17.0', 'n/a' or out of range."""
    return parse_int(F.trim(F.col(users)))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """(user_id int, movie_id int, rating float) for rows with a valid user id, repeats kept."""
    return (
        raw.select(parse_user_id().alias("user_id"), F.col("movie_id").cast("int"), F.col("rating").cast("float"))
        .where(F.col("user_id").isNotNull())
    )


def bad_user_ids(raw: DataFrame) -> DataFrame:
    """(users, rows): raw user-id texts that do not cast, with how many rows carry them."""
    return raw.where(parse_user_id().isNull()).groupBy("users").agg(F.count(F.lit(1)).alias("rows"))


def split_ratings(clean: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED,
                  names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Clean rows with a non-null rating, each tagged with its side in `split`.

    A row's side is a function of its values and the seed only.
    """
    if len(weights) != len(names) or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative, one per name")
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), "user_id", "movie_id", "rating"), F.lit(_SPLIT_BUCKETS)) / F.lit(float(_SPLIT_BUCKETS))
    side = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        side = (F.when(u < F.lit(bound), F.lit(name)) if side is None else side.when(u < F.lit(bound), F.lit(name)))
    side = F.lit(names[-1]) if side is None else side.otherwise(F.lit(names[-1]))
    return clean.where(F.col("rating").isNotNull()).withColumn("split", side)


def train_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def test_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").drop("split")


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01, seed: int = DEFAULT_SEED,
            num_blocks: int = 10, checkpoint_interval: int = 10) -> ALSModel:
    """Explicit-feedback ALS on (user_id, movie_id, rating); unseen ids are dropped at scoring.

    The model depends on `num_blocks`, the number of user and of item blocks, so it
    never follows the cluster: raise it for more ratings, and keep it to get the same
    model again. With more iterations than `checkpoint_interval`, factors are
    checkpointed at that interval if the session has a checkpoint folder.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
        userCol="user_id", itemCol="movie_id", ratingCol="rating",
        coldStartStrategy="drop", implicitPrefs=False,
        numUserBlocks=num_blocks, numItemBlocks=num_blocks, checkpointInterval=checkpoint_interval,
    )
    return als.fit(train)


def factors(model: ALSModel) -> DataFrame:
    """(side, id, features): user and movie factor vectors in one table."""
    return model.userFactors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.itemFactors.select(F.lit("movie").alias("side"), "id", "features")
    )


def holdout_predictions(model: ALSModel, test: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, prediction) for test rows whose user and movie were trained."""
    return model.transform(test).select(
        "user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction")
    ).where(~F.isnan("prediction"))


def holdout_rmse(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """(scored, rmse, baseline_rmse): model error and the error of predicting the training mean."""
    mean = train.agg(F.avg("rating")).first()[0]
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    base = F.col("rating").cast("double") - F.lit(mean)
    return predictions.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )



def search_als_parameters(
    clean: DataFrame, ranks: Sequence[int] = (5, 10), regularisations: Sequence[float] = (0.01, 0.1, 0.3), seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(rank, regularisation, scored, validation_rmse, chosen, test_rmse): one row per setting.

    Every setting is fitted on the same part of the training side and compared on the rest of it. Only then is the one of
    least error fitted on the whole training side and measured on the test side. Equal errors go to the smaller rank,
    then to the stronger regularisation.
    """
    spark = clean.sparkSession
    sides = split_ratings(clean, seed=seed)
    inner = split_ratings(train_side(sides), seed=seed + 1, names=("fitting", "validation"))
    rows = stored(inner.unionByName(sides.where("split = 'test'")), "ratings-three-ways")
    side = {name: rows.where(F.col("split") == name).drop("split") for name in ("fitting", "validation", "test")}

    def error(train: DataFrame, held_out: DataFrame, rank: int, regularisation: float) -> tuple[int, float | None]:
        found = holdout_predictions(fit_als(train, rank=rank, reg_param=regularisation), held_out)
        return found.agg(F.count(F.lit(1)), F.sqrt(F.avg((F.col("rating").cast("double") - F.col("prediction")) ** 2))).first()

    with cached(side["fitting"]) as fitting:
        results = [(rank, strength, *error(fitting, side["validation"], rank, strength)) for rank in ranks for strength in regularisations]
    best = min((r for r in results if r[3] is not None), key=lambda r: (r[3], r[0], -r[1]), default=None)
    test_error = error(rows.where("split != 'test'").drop("split"), side["test"], *best[:2])[1] if best else None
    return spark.createDataFrame(
        [(*r, r is best, test_error if r is best else None) for r in results],
        "rank int, regularisation double, scored bigint, validation_rmse double, chosen boolean, test_rmse double")


def similar_movies(clean: DataFrame, k: int = 10) -> DataFrame:
    """(movie_id, similar_movie_id, similarity, common_users): the `k` movies rated most alike by the same users.

    A user's repeated ratings of a movie count as one, their mean.
    """
    rated = clean.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    scores = rated.groupBy(F.col("user_id").alias("user"), F.col("movie_id").cast("long").alias("item")).agg(F.avg(F.col("rating").cast("double")).alias("score"))
    return most_similar(scores, k).select(
        F.col("item").cast("int").alias("movie_id"), F.col("similar").cast("int").alias("similar_movie_id"), "similarity", "common_users")

def recommend_users(model: ALSModel, k: int = 3) -> DataFrame:
    """(user_id, recommendations array<struct<movie_id, rating>>): best k movies per user, best first."""
    return model.recommendForAllUsers(k).select("user_id", "recommendations")


def recommend_items(model: ALSModel, k: int = 3) -> DataFrame:
    """(movie_id, recommendations array<struct<user_id, rating>>): best k users per movie, best first."""
    return model.recommendForAllItems(k).select("movie_id", "recommendations")


def recommendation_rows(model: ALSModel, k: int = 3) -> DataFrame:
    """(user_id, recommendations map<int,float>): top k movies per user as a map."""
    return recommend_users(model, k).select("user_id", entries_to_map("recommendations").alias("recommendations"))


def movie_rating_summary(raw: DataFrame) -> DataFrame:
    """(movie_id, ratings, avg_rating, raters) from all raw rows, whatever their user text."""
    return raw.groupBy("movie_id").agg(
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("users").alias("raters"),
    )


def recommendation_export(
    spark: SparkSession,
    source_format: str,
    source_options: Mapping[str, str],
    sink_format: str,
    sink_options: Mapping[str, str],
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Whole job: read raw ratings from a store, fit on the training split and
    append each trained user's top-k map to the recommendation table.

    Returns the rows that were appended (computed once and written once).
    """
    raw = read_external(spark, source_format, source_options)
    split = split_ratings(clean_ratings(raw), seed=seed)
    model = fit_als(train_side(split), seed=seed)
    rows = recommendation_rows(model, k)
    append_external(rows, sink_format, sink_options)
    return rows


def movie_pair_sum(raw: DataFrame, target: int = 301) -> DataFrame:
    """(pairs, found): ordered pairs of rating rows whose movie ids add up to `target`.

    A row may pair with itself (rows carry no identity), so every other pair
    counts in both orders and a movie id equal to half the target pairs with
    itself. Movie ids are counted first, so repeated ids never multiply rows.
    """
    return pair_sum_counts(raw, "movie_id", target, allow_self=True)


# Jobs over a folder of parquet tables.


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_external(spark, "parquet", {"path": f"{base.rstrip('/')}/ratings.parquet"})


def _model_and_split(spark: SparkSession, base: str):
    split = split_ratings(clean_ratings(_raw(spark, base)))
    return fit_als(train_side(split)), split


def run_ratings_clean(spark: SparkSession, base: str) -> DataFrame:
    """Ratings with a leniently cast user id; rows without a valid user are dropped."""
    return clean_ratings(_raw(spark, base))


def run_bad_user_ids(spark: SparkSession, base: str) -> DataFrame:
    return bad_user_ids(_raw(spark, base))


def run_ratings_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded, repeatable 80/20 split of the clean ratings."""
    return split_ratings(clean_ratings(_raw(spark, base)))


def run_als_factors(spark: SparkSession, base: str) -> DataFrame:
    """User and movie factor vectors fitted by ALS on the training split."""
    model, _ = _model_and_split(spark, base)
    return factors(model)


def run_als_holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for held-out ratings whose user and movie were trained."""
    model, split = _model_and_split(spark, base)
    return holdout_predictions(model, test_side(split))


def run_als_holdout_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Held-out RMSE of the model next to a training-mean baseline."""
    model, split = _model_and_split(spark, base)
    return holdout_rmse(holdout_predictions(model, test_side(split)), train_side(split))


def run_recommend_for_users(spark: SparkSession, base: str) -> DataFrame:
    """Best 3 movies for every trained user, best first."""
    model, _ = _model_and_split(spark, base)
    return recommend_users(model)


def run_recommend_for_items(spark: SparkSession, base: str) -> DataFrame:
    """Best 3 users for every trained movie, best first."""
    model, _ = _model_and_split(spark, base)
    return recommend_items(model)


def run_movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return movie_rating_summary(_raw(spark, base))


def run_recommendation_export(spark: SparkSession, base: str) -> DataFrame:
    """Export to a new parquet table under the checkpoint root and return what was appended."""
    sink = scratch_path(spark, "recommendations")
    recommendation_export(spark, "parquet", {"path": f"{base.rstrip('/')}/ratings.parquet"}, "parquet", {"path": sink})
    return read_external(spark, "parquet", {"path": sink})


def run_movie_pair_sum(spark: SparkSession, base: str) -> DataFrame:
    return movie_pair_sum(_raw(spark, base))


def run_als_parameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Choose rank and regularisation on validation ratings, then measure the chosen model on the test ratings."""
    return search_als_parameters(clean_ratings(_raw(spark, base)))


def run_similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """For every movie, the 10 movies rated most alike by the same users."""
    return similar_movies(clean_ratings(_raw(spark, base)))

"""Film recommendations: unseen films for every rater, from factors learned on all ratings.

A rate is predicted as the film's mean, drawn towards the overall mean while few have rated
it, plus what the user's and the film's factors add. Spark's alternating least squares learns
the factors on the cluster. The catalog is a small table of fixed size, so every task
gets the factors of all films and scores its own users against them, a few
hundred at a time; the scores of all pairs are never held or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.tables import read_table

RANK, ITERATIONS, REGULARISATION = 12, 8, 0.15
# Ratings of the overall mean that every film starts with.
PRIOR_RATINGS = 10
USERS_AT_ONCE = 256
# Above this number of films their factors should not be sent to every task.
MOST_FILMS = 1_000_000


def film_means(ratings: DataFrame) -> DataFrame:
    """Each rated film's mean rate, drawn towards the mean of all rates."""
    rated = ratings.where("rate IS NOT NULL")
    overall = rated.agg(F.avg("rate").alias("overall"))
    prior = F.lit(float(PRIOR_RATINGS))
    return (rated.groupBy("movieid").agg(F.sum("rate").alias("total"), F.count("rate").alias("n"))
            .join(F.broadcast(overall))  # a single row
            .select("movieid", ((F.col("total") + prior * F.col("overall")) / (F.col("n") + prior)).alias("mean")))


def _scorer(ids: np.ndarray, means: np.ndarray, factors: np.ndarray,
            top: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores batches of users; ``ids`` ascend, so equal scores come in the order of the films' ids."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                users = batch.iloc[start:start + USERS_AT_ONCE]
                scores = means + np.array(users["features"].tolist(), dtype=np.float64) @ factors.T
                out = []
                for user, seen, row in zip(users["userid"], users["seen"], scores):
                    row[np.isin(ids, seen)] = -np.inf
                    best = np.argsort(-row, kind="stable")[:top]
                    best = best[np.isfinite(row[best])]
                    out.append(pd.DataFrame({"userid": user, "rank": np.arange(1, len(best) + 1, dtype=np.int32),
                                             "movieid": ids[best], "predicted_rate": row[best]}))
                yield pd.concat(out)
    return run


def recommend_films(ratings: DataFrame, catalog: DataFrame, top: int = 10, seed: int = 11) -> DataFrame:
    """The ``top`` films of the catalog with the greatest predicted rate that each user has not seen.

    Users are those with at least one rate; a row without a rate still counts as seen. Films that
    nobody has rated are not recommended. Ids must fit 32 bits, which the model asks for.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = ratings.where("userid IS NOT NULL AND movieid IS NOT NULL")
    means = film_means(rows)
    rates = rows.where("rate IS NOT NULL").groupBy("userid", "movieid").agg(F.avg("rate").alias("rate"))
    left = rates.join(means, "movieid").select("userid", "movieid", (F.col("rate") - F.col("mean")).alias("left"))
    if left.isEmpty():
        return spark.createDataFrame([], "userid long, rank int, movieid long, moviename string, predicted_rate double")
    model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, userCol="userid", itemCol="movieid",
                ratingCol="left", seed=seed).fit(left)
    names = catalog.select("movieid", "moviename")
    films = (model.itemFactors.withColumn("movieid", F.col("id").cast("long")).join(means, "movieid")
             .join(names, "movieid", "left_semi").select("movieid", "mean", "features").limit(MOST_FILMS + 1).toPandas())
    if len(films) > MOST_FILMS:
        raise ValueError(f"the catalog has more than {MOST_FILMS} rated films")
    films = films.sort_values("movieid")
    factors = np.array(films["features"].tolist(), dtype=np.float64).reshape(len(films), RANK)
    seen = rows.groupBy("userid").agg(F.collect_set("movieid").alias("seen"))
    users = model.userFactors.withColumn("userid", F.col("id").cast("long")).join(seen, "userid")
    scored = users.select("userid", "features", "seen").mapInPandas(
        _scorer(films["movieid"].to_numpy(np.int64), films["mean"].to_numpy(np.float64), factors, top),
        "userid long, rank int, movieid long, predicted_rate double")
    return scored.join(names, "movieid").select("userid", "rank", "movieid", "moviename", "predicted_rate")


def film_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_films(read_table(spark, tables_dir, "film_ratings"), read_table(spark, tables_dir, "film_catalog"))

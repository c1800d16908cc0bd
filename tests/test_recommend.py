"""Film recommendations, on made-up ratings with two tastes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.plans.recommend import film_means, recommend_films
from tidewater.sources.tables import FILM_RATING_SCHEMA, FILM_SCHEMA, read_table


def test_unseen_films_of_the_users_taste(spark):
    rng = random.Random(3)
    rows = [(u, m, float(rng.choice([4, 5]) if u % 2 == m % 2 else rng.choice([1, 2])), "1")
            for u in range(60) for m in range(40) if rng.random() < 0.6]
    rows += [(1, 41, None, "1"), (2, 41, 3.0, "1"), (900, 5, None, "1"), (901, 5, 5.0, "1"), (901, 5, 5.0, "1"),
             (2, 99, 5.0, "1"), (None, 5, 1.0, "1"), (3, None, 1.0, "1")]
    catalog = [(m, f"Film {m}", "Drama") for m in range(45)]
    got = recommend_films(spark.createDataFrame(rows, FILM_RATING_SCHEMA),
                          spark.createDataFrame(catalog, FILM_SCHEMA), top=5).collect()
    seen = {r[:2] for r in rows}
    rated = {r[1] for r in rows if r[2] is not None}
    by_user = {}
    for r in got:
        assert (r.userid, r.movieid) not in seen and r.movieid in rated and r.moviename == f"Film {r.movieid}"
        by_user.setdefault(r.userid, []).append((r.rank, -r.predicted_rate, r.movieid))
    assert set(by_user) == {r[0] for r in rows if r[2] is not None and r[0] is not None}
    for films in by_user.values():
        films.sort()
        assert [f[0] for f in films] == list(range(1, len(films) + 1)) and len(films) <= 5
        assert [f[1:] for f in films] == sorted(f[1:] for f in films)
    firsts = [(u, m) for u, films in by_user.items() if u < 60 for rank, _, m in films if rank <= 3 and m < 40]
    assert sum(u % 2 == m % 2 for u, m in firsts) > 0.95 * len(firsts)


def test_no_ratings_no_recommendations(spark):
    empty = spark.createDataFrame([(1, 1, None, "1")], FILM_RATING_SCHEMA)
    assert recommend_films(empty, spark.createDataFrame([(1, "a", "b")], FILM_SCHEMA)).collect() == []
    assert film_means(empty).collect() == []


def test_recommended_films_are_rated_above_the_mean(spark, data_root):
    ratings, catalog = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("film_ratings", "film_catalog"))
    found = recommend_films(ratings, catalog)
    means = ratings.where("rate IS NOT NULL").groupBy("movieid").agg(F.avg("rate").alias("mean"))
    recommended = found.join(means, "movieid").agg(F.avg("mean")).first()[0]
    assert recommended - ratings.agg(F.avg("rate")).first()[0] >= 0.3

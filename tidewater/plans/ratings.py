"""Film rating analyses over ``film_ratings``, ``film_users`` and ``film_catalog``.

Ratings are the large, skewed side (one film and one user are hot); users and
films are dimensions. Aggregations combine map-side before the shuffle, and
top-k steps run as a distributed ``TakeOrderedAndProject`` rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.relational import top_k
from tidewater.sources.tables import read_table

DEFAULT_MOVIE = 2116


def _load(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "film_ratings"),
            read_table(spark, tables_dir, "film_users"),
            read_table(spark, tables_dir, "film_catalog"))


def rating_by_age(ratings: DataFrame, users: DataFrame, movie: int = DEFAULT_MOVIE) -> DataFrame:
    """Average rating of one film per rater age; unknown raters form the NULL age."""
    rated = ratings.where(F.col("movieid") == movie).select("userid", "rate")
    return (rated.join(users.select("userid", "age"), "userid", "left")
            .groupBy("age").agg(F.avg("rate").alias("avg_rate")))


def top_reviewer(ratings: DataFrame, users: DataFrame, sex: str = "F") -> DataFrame:
    """The user of ``sex`` with the most rating rows (ties to the lowest id), and that count."""
    # Counting first lets a very active user reach the join as one row.
    counts = ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("cnt"))
    rated = (counts.join(users.where(F.col("sex") == sex).select("userid"), "userid")
             .groupBy("userid").agg(F.sum("cnt").alias("cnt")))
    return top_k(rated, [F.col("cnt").desc(), F.col("userid").asc()], 1)


def top_movies_by_sex(ratings: DataFrame, users: DataFrame, films: DataFrame,
                      sex: str = "M", min_count: int = 50, k: int = 10) -> DataFrame:
    """The k films rated highest by one sex among those with more than ``min_count`` such ratings."""
    joined = ratings.select("userid", "movieid", "rate").join(
        users.where(F.col("sex") == sex).select("userid"), "userid")
    per_film = (joined.groupBy("movieid")
                .agg(F.avg("rate").alias("avgrate"), F.count(F.lit(1)).alias("total"))
                .where(F.col("total") > min_count))
    best = top_k(per_film, [F.col("avgrate").desc_nulls_last(), F.col("movieid").asc()], k)
    return (best.join(films.select("movieid", F.col("moviename").alias("name")), "movieid", "left")
            .select(F.lit(sex).alias("sex"), "movieid", "name", "avgrate", "total"))


def top_reviewer_favourites(ratings: DataFrame, users: DataFrame, films: DataFrame,
                            sex: str = "F", k: int = 10) -> DataFrame:
    """All-user average rating of the k films the most active user of ``sex`` rated highest.

    Her rows are ordered by rate, then ``times`` as text, both descending,
    then film id; the reviewer is a one-row table, so joining it is a broadcast.
    """
    reviewer = F.broadcast(top_reviewer(ratings, users, sex).select("userid"))
    her_rows = ratings.join(reviewer, "userid")
    picked = top_k(her_rows, [F.col("rate").desc_nulls_last(), F.col("times").desc(),
                              F.col("movieid").asc()], k).select("movieid").distinct()
    averages = (ratings.join(F.broadcast(picked), "movieid")
                .groupBy("movieid").agg(F.avg("rate").alias("avgrate")))
    return (averages.join(films.select("movieid", "moviename"), "movieid", "left")
            .select("movieid", "moviename", "avgrate"))


# ------------------------------------------------------------------ jobs

def rating_by_age_job(spark: SparkSession, tables_dir: str, movie: int = DEFAULT_MOVIE) -> DataFrame:
    ratings, users, _ = _load(spark, tables_dir)
    return rating_by_age(ratings, users, movie)


def top_female_reviewer_job(spark: SparkSession, tables_dir: str, sex: str = "F") -> DataFrame:
    ratings, users, _ = _load(spark, tables_dir)
    return top_reviewer(ratings, users, sex)


def top_movies_by_sex_job(spark: SparkSession, tables_dir: str, sex: str = "M",
                          min_count: int = 50, k: int = 10) -> DataFrame:
    return top_movies_by_sex(*_load(spark, tables_dir), sex=sex, min_count=min_count, k=k)


def top_reviewer_favourites_job(spark: SparkSession, tables_dir: str, sex: str = "F",
                                k: int = 10) -> DataFrame:
    return top_reviewer_favourites(*_load(spark, tables_dir), sex=sex, k=k)


# ------------------------------------------------------------------ reference SQL

RATING_BY_AGE_SQL = """
SELECT u.age, avg(r.rate) AS avg_rate
FROM film_ratings r LEFT JOIN film_users u ON r.userid = u.userid
WHERE r.movieid = 2116 GROUP BY u.age
"""

TOP_FEMALE_REVIEWER_SQL = """
SELECT r.userid, count(*) AS cnt
FROM film_ratings r JOIN film_users u ON r.userid = u.userid
WHERE u.sex = 'F' GROUP BY r.userid ORDER BY cnt DESC, r.userid LIMIT 1
"""

TOP_MOVIES_BY_SEX_SQL = """
WITH f AS (
  SELECT r.movieid, avg(r.rate) AS avgrate, count(*) AS total
  FROM film_ratings r JOIN film_users u ON r.userid = u.userid
  WHERE u.sex = 'M' GROUP BY r.movieid HAVING count(*) > 50
  ORDER BY avgrate DESC NULLS LAST, movieid LIMIT 10)
SELECT 'M' AS sex, f.movieid, c.moviename AS name, f.avgrate, f.total
FROM f LEFT JOIN film_catalog c ON f.movieid = c.movieid
"""

TOP_REVIEWER_FAVOURITES_SQL = """
WITH who AS (
  SELECT r.userid FROM film_ratings r JOIN film_users u ON r.userid = u.userid
  WHERE u.sex = 'F' GROUP BY r.userid ORDER BY count(*) DESC, r.userid LIMIT 1),
picked AS (
  SELECT DISTINCT movieid FROM (
    SELECT movieid FROM film_ratings WHERE userid = (SELECT userid FROM who)
    ORDER BY rate DESC NULLS LAST, times DESC, movieid LIMIT 10))
SELECT p.movieid, c.moviename, (SELECT avg(rate) FROM film_ratings r WHERE r.movieid = p.movieid) AS avgrate
FROM picked p LEFT JOIN film_catalog c ON p.movieid = c.movieid
"""

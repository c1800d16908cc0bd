"""Licence-plate lottery analysis.

``apply`` holds one row per ticket (an applicant with multiplier m has m
identical rows in a draw); ``lucky`` holds one row per win. Draws are
``yyyyMM`` text and are compared as text.

Every aggregate is a ``groupBy`` with map-side partial aggregation, so hot
applicants or draws are combined before the shuffle. Where the project's job
joins winners to applications row by row, the counts are derived from
per-applicant aggregates instead (``a x b`` rather than materialising the
``a x b`` joined rows); the result is the same, the shuffle is not.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import ratio_half_up
from tidewater.operators.cogroup import cogroup, flatten_pairs
from tidewater.session import job_dir
from tidewater.sources.files import sink_csv
from tidewater.sources.tables import read_table

DEFAULT_SINCE = "201601"
DEFAULT_YEAR = "2018"


def load_plates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "plate_applications"),
            read_table(spark, tables_dir, "plate_winners"))


# ------------------------------------------------------------------ operators

def headcounts(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """Ticket rows, winner rows and distinct (draw, applicant) pairs, in one row."""
    tagged = (apply.select(F.lit(True).alias("is_ticket"), "batch_num", "car_num")
              .unionByName(lucky.select(F.lit(False).alias("is_ticket"), "batch_num", "car_num")))
    pair = F.when(F.col("is_ticket"), F.struct("batch_num", "car_num"))
    return tagged.agg(
        F.count_if(F.col("is_ticket")).alias("apply_cnt"),
        F.count_if(~F.col("is_ticket")).alias("lucky_cnt"),
        F.count_distinct(pair).alias("distinct_apply_cnt"),
    )


def draws_per_applicant(apply: DataFrame) -> DataFrame:
    """``car_num`` and ``draws``, the number of distinct draws it entered."""
    return apply.groupBy("car_num").agg(F.count_distinct("batch_num").alias("draws"))


def _histogram(df: DataFrame, value: str) -> DataFrame:
    return (df.groupBy(F.col(value).cast("bigint").alias("x_axis"))
            .agg(F.count(F.lit(1)).alias("y_axis")))


def attempt_histogram(apply: DataFrame) -> DataFrame:
    """Applicants (``y_axis``) per number of draws entered (``x_axis``)."""
    return _histogram(draws_per_applicant(apply), "draws")


def winner_attempts(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """The attempt histogram for winners, with winner rows not de-duplicated.

    Joining distinct (draw, applicant) pairs to every winner row gives
    ``draws x wins`` rows per applicant; that product is computed directly.
    """
    wins = lucky.groupBy("car_num").agg(F.count(F.lit(1)).alias("wins"))
    joined = draws_per_applicant(apply).join(wins, "car_num")
    return _histogram(joined.select((F.col("draws") * F.col("wins")).alias("x")), "x")


def win_rate(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """Per draw: distinct applicants, winner rows and their ratio.

    Draws without a winner row or without applications drop out.
    """
    denominators = apply.groupBy("batch_num").agg(
        F.count_distinct("car_num").alias("denominator"))
    molecules = lucky.groupBy("batch_num").agg(F.count(F.lit(1)).alias("molecule"))
    return (denominators.join(molecules, "batch_num")
            .select("batch_num", "denominator", "molecule",
                    ratio_half_up(F.col("molecule"), F.col("denominator")).alias("ratio")))


def win_rate_year(apply: DataFrame, lucky: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """``win_rate`` for the draws whose number starts with ``year``.

    The prefix filter is applied to both inputs so it reaches both scans.
    """
    return win_rate(apply.where(F.col("batch_num").startswith(year)),
                    lucky.where(F.col("batch_num").startswith(year)))


def max_tickets_per_draw(apply: DataFrame) -> DataFrame:
    """``car_num`` and ``multiplier``: its most tickets in any one draw."""
    return (apply.groupBy("car_num", "batch_num").agg(F.count(F.lit(1)).alias("tickets"))
            .groupBy("car_num").agg(F.max("tickets").alias("multiplier")))


def winner_multipliers(apply: DataFrame, lucky: DataFrame,
                       since: str = DEFAULT_SINCE) -> DataFrame:
    """Winners since a draw, counted by their highest tickets-per-draw multiplier.

    As in the project's job, each winner row since the cut multiplies the
    ticket count of every draw (all draws), so a repeated win doubles it.
    """
    wins = (lucky.where(F.col("batch_num") >= since)
            .groupBy("car_num").agg(F.count(F.lit(1)).alias("wins")))
    tickets = apply.join(wins.select("car_num"), "car_num", "left_semi")
    per_winner = (max_tickets_per_draw(tickets).join(wins, "car_num")
                  .select((F.col("multiplier") * F.col("wins")).alias("multiplier")))
    return per_winner.groupBy("multiplier").agg(F.count(F.lit(1)).alias("cnt"))


def rate_by_multiplier(apply: DataFrame, lucky: DataFrame,
                       since: str = DEFAULT_SINCE) -> DataFrame:
    """Per ticket multiplier among applicants since a draw: applicants, winners, ratio."""
    applicants = (max_tickets_per_draw(apply.where(F.col("batch_num") >= since))
                  .groupBy("multiplier").agg(F.count(F.lit(1)).alias("apply_cnt")))
    winners = winner_multipliers(apply, lucky, since).withColumnRenamed("cnt", "lucky_cnt")
    joined = applicants.join(winners, "multiplier", "left").na.fill(0, ["lucky_cnt"])
    return joined.select(
        F.col("multiplier").cast("bigint").alias("multiplier"), "apply_cnt", "lucky_cnt",
        ratio_half_up(F.col("lucky_cnt"), F.col("apply_cnt")).alias("ratio"))


def never_won(apply: DataFrame, lucky: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Applicants who entered a draw since ``since`` and never won any draw."""
    # Both sides are reduced to distinct applicants first, combining repeats map-side,
    # so a frequent applicant reaches the anti join as one row.
    entrants = apply.where(F.col("batch_num") >= since).select("car_num").distinct()
    return entrants.join(lucky.select("car_num").distinct(), "car_num", "left_anti")


def plate_bags(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """Per applicant in either table: sorted bags of ticket draws and of winning draws."""
    return cogroup({"tickets": (apply, "car_num", "batch_num"),
                    "wins": (lucky, "car_num", "batch_num")}, key="car_num")


def plate_pairs(bags: DataFrame) -> DataFrame:
    """Every (ticket draw, winning draw) pair per applicant, from bags already built."""
    return flatten_pairs(bags, "car_num", "tickets", "wins", "apply_batch", "win_batch")


def plate_pairs_joined(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """The same pairs as ``plate_pairs(plate_bags(...))``, computed as the inner join
    on ``car_num`` that the flattened bags stand for.

    No applicant's draws are gathered into one array: the join shuffles rows by
    applicant, and adaptive skew-join splitting spreads a hot applicant's ticket
    rows over several tasks, each pairing them with that applicant's wins.
    """
    return (apply.select("car_num", F.col("batch_num").alias("apply_batch"))
            .join(lucky.select("car_num", F.col("batch_num").alias("win_batch")), "car_num")
            .select("car_num", "apply_batch", "win_batch"))


def repeat_winners(apply: DataFrame, lucky: DataFrame) -> DataFrame:
    """Applicants who won in more than one draw: wins, first and last winning draw,
    and the draws they entered strictly between those two wins.

    Checks the re-entry rule (winners leave, a few re-enter and win again).
    Winner rows are de-duplicated per draw; entries count distinct draws.
    """
    wins = (lucky.select("car_num", "batch_num").distinct()
            .groupBy("car_num").agg(F.count(F.lit(1)).alias("wins"),
                                    F.min("batch_num").alias("first_win"),
                                    F.max("batch_num").alias("last_win"))
            .where(F.col("wins") > 1))
    entries = apply.select("car_num", "batch_num").distinct().join(wins, "car_num")
    between = (entries.where((F.col("batch_num") > F.col("first_win"))
                             & (F.col("batch_num") < F.col("last_win")))
               .groupBy("car_num").agg(F.count(F.lit(1)).alias("draws_between")))
    return (wins.join(between, "car_num", "left").na.fill(0, ["draws_between"])
            .select("car_num", F.col("wins").cast("bigint").alias("wins"), "first_win", "last_win",
                    F.col("draws_between").cast("bigint").alias("draws_between")))


# ------------------------------------------------------------------ jobs

def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headerless CSV and return the folder read back with its schema."""
    sink_csv(df, path)
    return df.sparkSession.read.schema(df.schema).csv(path)


def headcounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headcounts(*load_plates(spark, tables_dir))


def attempt_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply, _ = load_plates(spark, tables_dir)
    return _written(attempt_histogram(apply), job_dir(spark, "lottery_attempt_histogram"))


def winner_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(winner_attempts(*load_plates(spark, tables_dir)),
                    job_dir(spark, "lottery_winner_attempts"))


def win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(win_rate(*load_plates(spark, tables_dir)),
                    job_dir(spark, "lottery_win_rate"))


def win_rate_year_job(spark: SparkSession, tables_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return _written(win_rate_year(*load_plates(spark, tables_dir), year=year),
                    job_dir(spark, "lottery_win_rate_year"))


def winner_multipliers_job(spark: SparkSession, tables_dir: str,
                           since: str = DEFAULT_SINCE) -> DataFrame:
    return _written(winner_multipliers(*load_plates(spark, tables_dir), since=since),
                    job_dir(spark, "lottery_winner_multipliers"))


def rate_by_multiplier_job(spark: SparkSession, tables_dir: str,
                           since: str = DEFAULT_SINCE) -> DataFrame:
    return _written(rate_by_multiplier(*load_plates(spark, tables_dir), since=since),
                    job_dir(spark, "lottery_rate_by_multiplier"))


def never_won_job(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    return never_won(*load_plates(spark, tables_dir), since=since)


def repeat_winners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_winners(*load_plates(spark, tables_dir))


def cogroup_plates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_bags(*load_plates(spark, tables_dir))


def cogroup_plates_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_pairs_joined(*load_plates(spark, tables_dir))


def lottery_analysis_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         year: str = DEFAULT_YEAR, since: str = DEFAULT_SINCE) -> DataFrame:
    """The whole lottery job: every result written to its own CSV folder.

    Returns one row per result with its folder and the number of rows read
    back from it.
    """
    apply, lucky = load_plates(spark, tables_dir)
    # Seven results read the same two tables: keep them (memory, then disk) for the job.
    apply = apply.persist(StorageLevel.MEMORY_AND_DISK)
    lucky = lucky.persist(StorageLevel.MEMORY_AND_DISK)
    out_dir = out_dir or job_dir(spark, "lottery_analysis")
    results = {
        "headcounts": headcounts(apply, lucky),
        "attempt_histogram": attempt_histogram(apply),
        "winner_attempts": winner_attempts(apply, lucky),
        "win_rate": win_rate(apply, lucky),
        "win_rate_year": win_rate_year(apply, lucky, year),
        "winner_multipliers": winner_multipliers(apply, lucky, since),
        "rate_by_multiplier": rate_by_multiplier(apply, lucky, since),
    }
    summary = None
    try:
        for name, df in results.items():
            path = f"{out_dir}/{name}"
            sink_csv(df, path)
            back = spark.read.schema(df.schema).csv(path)
            row = back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("result"), F.lit(path).alias("path"), "rows")
            summary = row if summary is None else summary.unionByName(row)
    finally:
        apply.unpersist()
        lucky.unpersist()
    return summary


# ------------------------------------------------------------------ reference SQL
# Each statement states the result over views named like the tables.

HEADCOUNTS_SQL = """
SELECT (SELECT count(*) FROM plate_applications) AS apply_cnt,
       (SELECT count(*) FROM plate_winners) AS lucky_cnt,
       (SELECT count(*) FROM (SELECT DISTINCT batch_num, car_num FROM plate_applications)) AS distinct_apply_cnt
"""

ATTEMPT_HISTOGRAM_SQL = """
SELECT x AS x_axis, count(*) AS y_axis
FROM (SELECT car_num, count(DISTINCT batch_num) AS x FROM plate_applications GROUP BY car_num)
GROUP BY x
"""

WINNER_ATTEMPTS_SQL = """
WITH pairs AS (SELECT DISTINCT batch_num, car_num FROM plate_applications),
joined AS (SELECT p.car_num FROM pairs p JOIN plate_winners w ON p.car_num = w.car_num)
SELECT x AS x_axis, count(*) AS y_axis
FROM (SELECT car_num, count(*) AS x FROM joined GROUP BY car_num)
GROUP BY x
"""

WIN_RATE_SQL = """
WITH d AS (SELECT batch_num, count(DISTINCT car_num) AS denominator FROM plate_applications GROUP BY batch_num),
m AS (SELECT batch_num, count(*) AS molecule FROM plate_winners GROUP BY batch_num)
SELECT d.batch_num, denominator, molecule,
       CAST(round(CAST(molecule AS DECIMAL(20,0)) / CAST(denominator AS DECIMAL(20,0)), 5) AS DOUBLE) AS ratio
FROM d JOIN m ON d.batch_num = m.batch_num
"""

WIN_RATE_YEAR_SQL = """
WITH d AS (SELECT batch_num, count(DISTINCT car_num) AS denominator FROM plate_applications GROUP BY batch_num),
m AS (SELECT batch_num, count(*) AS molecule FROM plate_winners WHERE batch_num LIKE '2018%' GROUP BY batch_num)
SELECT d.batch_num, denominator, molecule,
       CAST(round(CAST(molecule AS DECIMAL(20,0)) / CAST(denominator AS DECIMAL(20,0)), 5) AS DOUBLE) AS ratio
FROM d JOIN m ON d.batch_num = m.batch_num
"""

WINNER_MULTIPLIERS_SQL = """
WITH j AS (SELECT a.batch_num, a.car_num FROM plate_winners w JOIN plate_applications a ON w.car_num = a.car_num
           WHERE w.batch_num >= '201601'),
m AS (SELECT car_num, max(c) AS multiplier FROM (SELECT batch_num, car_num, count(*) AS c FROM j GROUP BY 1, 2) GROUP BY car_num)
SELECT multiplier, count(*) AS cnt FROM m GROUP BY multiplier
"""

RATE_BY_MULTIPLIER_SQL = """
WITH a AS (SELECT car_num, max(c) AS multiplier FROM
             (SELECT batch_num, car_num, count(*) AS c FROM plate_applications WHERE batch_num >= '201601' GROUP BY 1, 2)
           GROUP BY car_num),
ac AS (SELECT multiplier, count(*) AS apply_cnt FROM a GROUP BY multiplier),
j AS (SELECT a.batch_num, a.car_num FROM plate_winners w JOIN plate_applications a ON w.car_num = a.car_num
      WHERE w.batch_num >= '201601'),
wm AS (SELECT car_num, max(c) AS multiplier FROM (SELECT batch_num, car_num, count(*) AS c FROM j GROUP BY 1, 2) GROUP BY car_num),
lc AS (SELECT multiplier, count(*) AS lucky_cnt FROM wm GROUP BY multiplier)
SELECT ac.multiplier, apply_cnt, coalesce(lucky_cnt, 0) AS lucky_cnt,
       CAST(round(CAST(coalesce(lucky_cnt, 0) AS DECIMAL(20,0)) / CAST(apply_cnt AS DECIMAL(20,0)), 5) AS DOUBLE) AS ratio
FROM ac LEFT JOIN lc ON ac.multiplier = lc.multiplier
"""

NEVER_WON_SQL = """
SELECT DISTINCT car_num FROM plate_applications
WHERE batch_num >= '201601' AND car_num NOT IN (SELECT car_num FROM plate_winners)
"""

COGROUP_PLATES_FLATTEN_SQL = """
SELECT a.car_num, a.batch_num AS apply_batch, w.batch_num AS win_batch
FROM plate_applications a JOIN plate_winners w ON a.car_num = w.car_num
"""

COGROUP_PLATES_SQL = """
WITH k AS (SELECT car_num FROM plate_applications UNION SELECT car_num FROM plate_winners)
SELECT k.car_num,
  coalesce((SELECT list(batch_num ORDER BY batch_num) FROM plate_applications a WHERE a.car_num = k.car_num), []) AS tickets,
  coalesce((SELECT list(batch_num ORDER BY batch_num) FROM plate_winners w WHERE w.car_num = k.car_num), []) AS wins
FROM k
"""

REPEAT_WINNERS_SQL = """
WITH w AS (SELECT car_num, count(*) AS wins, min(batch_num) AS first_win, max(batch_num) AS last_win
           FROM (SELECT DISTINCT car_num, batch_num FROM plate_winners) GROUP BY car_num HAVING count(*) > 1)
SELECT w.car_num, w.wins, w.first_win, w.last_win,
       (SELECT count(DISTINCT a.batch_num) FROM plate_applications a
        WHERE a.car_num = w.car_num AND a.batch_num > w.first_win AND a.batch_num < w.last_win) AS draws_between
FROM w
"""

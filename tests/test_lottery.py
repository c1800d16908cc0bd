"""Lottery analyses against brute-force counts on hand-made tickets."""

from __future__ import annotations

from collections import Counter, defaultdict

from tidewater.plans import lottery

# Applicant c1 has multiplier 2 in 201601; c2 wins twice; c9 won without applying.
TICKETS = [("201512", "c1"), ("201601", "c1"), ("201601", "c1"), ("201601", "c2"),
           ("201602", "c2"), ("201602", "c3"), ("201801", "c3"), ("201801", "c4"),
           ("201801", "c4"), ("201801", "c4")]
WINS = [("201601", "c2"), ("201602", "c2"), ("201801", "c4"), ("201801", "c9"), ("201801", "c9")]


def frames(spark):
    schema = "batch_num string, car_num string"
    return spark.createDataFrame(TICKETS, schema), spark.createDataFrame(WINS, schema)


def test_headcounts(spark):
    row = lottery.headcounts(*frames(spark)).first()
    assert (row.apply_cnt, row.lucky_cnt, row.distinct_apply_cnt) == (10, 5, len(set(TICKETS)))


def test_attempt_histogram(spark):
    draws = Counter(c for _, c in set(TICKETS))
    want = Counter(draws.values())
    got = {r.x_axis: r.y_axis for r in lottery.attempt_histogram(frames(spark)[0]).collect()}
    assert got == dict(want)


def test_winner_attempts_doubles_repeat_winners(spark):
    joined = Counter(c for _, c in set(TICKETS) for _, w in WINS if w == c)
    want = Counter(joined.values())
    got = {r.x_axis: r.y_axis for r in lottery.winner_attempts(*frames(spark)).collect()}
    assert got == dict(want)
    assert joined["c2"] == 4


def test_win_rate(spark):
    got = {r.batch_num: (r.denominator, r.molecule, r.ratio) for r in lottery.win_rate(*frames(spark)).collect()}
    assert got["201801"] == (2, 3, 1.5)
    assert got["201601"] == (2, 1, 0.5)
    assert "201512" not in got


def test_win_rate_year(spark):
    got = {r.batch_num for r in lottery.win_rate_year(*frames(spark), year="2016").collect()}
    assert got == {"201601", "201602"}


def test_half_up_rounding(spark):
    from pyspark.sql import functions as F
    from tidewater.functions.numbers import ratio_half_up
    df = spark.createDataFrame([(1, 320), (1, 3), (0, 5), (1, 0)], "m long, d long")
    got = [r.r for r in df.select(ratio_half_up(F.col("m"), F.col("d")).alias("r")).collect()]
    assert got == [0.00313, 0.33333, 0.0, None]


def brute_multipliers(since):
    tickets = Counter(TICKETS)
    wins = Counter(c for b, c in WINS if b >= since)
    best = defaultdict(int)
    for (b, c), n in tickets.items():
        if wins[c]:
            best[c] = max(best[c], n * wins[c])
    return Counter(best.values())


def test_winner_multipliers(spark):
    got = {r.multiplier: r.cnt for r in lottery.winner_multipliers(*frames(spark), since="201601").collect()}
    assert got == dict(brute_multipliers("201601"))


def test_rate_by_multiplier(spark):
    rows = lottery.rate_by_multiplier(*frames(spark), since="201601").collect()
    tickets = Counter((b, c) for b, c in TICKETS if b >= "201601")
    best = defaultdict(int)
    for (b, c), n in tickets.items():
        best[c] = max(best[c], n)
    apply = Counter(best.values())
    lucky = brute_multipliers("201601")
    got = {r.multiplier: (r.apply_cnt, r.lucky_cnt) for r in rows}
    assert got == {m: (n, lucky.get(m, 0)) for m, n in apply.items()}


def test_never_won(spark):
    got = {r.car_num for r in lottery.never_won(*frames(spark), since="201601").collect()}
    assert got == {"c1", "c3"}


def test_cogroup_and_flatten(spark):
    apply, lucky = frames(spark)
    bags = {r.car_num: (list(r.tickets), list(r.wins)) for r in lottery.plate_bags(apply, lucky).collect()}
    assert bags["c9"] == ([], ["201801", "201801"])
    assert bags["c1"] == (["201512", "201601", "201601"], [])
    pairs = Counter(tuple(r) for r in lottery.plate_pairs(lottery.plate_bags(apply, lucky)).collect())
    joined = Counter((c, b, w) for b, c in TICKETS for w, c2 in WINS if c == c2)
    assert pairs == joined
    assert Counter(tuple(r) for r in lottery.plate_pairs_joined(apply, lucky).collect()) == joined


def test_repeat_winners(spark):
    apply = spark.createDataFrame([("201601", "c2"), ("201602", "c2"), ("201602", "c2"), ("201605", "c2"),
                                   ("201607", "c2"), ("201601", "c5")], "batch_num string, car_num string")
    lucky = spark.createDataFrame([("201601", "c2"), ("201607", "c2"), ("201607", "c2"), ("201601", "c5")],
                                  "batch_num string, car_num string")
    got = [tuple(r) for r in lottery.repeat_winners(apply, lucky).collect()]
    assert got == [("c2", 2, "201601", "201607", 2)]


def test_pairs_of_a_hot_applicant_are_split_over_tasks(spark):
    # One applicant holds a third of the tickets and a tenth of the wins.
    tickets = [(f"{i % 50:06d}", "hot" if i % 3 == 0 else f"c{i % 997}") for i in range(20000)]
    wins = [(f"{i % 50:06d}", "hot" if i % 10 == 0 else f"c{i % 997}") for i in range(300)]
    schema = "batch_num string, car_num string"
    apply, lucky = spark.createDataFrame(tickets, schema), spark.createDataFrame(wins, schema)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pairs = lottery.plate_pairs_joined(apply, lucky)
        got = Counter((r.car_num, r.apply_batch, r.win_batch) for r in pairs.collect())
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    by_car = defaultdict(list)
    for b, c in wins:
        by_car[c].append(b)
    want = Counter((c, b, w) for b, c in tickets for w in by_car[c])
    assert got == want
    assert "skew=true" in plan

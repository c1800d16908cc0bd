"""Traffic log parsing and totals; JSON array explosion."""

from __future__ import annotations
from tidewater.plans import traffic


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def line(phone, up, down, extra=True):
    fields = ["1", phone, "mac", "ip", "", "", "1", "2", up, down] + (["200\r"] if extra else [])
    return "\t".join(fields)


def test_totals_are_64_bit_and_bad_lines_set_aside(spark, scratch):
    # Made-up log lines; p2's, the empty one and the short one are deliberately malformed.
    df = lines(spark, [line("p1", "2000000000", "1"), line("p1", "2000000000", "2"),
                       line("p2", "-", "5"), line("p2", "5", "1234.0"), "", "a\tb\tc",
                       line("p3", "7", "8", extra=False), line("p3", "7", "8")])
    got = {r.phone: (r.upload, r.download, r.total) for r in traffic.traffic_totals(df).collect()}
    assert got == {"p1": (4000000000, 3, 4000000003), "p3": (14, 16, 30)}
    assert traffic.classify(df).where("NOT good").count() == 4
    traffic.write_totals(traffic.traffic_totals(df), scratch)
    back = {r.phone: (r.upload, r.download, r.total) for r in traffic.read_totals(spark, scratch).collect()}
    assert back == got


def test_field_parse(spark):
    df = lines(spark, ["", line("p1", "1", "2"), "a\tb"])
    rows = traffic.parse_fields(df).collect()
    assert rows[0].ts == "" and rows[0].phone is None
    assert rows[1].status == "200" and rows[1].host == ""
    assert rows[2].phone == "b" and rows[2].status is None

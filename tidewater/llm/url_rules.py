"""URL filters by a sort-merge range join of pages with host and path rules.

The labels of a host are reversed (``www.example.com`` becomes ``com.example.www.``), so
a host rule covers one interval of the sorted hosts. Pages and rules are cut into zones
of about equal size along that order, and a rule is copied to each zone that its interval
meets. A sweep through a sorted zone keeps a stack of the rules whose interval holds the
current page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored

ZONE_SAMPLE = 4096
ZONES = 1024
_LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot; an empty host gives an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zone, stack = None, []
    for batch in batches:
        pages, rules, verdicts = [], [], []
        rows = zip(*(batch[c].to_pylist() for c in ("zone", "key", "is_page", "path", "rule", "verdict")), strict=True)
        for i, (at, key, is_page, path, rule, verdict) in enumerate(rows):
            if at != zone:
                zone, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_page:
                stack.append((key, path, rule, verdict))
                continue
            best = max((x for x in stack if path.startswith(x[1])), default=None,
                       key=lambda x: (len(x[0]) + len(x[1]), len(x[0]), x[2], x[3]))
            pages.append(i)
            rules.append(best and best[2])
            verdicts.append(best and best[3])
        kept = batch.select(["page_id", "host", "path"]).take(pa.array(pages, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                         ["page_id", "host", "path", "rule", "verdict"])


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each page, as ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``.
    A rule fits its host and all subdomains if the page's path starts with its own; the
    longest one wins, at equal length the one with the longer host. Without a fitting
    rule ``rule`` is null and ``verdict`` is ``default``. A null or host-less URL has an
    empty host and path, which only a rule for the empty host fits. Repeated pages each get
    a row; other columns are ignored. Rules with a null host or path are read as empty.
    """
    host, path = url_parts(F.col("url"))
    spot = F.concat("key", F.lit("\0"), "path", F.lit("\0"), F.hex(F.xxhash64("page_id", "path")))
    pages = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("key", host_key(F.col("host"))).withColumn("spot", spot))
    sample = (stored(pages.select("spot", F.xxhash64("spot", F.lit(1)).alias("draw"))
                     .orderBy("draw").limit(ZONE_SAMPLE), "url-rules").toPandas()["spot"].sort_values())
    cuts = sorted(set(sample[::max(1, ZONE_SAMPLE // ZONES)]))

    @F.pandas_udf("int")
    def zone(spots):
        codes = np.array([s.encode() for s in cuts], object)
        return spots.map(lambda s: int(np.searchsorted(codes, s.encode(), "right"))).astype("int32")

    rules = (rules.select(F.coalesce("host", F.lit("")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("path"),
                          "verdict")
             .withColumn("key", host_key(F.col("rule_host")))
             .withColumn("rule", F.concat("rule_host", "path"))
             .withColumn("zone", F.explode(F.sequence(zone("key"), zone(F.concat("key", F.lit(_LAST)))))))
    none = F.lit(None).cast("string")
    events = (pages.withColumn("zone", zone("spot"))
              .select("zone", "key", F.lit(True).alias("is_page"), "path", none.alias("rule"), none.alias("verdict"),
                      "page_id", "host")
              .unionByName(rules.select("zone", "key", F.lit(False).alias("is_page"), "path", "rule", "verdict"),
                           allowMissingColumns=True))
    id_type = dict(pages.dtypes)["page_id"]
    return (events.repartition("zone").sortWithinPartitions("zone", "key", "is_page")
            .mapInArrow(_sweep, f"page_id {id_type}, host string, path string, rule string, verdict string")
            .fillna(default, ["verdict"]))

"""Decoding card-transaction messages read from the ``transactions`` topic.

A payload decodes only if it is exactly ``account_id,amount,time`` with
optionally signed decimal integers and a ``yyyy-MM-dd HH:mm:ss[.f{1,3}]`` time
read as UTC. Validation is one regular expression and parsing uses ``try_*``
casts, so a bad payload becomes a quarantined row instead of a failed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timecols import utc_timestamp_from_text

COORDINATES = ["topic", "partition", "offset"]

# Payload shape: signed integer, signed integer, local time with 0-3 fraction digits.
PAYLOAD_PATTERN = (r"^([+-]?[0-9]+),([+-]?[0-9]+),"
                   r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)\z")

TRANSACTION_COLUMNS = COORDINATES + ["account_id", "amount", "transaction_time"]


def parse_payload(value: Column) -> Column:
    """A struct ``(account_id, amount, transaction_time)``; NULL when the payload does not decode.

    One regular expression validates the whole payload; once it matches, the
    only commas are the two separators, so the fields come from a plain split.
    """
    shaped = value.rlike(PAYLOAD_PATTERN)
    parts = F.split(value, ",", 3)
    account = F.get(parts, 0).try_cast("bigint")
    amount = F.get(parts, 1).try_cast("bigint")
    when = utc_timestamp_from_text(F.get(parts, 2))
    ok = shaped & account.isNotNull() & amount.isNotNull() & when.isNotNull()
    return F.when(ok, F.struct(account.alias("account_id"), amount.alias("amount"),
                               when.alias("transaction_time")))


def one_per_coordinate(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows repeating a coordinate are exact copies of one message (the topic's
    guarantee), so distinct rows are distinct coordinates; ``distinct`` plans a
    hash aggregate with map-side combining, where a keyed ``dropDuplicates``
    would need a sort-based one to carry the string columns.
    """
    return messages.distinct()


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages with a ``tx`` struct column holding the decoded payload (or NULL)."""
    return messages.withColumn("tx", parse_payload(F.col("value")))


def decoded(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decodable messages as typed transactions, plus any extra columns in ``keep``."""
    extra = [c for c in (keep or []) if c not in TRANSACTION_COLUMNS]
    return (with_payload(messages).where(F.col("tx").isNotNull())
            .select(*COORDINATES, "tx.account_id", "tx.amount", "tx.transaction_time", *extra))


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not decode, with coordinates, key and raw value."""
    return (with_payload(messages).where(F.col("tx").isNull())
            .select(*COORDINATES, "key", "value", "timestamp"))

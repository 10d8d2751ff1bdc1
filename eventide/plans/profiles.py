"""The user dimension as a history of periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import AFTER, BEFORE, ScanAgg, ordered_scan
from eventide.sources.tables import read_table

PROFILE = ["name", "sex", "age", "address"]


def profile_history(spark: SparkSession, source: str) -> DataFrame:
    """The periods in which each user's profile stayed the same.

    Of several versions at one instant the last one counts.  A version that
    repeats the one before it continues its period.
    """
    versions = read_table(spark, source, "profile_versions").groupBy("user_id", "changed_at").agg(
        F.max_by(F.struct(*PROFILE), "version_id").alias("profile"))
    rows = ordered_scan(versions, ["changed_at"], [
        ScanAgg("previous", "max", F.struct("changed_at", "profile"), BEFORE)], keys=["user_id"])
    periods = rows.where(F.col("previous").isNull() | ~F.col("previous.profile").eqNullSafe(F.col("profile")))
    ends = ordered_scan(periods, ["changed_at"], [ScanAgg("valid_to", "min", F.col("changed_at"), AFTER)],
                        keys=["user_id"], sliced=True)
    return ends.select("user_id", "profile.*", F.col("changed_at").alias("valid_from"), "valid_to")


PROFILE_HISTORY_SQL = """
WITH v AS (SELECT * FROM profile_versions
           QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY version_id DESC) = 1),
c AS (SELECT *, row_number() OVER w AS n, lag(name) OVER w AS name1, lag(sex) OVER w AS sex1, lag(age) OVER w AS age1,
             lag(address) OVER w AS address1 FROM v WINDOW w AS (PARTITION BY user_id ORDER BY changed_at)),
s AS (SELECT * FROM c WHERE n = 1 OR name IS DISTINCT FROM name1 OR sex IS DISTINCT FROM sex1
                         OR age IS DISTINCT FROM age1 OR address IS DISTINCT FROM address1)
SELECT user_id, name, sex, age, address, make_timestamp(epoch_us(changed_at)) AS valid_from,
       make_timestamp(epoch_us(lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at))) AS valid_to FROM s"""

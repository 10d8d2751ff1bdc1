"""Jobs over the per-user score stream (user_scores) and the score changelog
(score_changes): user-defined aggregates, running folds and changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.aggregates import integer_weighted_mean
from eventide.operators.changelog import (retract_sum, retract_sum_changelog, running_sum, running_sum_changelog,
                                          upsert_changelog, upsert_latest)
from eventide.operators.ranking import top_values_per_group
from eventide.operators.scan import BEFORE, UPTO, ScanAgg, ordered_scan
from eventide.sources.files import apply_schema
from eventide.sources.tables import read_table

ARRIVAL = ["arrived_at", "seq"]


def weighted_average_score(spark: SparkSession, source: str) -> DataFrame:
    """Integer weighted mean of score per user; null when the weights sum to zero."""
    scores = read_table(spark, source, "user_scores")
    return scores.groupBy("user").agg(integer_weighted_mean("score", "weight").alias("avg_score"))


WEIGHTED_AVERAGE_SCORE_SQL = """
WITH a AS (
  SELECT "user",
         sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN score * weight END) AS num,
         sum(CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN weight END) AS den
  FROM user_scores GROUP BY "user")
SELECT "user", CASE WHEN den IS NULL OR den = 0 THEN NULL ELSE ((num - num % den) // den) END::BIGINT AS avg_score
FROM a"""


def top2_scores_per_user(spark: SparkSession, source: str) -> DataFrame:
    """The two highest scores per user, ranked 1 and 2 (equal scores can take both)."""
    scores = read_table(spark, source, "user_scores")
    return top_values_per_group(scores, ["user"], "score", 2)


TOP2_SCORES_PER_USER_SQL = """
SELECT "user", score, rnk::INTEGER AS rank FROM (
  SELECT "user", score, row_number() OVER (PARTITION BY "user" ORDER BY score DESC) AS rnk
  FROM user_scores WHERE score IS NOT NULL) WHERE rnk <= 2"""


def rolling_score_sum(spark: SparkSession, source: str) -> DataFrame:
    """Running sum of scores per user in arrival order, one row per scored row."""
    scores = read_table(spark, source, "user_scores").where(F.col("score").isNotNull())
    return running_sum(scores, ["user"], ARRIVAL, "score").select("seq", "user", "running_total")


ROLLING_SCORE_SUM_SQL = """
SELECT seq, "user", sum(score) OVER (PARTITION BY "user" ORDER BY arrived_at, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM user_scores WHERE score IS NOT NULL"""


def score_group_totals(spark: SparkSession, source: str) -> DataFrame:
    """Row count and score sum per user."""
    scores = read_table(spark, source, "user_scores")
    return scores.groupBy("user").agg(F.count(F.lit(1)).alias("cnt"), F.sum("score").alias("total"))


SCORE_GROUP_TOTALS_SQL = """
SELECT "user", count(*) AS cnt, sum(score)::BIGINT AS total FROM user_scores GROUP BY "user\""""


def score_group_updates(spark: SparkSession, source: str) -> DataFrame:
    """Row count and score sum of the user of every row, as updated when the row arrives."""
    scores = read_table(spark, source, "user_scores")
    return ordered_scan(scores, [*ARRIVAL, "score"], [
        ScanAgg("cnt", "count", F.lit(1), UPTO), ScanAgg("total", "sum", F.col("score"), UPTO)],
        keys=["user"]).select("seq", "user", "cnt", "total")


SCORE_GROUP_UPDATES_SQL = """
SELECT seq, "user", count(*) OVER w AS cnt, (sum(score) OVER w)::BIGINT AS total FROM user_scores
WINDOW w AS (PARTITION BY "user" ORDER BY arrived_at NULLS FIRST, seq NULLS FIRST, score NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def score_group_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Row count and score sum per user as a changelog: +I for a user's first row, then -U and +U."""
    rows = ordered_scan(read_table(spark, source, "user_scores"), ARRIVAL, [
        ScanAgg("cnt", "count", F.lit(1), UPTO), ScanAgg("total", "sum", F.col("score"), UPTO),
        ScanAgg("total_before", "sum", F.col("score"), BEFORE)], keys=["user"])

    def change(op: str, cnt: Column, total: str) -> Column:
        return F.struct(F.lit(op).alias("op"), cnt.alias("cnt"), F.col(total).alias("total"))

    first = F.array(change("+I", F.col("cnt"), "total"))
    later = F.array(change("-U", F.col("cnt") - 1, "total_before"), change("+U", F.col("cnt"), "total"))
    return rows.select("seq", "user", F.explode(F.when(F.col("cnt") == 1, first).otherwise(later)).alias("change")).select(
        "seq", "change.op", "user", "change.cnt", "change.total")


SCORE_GROUP_CHANGELOG_SQL = """
WITH r AS (SELECT seq, "user", count(*) OVER w AS cnt, (sum(score) OVER w)::BIGINT AS total FROM user_scores
           WINDOW w AS (PARTITION BY "user" ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, CASE WHEN cnt = 1 THEN '+I' ELSE '+U' END AS op, "user", cnt, total FROM r
UNION ALL
SELECT seq, '-U', "user", cnt - 1, before FROM (
  SELECT *, lag(total) OVER (PARTITION BY "user" ORDER BY cnt) AS before FROM r) WHERE cnt > 1"""


SCORE_RECORD = "name string, score int, event_time timestamp"


def score_records(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Scores as records of the type ``SCORE_RECORD``, and the rows (``seq``, ``score``) that do not fit it."""
    rows = read_table(spark, source, "user_scores").select(
        "seq", F.timestamp_millis("ts").alias("event_time"), "score", F.col("user").alias("name"))
    fits = F.col("score").isNull() | F.col("score").between(-(1 << 31), (1 << 31) - 1)
    return apply_schema(rows.where(fits), SCORE_RECORD), rows.where(~fits).select("seq", "score")


def typed_score_records(spark: SparkSession, source: str) -> DataFrame:
    """Every score that fits the declared record type, fields matched by name."""
    return score_records(spark, source)[0]


TYPED_SCORE_RECORDS_SQL = """
SELECT "user" AS name, score::INT AS score, make_timestamp(ts * 1000) AS event_time FROM user_scores
WHERE score IS NULL OR score BETWEEN -2147483648 AND 2147483647"""


def running_score_changelog(spark: SparkSession, source: str) -> DataFrame:
    """SUM(score) per user as a changelog: +I for a user's first row, -U/+U on change."""
    scores = read_table(spark, source, "user_scores")
    return running_sum_changelog(scores, ["user"], ARRIVAL, "score").select(
        "seq", "op", "user", "total")


RUNNING_SCORE_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, "user",
    count(*) OVER (PARTITION BY "user" ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before,
    sum(score) OVER (PARTITION BY "user" ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_before,
    sum(score) OVER (PARTITION BY "user" ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t_after
  FROM user_scores)
SELECT seq, '+I' AS op, "user", t_after::BIGINT AS total FROM r WHERE n_before = 0
UNION ALL SELECT seq, '-U', "user", t_before::BIGINT FROM r WHERE n_before > 0 AND t_before IS DISTINCT FROM t_after
UNION ALL SELECT seq, '+U', "user", t_after::BIGINT FROM r WHERE n_before > 0 AND t_before IS DISTINCT FROM t_after"""


def retract_score_totals(spark: SparkSession, source: str) -> DataFrame:
    """score_changes read as a retract changelog: SUM(score) per name, emptied groups deleted."""
    changes = read_table(spark, source, "score_changes")
    return retract_sum(changes, ["name"], "score")


RETRACT_SCORE_TOTALS_SQL = """
WITH s AS (SELECT name, score, CASE WHEN op IN ('+I', '+U') THEN 1 WHEN op IN ('-U', '-D') THEN -1 END AS sg
           FROM score_changes),
a AS (SELECT name, sum(sg) AS n, sum(CASE WHEN score IS NOT NULL THEN sg END) AS nv, sum(sg * score) AS t
      FROM s WHERE sg IS NOT NULL GROUP BY name)
SELECT name, CASE WHEN nv <> 0 THEN t END::BIGINT AS total FROM a WHERE n > 0"""


def retract_score_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Every change of the totals of :func:`retract_score_totals` as score_changes arrive."""
    changes = read_table(spark, source, "score_changes")
    return retract_sum_changelog(changes, ["name"], [*ARRIVAL, "op", "score"], "score")


#: Follows a table ``s`` of ``seq``, ``arrived_at``, ``op``, ``name`` and ``score``.
TOTAL_CHANGES_SQL = """,
g AS (SELECT *, CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END AS sg FROM s WHERE op IN ('+I', '-U', '+U', '-D')),
r AS (SELECT seq, name, coalesce(sum(sg) OVER b, 0) > 0 AS was, sum(sg) OVER a > 0 AS is_,
             CASE WHEN sum(CASE WHEN score IS NOT NULL THEN sg END) OVER b <> 0 THEN sum(sg * score) OVER b END AS old,
             CASE WHEN sum(CASE WHEN score IS NOT NULL THEN sg END) OVER a <> 0 THEN sum(sg * score) OVER a END AS new
      FROM g
      WINDOW a AS (PARTITION BY name ORDER BY arrived_at NULLS FIRST, seq NULLS FIRST, op, score NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             b AS (PARTITION BY name ORDER BY arrived_at NULLS FIRST, seq NULLS FIRST, op, score NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, 1 AS pos, '+I' AS op, name, new::BIGINT AS total FROM r WHERE is_ AND NOT was
UNION ALL SELECT seq, 1, '-D', name, old::BIGINT FROM r WHERE was AND NOT is_
UNION ALL SELECT seq, 1, '-U', name, old::BIGINT FROM r WHERE was AND is_ AND old IS DISTINCT FROM new
UNION ALL SELECT seq, 2, '+U', name, new::BIGINT FROM r WHERE was AND is_ AND old IS DISTINCT FROM new"""

RETRACT_SCORE_CHANGELOG_SQL = "WITH s AS (SELECT * FROM score_changes)" + TOTAL_CHANGES_SQL


def upsert_score_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """score_changes read as an upsert stream keyed by name: the current row per name."""
    changes = read_table(spark, source, "score_changes")
    return upsert_latest(changes, ["name"], ARRIVAL, ["score"])


UPSERT_SCORE_SNAPSHOT_SQL = """
SELECT name, score FROM (
  SELECT name, score, op, row_number() OVER (PARTITION BY name ORDER BY arrived_at DESC, seq DESC) AS rn
  FROM score_changes WHERE op IN ('+I', '+U', '-D') AND name IS NOT NULL) WHERE rn = 1 AND op <> '-D'"""


def upsert_score_changelog(spark: SparkSession, source: str) -> DataFrame:
    """The upsert stream in score_changes as a full changelog with before-images."""
    changes = read_table(spark, source, "score_changes")
    return upsert_changelog(changes, ["name"], ARRIVAL, "score").select(
        "seq", "pos", "op", "name", "score")


UPSERT_SCORE_CHANGELOG_SQL = """
WITH c AS (SELECT *, lag(op) OVER (PARTITION BY name ORDER BY arrived_at, seq) AS pop,
                     lag(score) OVER (PARTITION BY name ORDER BY arrived_at, seq) AS pscore
           FROM score_changes WHERE op IN ('+I', '+U', '-D') AND name IS NOT NULL),
p AS (SELECT *, (pop IS NOT NULL AND pop <> '-D') AS present FROM c)
SELECT seq, 1 AS pos, '+I' AS op, name, score FROM p WHERE op IN ('+I', '+U') AND NOT present
UNION ALL SELECT seq, 1, '-U', name, pscore FROM p WHERE op IN ('+I', '+U') AND present
UNION ALL SELECT seq, 2, '+U', name, score FROM p WHERE op IN ('+I', '+U') AND present
UNION ALL SELECT seq, 1, '-D', name, pscore FROM p WHERE op = '-D' AND present"""

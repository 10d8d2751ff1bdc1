"""Jobs over raw text lines (raw_lines): parsing, tokens, word counts and
changelog lines, plus window functions that take caller-supplied code."""

from __future__ import annotations

import re
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens, split_words
from eventide.operators.changelog import retract_sum, retract_sum_changelog
from eventide.operators.scan import UPTO, ScanAgg, ordered_scan
from eventide.operators.transforms import connect, flat_map_tokens, map_partitions_with_lifecycle
from eventide.operators.window_functions import window_apply as apply_per_window
from eventide.operators.window_functions import window_reduce_all
from eventide.plans.scores import TOTAL_CHANGES_SQL
from eventide.session import run_dir
from eventide.sources.files import insert_by_position, show_rows
from eventide.sources.lines import feed, parse_click_lines, parse_score_lines
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.loads import load_batches, read_batches


#: Times beyond this do not fit a timestamp, which counts microseconds.
MAX_TIME_MS = 9 * 10**15


def _lines(spark: SparkSession, source: str, name: str) -> DataFrame:
    return feed(read_table(spark, source, "raw_lines"), name)


def valid_click_lines(spark: SparkSession, source: str) -> DataFrame:
    """Parsed clicks lines that are valid, with ``seq`` and ``arrived_at``."""
    parsed = parse_click_lines(_lines(spark, source, "clicks"))
    return parsed.where(F.col("reason").isNull())


def click_line_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Invalid clicks lines with the reason they were rejected."""
    parsed = parse_click_lines(_lines(spark, source, "clicks"))
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


# ------------------------------------------------------------------ clicks

def click_csv_to_console_into(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream valid clicks lines into a two-column table, matched by position; a restart continues.

    Every micro-batch prints its first rows and the number of invalid lines.
    """
    def copy(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_click_lines(feed(batch, "clicks"))
        rows = insert_by_position(parsed.where("reason is null").select("user", "url", "ts"), ["user", "url"])
        show_rows(rows)
        print(f"skipped {parsed.where('reason is not null').count()} invalid lines")
        return {"rows": rows}

    stream = stream_table(spark, source, "raw_lines", max_files_per_trigger)
    load_batches(stream, checkpoint, copy, {"rows": table}).awaitTermination()
    return read_batches(spark, table, "user string, url string", checkpoint)


def click_csv_to_console(spark: SparkSession, source: str) -> DataFrame:
    """User and url of every valid clicks line, printed as they arrive and kept in a two-column table."""
    base = run_dir(spark, "click_csv_to_console")
    return click_csv_to_console_into(spark, source, f"{base}/table", f"{base}/checkpoint")


def click_csv_console_stream(spark: SparkSession, source: str, sink: str = "console",
                             trigger: str | None = None, checkpoint: str | None = None):
    """Continuously copy (user, url) of valid clicks lines to a two-column sink, by position.

    Invalid lines give no row; their number is reported per micro-batch as
    the observed metric ``skipped`` of the running query.  ``sink`` is a
    streaming format (``console`` prints rows as they arrive).
    """
    parsed = parse_click_lines(feed(stream_table(spark, source, "raw_lines"), "clicks"))
    counted = parsed.observe("skipped_lines", F.count(F.when(F.col("reason").isNotNull(), 1)).alias("skipped"))
    rows = insert_by_position(counted.where(F.col("reason").isNull()).select("user", "url", "ts"),
                              ["user", "url"])
    writer = rows.writeStream.format(sink).outputMode("append")
    if sink == "memory":
        writer = writer.queryName("click_csv_copy")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def flat_map_line_tokens(spark: SparkSession, source: str) -> DataFrame:
    """The comma-separated tokens of every clicks line with their 1-based positions."""
    lines = _lines(spark, source, "clicks")
    return flat_map_tokens(lines, split_tokens(F.col("line"), ","), ["seq"])


def union_click_streams(spark: SparkSession, source: str) -> DataFrame:
    """Typed clicks and clicks parsed from raw lines as one multiset of (user, url, ts)."""
    typed = read_table(spark, source, "click_events").select("user", "url", "ts")
    parsed = valid_click_lines(spark, source).select("user", "url", "ts")
    return typed.unionByName(parsed)


_VALID_CLICK_LINES_SQL = """
WITH f AS (SELECT seq, arrived_at, line, string_split(line, ',') AS p FROM raw_lines WHERE feed = 'clicks'),
g AS (SELECT *, CASE WHEN line = '' THEN [''] ELSE p END AS q FROM f),
v AS (SELECT seq, arrived_at, q[1] AS "user", q[2] AS url, TRY_CAST(q[3] AS BIGINT) AS ts FROM g
      WHERE len(q) >= 3 AND regexp_full_match(q[3], '[+-]?[0-9]+') AND TRY_CAST(q[3] AS BIGINT) IS NOT NULL)"""

CLICK_CSV_TO_CONSOLE_SQL = _VALID_CLICK_LINES_SQL + """
SELECT "user", url FROM v"""

UNION_CLICK_STREAMS_SQL = _VALID_CLICK_LINES_SQL + """
SELECT "user", url, ts FROM click_events UNION ALL SELECT "user", url, ts FROM v"""


# ------------------------------------------------------------------- words

def word_tokens(spark: SparkSession, source: str) -> DataFrame:
    """One row per token of the words lines (``seq``, ``arrived_at``, ``word``)."""
    lines = _lines(spark, source, "words")
    return lines.select("seq", "arrived_at", F.explode(split_words(F.col("line"))).alias("word"))


def word_count_updates(spark: SparkSession, source: str) -> DataFrame:
    """The running count of every token, emitted at each of its occurrences in arrival order.

    This is the per-row output of a streaming word count: one row per token
    occurrence (line ``seq``, 1-based position ``pos``) with the token's
    count so far.  A hot token is spread over slices of the arrival order.
    """
    lines = _lines(spark, source, "words")
    tokens = lines.select("seq", "arrived_at", F.posexplode(split_words(F.col("line"))).alias("_p", "word"))
    tokens = tokens.withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")
    counted = ordered_scan(tokens, ["arrived_at", "seq", "pos"],
                           [ScanAgg("cnt", "count", F.lit(1), UPTO)], keys=["word"])
    return counted.select("seq", "pos", "word", "cnt")


def word_count(spark: SparkSession, source: str) -> DataFrame:
    """Occurrences of every token over all words lines (the empty token included)."""
    return word_tokens(spark, source).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_arrival_window(spark: SparkSession, source: str) -> DataFrame:
    """Token counts per 5-second tumbling window of arrival time."""
    tokens = word_tokens(spark, source)
    micros = F.unix_micros("arrived_at")
    start = micros - F.pmod(micros, F.lit(5_000_000))
    counts = tokens.groupBy(start.alias("_ws"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.timestamp_micros("_ws").alias("window_start"),
                         F.timestamp_micros(F.col("_ws") + F.lit(5_000_000)).alias("window_end"),
                         "word", "cnt")


def top_words(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty words, ties by word in UTF-16 code-unit order."""
    counts = word_count(spark, source).where(F.col("word") != "")
    order = [F.col("cnt").desc(), F.encode("word", "UTF-16BE").asc()]
    # orderBy + limit is planned as a per-task top-n followed by one merge of n rows
    best = counts.orderBy(*order).limit(n)
    return best.select("word", "cnt", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rownum"))


_WORDS_SQL = """
WITH l AS (SELECT seq, arrived_at, line, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS s
           FROM raw_lines WHERE feed = 'words'),
t AS (SELECT seq, arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                          ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]') END) AS word
      FROM l)"""

WORD_COUNT_UPDATES_SQL = """
WITH l AS (SELECT seq, arrived_at, line, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS s
           FROM raw_lines WHERE feed = 'words'),
a AS (SELECT seq, arrived_at, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                   ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]') END AS p FROM l),
t AS (SELECT seq, arrived_at, i::INTEGER AS pos, p[i] AS word FROM a, range(1, len(p) + 1) AS r(i))
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY arrived_at, seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t"""

WORD_COUNT_SQL = _WORDS_SQL + """
SELECT word, count(*) AS cnt FROM t GROUP BY word"""

WORD_COUNT_PER_ARRIVAL_WINDOW_SQL = _WORDS_SQL + """,
w AS (SELECT epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000 AS ws, word FROM t)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, count(*) AS cnt
FROM w GROUP BY ws, word"""

TOP_WORDS_SQL = _WORDS_SQL + """
SELECT word, cnt, rownum FROM (
  SELECT word, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, word) AS rownum
  FROM t WHERE word <> '' GROUP BY word) WHERE rownum <= 10"""

FLAT_MAP_LINE_TOKENS_SQL = """
WITH l AS (SELECT seq, line, regexp_replace(line, ',+$', '') AS s FROM raw_lines WHERE feed = 'clicks'),
a AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS p
      FROM l)
SELECT seq, (i)::INTEGER AS pos, p[i] AS token FROM a, range(1, len(p) + 1) AS r(i)"""


# ------------------------------------------------------------ score lines

def score_lines_to_totals(spark: SparkSession, source: str) -> DataFrame:
    """SUM(score) per name over the pipe-delimited changelog lines, retractions applied."""
    parsed = parse_score_lines(_lines(spark, source, "scores"))
    return retract_sum(parsed.where(F.col("reason").isNull()), ["name"], "score")


def score_lines_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Every change of the totals of :func:`score_lines_to_totals` as lines arrive."""
    parsed = parse_score_lines(_lines(spark, source, "scores"))
    return retract_sum_changelog(parsed.where(F.col("reason").isNull()), ["name"],
                                 ["arrived_at", "seq", "op", "score"], "score")


SCORE_LINES_CHANGELOG_SQL = """
WITH f AS (SELECT seq, arrived_at, string_split(line, '|') AS p FROM raw_lines WHERE feed = 'scores'),
s AS (SELECT seq, arrived_at, p[1] AS op, p[2] AS name, TRY_CAST(p[3] AS INTEGER) AS score FROM f
      WHERE len(p) = 3 AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)""" + TOTAL_CHANGES_SQL


def score_line_quarantine(spark: SparkSession, source: str) -> DataFrame:
    parsed = parse_score_lines(_lines(spark, source, "scores"))
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


SCORE_LINES_TO_TOTALS_SQL = """
WITH f AS (SELECT string_split(line, '|') AS p FROM raw_lines WHERE feed = 'scores'),
v AS (SELECT p[1] AS op, p[2] AS name, TRY_CAST(p[3] AS INTEGER) AS score FROM f
      WHERE len(p) = 3 AND p[1] IN ('+I', '-U', '+U', '-D') AND regexp_full_match(p[3], '[+-]?[0-9]+')
        AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL),
s AS (SELECT name, score, CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END AS sg FROM v)
SELECT name, sum(sg * score)::BIGINT AS total FROM s GROUP BY name HAVING sum(sg) > 0"""


# ------------------------------------------------- caller-supplied functions

def _mask_digits_setup():
    return re.compile(r"[0-9]+")


def _mask_digits(pattern, batch: pd.DataFrame) -> pd.DataFrame:
    shape = batch["line"].map(lambda s: None if s is None else pattern.sub("#", s))
    return pd.DataFrame({"seq": batch["seq"], "feed": batch["feed"], "shape": shape})


def map_with_lifecycle(spark: SparkSession, source: str,
                       setup: Callable[[], object] = _mask_digits_setup,
                       fn: Callable = _mask_digits, teardown: Callable | None = None,
                       schema: str = "seq bigint, feed string, shape string") -> DataFrame:
    """Map every raw line with a caller function that has per-task setup and teardown.

    The default compiles a pattern once per task and maps each line to its
    shape (digit runs replaced by '#'), a key for grouping malformed lines.
    """
    lines = read_table(spark, source, "raw_lines").select("seq", "feed", "line")
    return map_partitions_with_lifecycle(lines, schema, setup, fn, teardown)


def co_flat_map(spark: SparkSession, source: str,
                first: Callable | None = None, second: Callable | None = None) -> DataFrame:
    """Connect the clicks and words line streams and flat-map each side with its own function.

    Each function maps a line column to an array of tokens; by default
    clicks lines split at commas and words lines at ASCII whitespace.
    """
    lines = read_table(spark, source, "raw_lines")
    first = first or (lambda c: split_tokens(c, ","))
    second = second or split_words
    return connect(
        feed(lines, "clicks"), feed(lines, "words"),
        lambda d: flat_map_tokens(d, first(F.col("line")), ["seq"]),
        lambda d: flat_map_tokens(d, second(F.col("line")), ["seq"]),
        names=("clicks", "words"))


def _window_summary(rows):
    """Occurrences of the word in the window and the number of distinct lines."""
    return F.struct(F.size(rows).cast("bigint").alias("cnt"),
                    F.size(F.array_distinct(F.transform(rows, lambda r: r["seq"]))).cast("bigint")
                    .alias("lines"))


def window_apply(spark: SparkSession, source: str, fn: Callable = _window_summary) -> DataFrame:
    """Comma-separated words of the clicks lines, keyed by word, per 5-second window of event time.

    Each (word, window) group's rows, in arrival order, go to ``fn`` as an
    array column.  Invalid lines have no event time and so no window, nor
    have times that no timestamp can hold.  The default reports the word's
    occurrences and distinct lines.
    """
    lines = valid_click_lines(spark, source).where(F.col("ts").between(-MAX_TIME_MS, MAX_TIME_MS))
    words = lines.select("seq", "arrived_at", F.timestamp_millis("ts").alias("event_time"),
                         F.explode(split_tokens(F.col("line"), ",")).alias("word"))
    return apply_per_window(words, ["word"], "event_time", 5_000_000, fn, fields=["seq"])


def _longest_line(a: dict, b: dict) -> dict:
    """Keep the longer line; on equal length the earlier one."""
    ka, kb = (-len(a["line"]), a["seq"]), (-len(b["line"]), b["seq"])
    return a if ka <= kb else b


def window_all_reduce(spark: SparkSession, source: str, fn: Callable[[dict, dict], dict] = _longest_line
                      ) -> DataFrame:
    """All raw lines of each 5-second window (by arrival) reduced to one with ``fn``.

    ``fn`` must be associative and commutative: it is applied within each
    task first and then across the tasks' partial results.  The default
    keeps the longest line.
    """
    lines = read_table(spark, source, "raw_lines").select("seq", "arrived_at", "line")
    return window_reduce_all(lines, "arrived_at", 5_000_000, fn, "seq bigint, line string")

"""Top-N per group.

``top_n`` is ``row_number() <= n`` per group.  Spark plans it with a
``WindowGroupLimit`` on both sides of the shuffle, so each task keeps only
``n`` rows per group before anything is exchanged; a hot group therefore
costs ``n`` rows per task in the shuffle, not its full size.  Callers must
give a total order (add tie-break columns) so that the result is repeatable.
"""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import SLICE_COL, UPTO, ScanAgg, add_slices, ordered_scan


def top_n(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column],
          n: int, rank_col: str = "rownum") -> DataFrame:
    """Keep the first ``n`` rows of every group, numbered 1..n in ``rank_col`` (bigint)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.withColumn(rank_col, F.col("_rn").cast("bigint")).drop("_rn")


def top_values_per_group(df: DataFrame, group: Sequence[str], value: str, n: int,
                         rank_col: str = "rank") -> DataFrame:
    """The ``n`` largest values of ``value`` per group, as ``(group..., value, rank)`` rows.

    This is a table aggregate: every row competes, so equal values can take
    several ranks; null values never compete.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = (df.where(F.col(value).isNotNull())
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n))
    return ranked.select(*group, value, F.col("_rn").cast("int").alias(rank_col))


def top_n_changelog(df: DataFrame, partition: str, rank_key: Sequence[Column], arrival: Sequence[str],
                    n: int, columns: Sequence[str], n_slices: int | None = None) -> DataFrame:
    """The ``+I`` / ``-D`` rows by which the top ``n`` of every group change as rows arrive.

    ``rank_key`` orders rows best first (ascending; negate to rank by a
    descending value) and must be total; ``arrival`` is the arrival order.
    A row that enters the top ``n`` emits ``+I`` for itself and, when the
    top was full, ``-D`` for the row it pushes out.  ``position`` is the
    causing row's place in the arrivals of its group and ``step`` (1 or 2) the
    order of its changes; replayed in this order, the changelog gives the top
    ``n`` after every row.

    A top-``n`` list is a mergeable summary, so arrivals are cut into slices:
    Spark computes each (group, slice)'s top ``n`` and the top ``n`` of all
    earlier slices of the group, and one pandas pass over rows sorted by
    (group, slice, arrival) walks each (group, slice) from that state.  A
    group's slices are spread over tasks by the hash of (group, slice).
    """
    keyed = add_slices(df.withColumn("_rk", F.struct(*rank_key)), arrival[0], n_slices)
    keyed = ordered_scan(keyed, arrival, [ScanAgg("position", "count", F.lit(1), UPTO)], keys=[partition], sliced=True)
    summary = top_n(keyed, [partition, SLICE_COL], [F.col("_rk").asc()], n, rank_col="_r")
    before = Window.partitionBy(partition).orderBy(SLICE_COL).rangeBetween(Window.unboundedPreceding, -1)
    entry = F.struct(F.col("_rk").alias("rk"), *[F.col(c) for c in columns])
    carry = (summary.withColumn("_prior", F.collect_list(entry).over(before))
             .groupBy(partition, SLICE_COL)
             .agg(F.first("_prior").alias("_prior"))
             .withColumn("_prior", F.slice(F.sort_array("_prior"), 1, n)))
    rows = keyed.join(carry, on=[partition, SLICE_COL], how="left")
    # a row can only enter if it beats the n-th best of everything before its
    # slice; all others are dropped in the JVM before the Python walk
    full = F.col("_prior").isNotNull() & (F.size("_prior") == n)
    rows = rows.where(~full | (F.col("_rk") < F.element_at("_prior", n)["rk"]))

    out_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*columns).schema.fields)
    schema = f"{partition} {dict(df.dtypes)[partition]}, position bigint, step int, op string, {out_fields}"
    key_fields = list(columns)

    def walk(batches):
        # rows come sorted by (group, slice, arrival); state restarts at each
        # (group, slice) from the carried-in top n of the group's earlier slices
        current, state = None, []
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                group = (row[partition], row[SLICE_COL])
                if group != current:
                    current = group
                    prior = row["_prior"]
                    state = [] if prior is None else [(_rank(e["rk"]), {c: e[c] for c in key_fields})
                                                      for e in prior]
                item = (_rank(row["_rk"]), {c: row[c] for c in key_fields})
                if len(state) == n and not item[0] < state[-1][0]:
                    continue
                state.append(item)
                state.sort(key=lambda x: x[0])
                cause = {partition: row[partition], "position": row["position"]}
                out.append({**cause, "step": 1, "op": "+I", **item[1]})
                if len(state) > n:
                    out.append({**cause, "step": 2, "op": "-D", **state.pop()[1]})
            yield pd.DataFrame(out, columns=[partition, "position", "step", "op", *key_fields])

    ordered = (rows.repartition(partition, SLICE_COL)
               .sortWithinPartitions(partition, SLICE_COL, *arrival))
    return ordered.select(partition, SLICE_COL, "position", "_rk", "_prior", *key_fields).mapInPandas(walk, schema)


def _rank(rk) -> tuple:
    """A rank-key struct as a tuple that sorts like Spark (nulls first)."""
    values = rk.values() if isinstance(rk, dict) else rk
    return tuple((0, 0) if v is None else (1, v) for v in values)

"""Joins on the record key: lookup, table-to-table, as-of and time-bounded outer joins.

None of them compares all pairs of a key: the as-of join and the table
change stream are ordered scans (``keyflow.operators.scan``), and the
time-bounded join matches on (key, time bucket), so a hot key only pairs
records that are close in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import prefix_scan, time_chunk
from keyflow.session import materialize

def lookup_join(facts: DataFrame, table: DataFrame, fact_key: Column, table_key: str = "key") -> DataFrame:
    """Inner join of each fact with the table row whose key equals ``fact_key``.

    Spark replicates the table to every task if its size in bytes allows, so
    facts are not shuffled; otherwise both sides are shuffled on the key.
    """
    return facts.join(table, fact_key == table[table_key], "inner")


def table_join(left: DataFrame, right: DataFrame, on: str = "key") -> DataFrame:
    """Inner join of two current tables on their key."""
    return left.join(right, on, "inner")


def asof_join(facts: DataFrame, versions: DataFrame, key: str = "key", ts: str = "timestamp",
              value: str = "value", chunk_seconds: int = 3600, dedup: list[str] | None = None,
              stage: bool = True) -> DataFrame:
    """Pair each fact with the version its key had at the fact's time.

    The as-of version is the one with the greatest (``ts``, offset,
    partition) among versions of the same key with ``ts`` at or before the
    fact's; versions at the same instant count as before.  A null version
    value is a tombstone and pairs with nothing.  Returns the fact's columns
    plus ``asof_value``, ``asof_offset`` and ``asof_timestamp``; facts without
    a live as-of version are dropped.

    Both inputs need ``key``, ``ts``, ``partition``, ``offset`` and ``value``.
    ``stage`` is as in ``prefix_scan``.
    """
    cols = [key, ts, "partition", "offset", value]
    merged = (versions.select(*cols, F.lit(0).alias("_side"))
              .unionByName(facts.select(*cols, F.lit(1).alias("_side"))))
    version = F.when(F.col("_side") == 0, F.struct(F.col(ts).alias("t"), F.col("offset").alias("o"),
                                                     F.col("partition").alias("p"), F.col(value).alias("v")))
    scanned = prefix_scan(merged, [key], [ts, "_side", "offset", "partition"], time_chunk(ts, chunk_seconds),
                          maxes={"_asof": version}, dedup=["_side", *(dedup or ["partition", "offset"])], stage=stage)
    return (scanned.filter((F.col("_side") == 1) & F.col("_asof.v").isNotNull())
            .select(key, ts, "partition", "offset", value,
                    F.col("_asof.v").alias("asof_value"), F.col("_asof.o").alias("asof_offset"),
                    F.col("_asof.t").alias("asof_timestamp")))


def table_join_changes(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "timestamp",
                       value: str = "value", chunk_seconds: int = 3600,
                       left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Change stream of the inner join of two tables read from their logs.

    Both logs are merged in order of (``ts``, side with ``right`` first,
    offset).  After each merged record, each side's current value is that of
    its record with the highest offset merged so far (a null value deletes
    it).  One row per merged record: ``side``, offset, key, ``left_value``
    and ``right_value`` – both current values when both exist, otherwise
    both null (the joined row is deleted).
    """
    cols = [key, ts, "partition", "offset", value]
    merged = (right.select(*cols, F.lit(0).alias("_rank"), F.lit(right_name).alias("side"))
              .unionByName(left.select(*cols, F.lit(1).alias("_rank"), F.lit(left_name).alias("side"))))

    def side_version(rank: int) -> Column:
        return F.when(F.col("_rank") == rank, F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"),
                                                         F.col(value).alias("v")))

    scanned = prefix_scan(merged, [key], [ts, "_rank", "offset", "partition"], time_chunk(ts, chunk_seconds),
                          maxes={"_l": side_version(1), "_r": side_version(0)},
                          dedup=["_rank", "partition", "offset"])
    both = F.col("_l.v").isNotNull() & F.col("_r.v").isNotNull()
    return scanned.select("side", "partition", "offset", key, ts,
                          F.when(both, F.col("_l.v")).alias("left_value"),
                          F.when(both, F.col("_r.v")).alias("right_value"))


def window_matches(left: DataFrame, right: DataFrame, window_seconds: float, key: str = "key",
                   ts: str = "timestamp") -> DataFrame:
    """All pairs with equal keys and record times at most ``window_seconds`` apart, bounds included.

    Output columns are the inputs' columns prefixed ``l_`` and ``r_``.

    Matching is an equi-join on (key, time bucket twice the window wide):
    each left record probes the one or two buckets its window touches, so
    every pair within the window is found exactly once, the left side is
    shuffled at most twice over, and a hot key never pairs records that are
    far apart in time.
    """
    width = int(round(window_seconds * 1_000_000))
    bucket_width = max(2 * width, 1)
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    l_micros = F.unix_micros(F.col(f"l_{ts}"))
    first = F.floor((l_micros - width) / bucket_width)
    last = F.floor((l_micros + width) / bucket_width)
    r_bucket = F.floor(F.unix_micros(F.col(f"r_{ts}")) / bucket_width)
    probes = (l.filter(F.col(f"l_{key}").isNotNull())
              .withColumn("_b", F.explode(F.sequence(first, last))))
    targets = r.filter(F.col(f"r_{key}").isNotNull()).withColumn("_b", r_bucket)
    gap = F.abs(F.unix_micros(F.col(f"l_{ts}")) - F.unix_micros(F.col(f"r_{ts}")))
    return (probes.join(targets, (probes[f"l_{key}"] == targets[f"r_{key}"]) & (probes["_b"] == targets["_b"]))
            .filter(gap <= width)
            .drop("_b"))


def window_outer_join(left: DataFrame, right: DataFrame, window_seconds: float, key: str = "key",
                      ts: str = "timestamp", ids: list[str] | None = None) -> DataFrame:
    """Full outer join of two logs on equal keys and record times at most ``window_seconds`` apart.

    Every pair of ``window_matches`` gives a row; each record of either side
    without a partner gives one row padded with nulls (records with a null
    key never match).  Output columns are the inputs' columns prefixed ``l_``
    and ``r_``.  Unmatched records are found with anti-joins on record
    identity (``ids``); the matches are written once to the shared checkpoint
    folder so those three uses do not recompute them.
    """
    ids = ids or ["partition", "offset"]
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    matches = materialize(window_matches(left, right, window_seconds, key, ts))
    matched_l = matches.select(*[F.col(f"l_{c}").alias(f"l_{c}") for c in ids]).distinct()
    matched_r = matches.select(*[F.col(f"r_{c}").alias(f"r_{c}") for c in ids]).distinct()
    lonely_l = l.join(matched_l, [f"l_{c}" for c in ids], "left_anti")
    lonely_r = r.join(matched_r, [f"r_{c}" for c in ids], "left_anti")
    return (matches.unionByName(lonely_l, allowMissingColumns=True)
            .unionByName(lonely_r, allowMissingColumns=True))

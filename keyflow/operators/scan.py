"""Ordered prefix scans per key that stay balanced when one key is hot.

A change stream of an aggregate ("after each record, the key's total so
far") is an inclusive prefix scan over each key's records in order.  A
plain window partitioned by the key puts a whole key in one task, so a key
holding a third of the log would serialise a third of the job.  Here every
key is cut into ordered *chunks* (for example an hour of event time, or a
range of offsets):

1. rows are hash-partitioned once on (key, chunk), copies are dropped
   inside that same partitioning, and the result is written once to the
   shared checkpoint folder (it keeps its partitioning, and the two uses
   below read it instead of recomputing the input);
2. each chunk is reduced to one total (partial aggregation, no new shuffle);
3. a small window over chunk totals gives each chunk the total of every
   earlier chunk of its key (the *carry*);
4. the carry is joined back on (key, chunk) and combined with the running
   value inside the chunk.  Every chunk has a carry row, so the join is an
   inner join and both of its inputs reuse the one shuffle of step 1.

The data itself is shuffled once; only the per-chunk totals move again.
The chunk column must never decrease along the order within a key.

A running concatenation is a beginning of its key's whole text.  The scan
therefore only sums lengths, and ``beside_key_total`` sets each row beside the
whole text, from which the last step cuts the beginning.  The running texts,
whose size grows with the square of a key's rows, are never sorted, shuffled
or spilled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize

# Rows of a key that stay together beside its total, and the slices that share all later ones.
SLICE_FROM = 1 << 14
SLICES = 32


def beside_key_total(rows: DataFrame, totals: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Join every row with the one row that ``totals`` has for its key.

    ``rank`` numbers a key's rows from 1, in both inputs: in ``totals`` it is
    the number of all.  Where each row's result is as long as the key's
    history, a hot key would keep one task busy, so rows after the first
    ``SLICE_FROM`` are dealt over ``SLICES`` slices with a copy of the total each.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.when(F.col(rank) <= SLICE_FROM, 0).otherwise(1 + F.col(rank) % SLICES).cast("int")
    last = F.when(F.col(rank) <= SLICE_FROM, 0).otherwise(SLICES)
    copies = totals.withColumn("_slice", F.explode(F.sequence(F.lit(0), last))).drop(rank)
    dealt = rows.withColumn("_slice", place).repartition(partitions, *keys, "_slice")
    return dealt.join(copies, [*keys, "_slice"]).drop("_slice")


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                sums: dict[str, Column] | None = None,
                maxes: dict[str, Column] | None = None,
                concats: dict[str, tuple[Column, str]] | None = None,
                dedup: list[str] | None = None, keep_chunk: bool = False, stage: bool = True) -> DataFrame:
    """Add inclusive running aggregates per key, in ``order``.

    With ``keep_chunk`` the output keeps ``_chunk``; without ``concats`` the
    rows are still hash-partitioned on (keys, ``_chunk``), so a later grouping
    that includes those columns needs no shuffle.

    :param keys: grouping columns; rows with a null key are dropped.
    :param order: columns giving a strict order within a key.
    :param chunk: non-decreasing along ``order`` within a key; bounds the rows one task scans.
    :param sums: output name -> per-row contribution; the running sum.
    :param maxes: output name -> per-row contribution (null rows ignored); the running maximum.
    :param concats: output name -> (per-row text, separator); the running ordered concatenation.
    :param dedup: identity columns; rows that agree on them (and on the key) count once.
    :param stage: False skips the write of step 1, so ``df`` is computed twice; for rows that are cached or cheap to read.
    """
    maxes, concats = maxes or {}, concats or {}
    ends = {f"_end_{n}": F.coalesce(F.octet_length(c) + len(sep.encode()), F.lit(0)) for n, (c, sep) in concats.items()}
    sums = {**(sums or {}), **ends, **({"_rank": F.lit(1).cast("long")} if concats else {})}
    part = [*keys, "_chunk"]
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    base = df.withColumn("_chunk", chunk)
    base = base.withColumns({f"_c_{n}": c for n, c in {**sums, **maxes}.items()})
    base = base.withColumns({f"_c_{n}": c for n, (c, _) in concats.items()})
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = base.repartition(partitions, *[F.col(c) for c in part])
    if dedup:
        base = base.dropDuplicates([*part, *dedup])
    if stage:
        base = materialize(base, keep_partitioning=True)

    chunk_aggs = [F.sum(f"_c_{n}").alias(f"_t_{n}") for n in sums]
    chunk_aggs += [F.max(f"_c_{n}").alias(f"_t_{n}") for n in maxes]
    totals = base.groupBy(*part).agg(*chunk_aggs)

    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"_t_{n}").over(earlier).alias(f"_p_{n}") for n in sums]
    carry_cols += [F.max(f"_t_{n}").over(earlier).alias(f"_p_{n}") for n in maxes]
    carry = totals.select(*part, *carry_cols)

    joined = base.join(carry, on=part, how="inner")
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outputs = {n: F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.sum(f"_c_{n}").over(within) for n in sums}
    outputs |= {n: F.greatest(F.col(f"_p_{n}"), F.max(f"_c_{n}").over(within)) for n in maxes}
    internal = [*([] if keep_chunk else ["_chunk"]), *[f"_c_{n}" for n in [*sums, *maxes, *concats]],
                *[f"_p_{n}" for n in [*sums, *maxes]]]
    scanned = joined.withColumns(outputs).drop(*internal)
    if not concats:
        return scanned
    beginnings = {n: F.substring(f"_whole_{n}", F.lit(1), F.greatest(F.col(f"_end_{n}") - len(sep.encode()), F.lit(0)).cast("int"))
                  .cast("string") for n, (_, sep) in concats.items()}
    beside = beside_key_total(scanned, _whole_texts(base, keys, order, concats), keys, "_rank")
    return beside.withColumns(beginnings).drop("_rank", *ends, *[f"_whole_{n}" for n in concats])


def _whole_texts(base: DataFrame, keys: list[str], order: list[str], concats: dict[str, tuple[Column, str]]) -> DataFrame:
    """Each key's whole concatenations in UTF-8 (chunks first, then the key) and its number of rows."""
    def joined(place: Column, text: str, sep: str) -> Column:
        in_order = F.sort_array(F.collect_list(F.when(F.col(text).isNotNull(), F.struct(place.alias("o"), F.col(text).alias("v")))))
        return F.when(F.count(text) > 0, F.array_join(in_order["v"], sep))

    by_chunk = base.groupBy(*keys, "_chunk").agg(F.count("*").alias("_rank"), *[
        joined(F.struct(*order), f"_c_{n}", sep).alias(f"_t_{n}") for n, (_, sep) in concats.items()])
    return by_chunk.groupBy(*keys).agg(F.sum("_rank").alias("_rank"), *[
        F.coalesce(joined(F.col("_chunk"), f"_t_{n}", sep), F.lit("")).cast("binary").alias(f"_whole_{n}")
        for n, (_, sep) in concats.items()])


def offset_chunk(offset: str = "offset", width: int = 1 << 16) -> Column:
    """Chunk by ranges of ``width`` offsets (for orders that start with the offset)."""
    return F.floor(F.col(offset) / F.lit(width)).cast("long")


def time_chunk(ts: str = "timestamp", seconds: int = 3600) -> Column:
    """Chunk by epoch-aligned spans of event time (for orders that start with the timestamp)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")

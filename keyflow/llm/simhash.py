"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into two halves.  If two fingerprints differ in at most
two bits, then one half is equal, or each half differs in one bit.  So halves
are looked up as they are, and the first half also with each bit in turn left
open; fingerprints that meet are compared in full.

Equal fingerprints are one node from the start, however many documents have
them.  Where very many fingerprints share a half, comparing them all would
take quadratic work.  Those are linked through the fingerprints one bit away
from each: two that share such a neighbour differ in at most two bits, and at
most 65 can share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.staging import stage_table


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number: each bit is the majority over its shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends.tolist()[min(words_each, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], 42) for a, b in zip(starts, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_documents(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, words_each) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(work, "doc_id long, fingerprint long")


def _first(x: str) -> Column:
    return F.shiftrightunsigned(x, 32)


def _second(x: str) -> Column:
    return F.col(x).bitwiseAND(F.lit(0xFFFFFFFF))


def _flips(x: Column, bits: int) -> Column:
    """``x`` and every value one bit away from it."""
    return F.array(x, *[x.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(bits)])


def near_links(prints: DataFrame, crowd: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``fingerprint`` which differ in at most two bits.

    Every such pair is a link, but for pairs among ``crowd`` or more
    fingerprints with an equal half: those are joined through one of them.
    """
    nodes = prints.select("fingerprint").distinct().select(
        F.col("fingerprint").alias("x"), _first("fingerprint").alias("first"), _second("fingerprint").alias("second"))
    nodes = stage_table(nodes, "fingerprints")
    crowded = {half: nodes.groupBy(half).count().filter(F.col("count") > crowd).select(half) for half in ("first", "second")}
    crowded = {half: stage_table(found, "crowded-halves") for half, found in crowded.items()}
    sparse = {half: nodes.join(crowded[half], half, "left_anti") for half in ("first", "second")}
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2

    def meet(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
        return (left.select(*key, F.col("x").alias("a")).join(right.select(*key, F.col("x").alias("b")), key)
                .filter(near).select("a", "b"))

    equal = [meet(sparse[h], sparse[h], [h]).filter("a < b") for h in ("first", "second")]
    opened = F.array(*[F.struct(F.lit(i).alias("open"),
                                (F.col("first").bitwiseAND(F.lit(1 << i)) != 0).alias("is_set"),
                                F.col("first").bitwiseAND(F.lit(0xFFFFFFFF ^ 1 << i)).alias("rest")) for i in range(32)])
    variants = sparse["first"].select("x", F.inline(opened))
    one_bit = meet(variants.filter("not is_set"), variants.filter("is_set"), ["open", "rest"])

    around = crowded["first"].select(F.explode(_flips(F.col("first"), 32)).alias("first")).distinct()
    dense = nodes.join(around, "first", "left_semi").unionByName(nodes.join(crowded["second"], "second", "left_semi"),
                                                                  allowMissingColumns=True).select("x").distinct()
    shared = dense.select("x", F.explode(_flips(F.col("x"), 64)).alias("neighbour"))
    centres = shared.groupBy("neighbour").agg(F.min("x").alias("b"), F.count("*").alias("n")).filter("n > 1")
    through = shared.join(centres, "neighbour").filter("x <> b").select(F.col("x").alias("a"), "b")
    return equal[0].unionByName(equal[1]).unionByName(one_bit).unionByName(through)


def near_duplicates(docs: DataFrame, words_each: int = 3, crowd: int = 256) -> DataFrame:
    """Groups of documents linked by fingerprints of at most two differing bits.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row for each row of
    ``docs``: ``doc_id``, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest ``doc_id`` that links lead to.

    Texts of fewer than ``words_each`` words are one shingle; null texts and
    texts without words have fingerprint 0 and are linked like any other.
    Rows without a ``doc_id`` take part, but name a group only if no row of
    it has one.
    """
    prints = stage_table(fingerprint_documents(docs, words_each), "document-fingerprints")
    roots = connected_components(near_links(prints, crowd))
    least = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least"))
    rooted = least.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """Keep of each group the document with the smallest ``doc_id``, and rows without one."""
    extra = near_duplicates(docs, words_each).filter("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

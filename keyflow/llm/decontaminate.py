"""Find benchmark passages inside training documents by winnowed fingerprints.

Words are hashed, every run of ``k`` words is hashed again, and of each
window of consecutive run hashes only the smallest is kept.  Two texts that
share ``span`` words therefore always share a kept hash.  Documents and
benchmark items meet in one equality join on those hashes; each match is then
extended word by word to both sides, and counts only if at least ``span``
consecutive words agree.  Items shorter than ``span`` words are looked up by
their first word and must agree as a whole.

Documents are read once.  Apart from one small row for each document, only
matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.staging import stage_table

# Characters between words, once A-Z are lower case: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A fingerprint is one long: 33 bits of key above 30 bits of word position.
POSITIONS = 1 << 30
HASH_BITS = 0xFFFFFFFF
FIRST_WORD = 1 << 32  # keys from here on are first words of short items


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of ``text``, in order; none for null."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _winnowed(df: DataFrame, span: int) -> DataFrame:
    """Add ``kept``: the winnowed fingerprints of column ``h``, each with its position."""
    k = span // 2 + span % 2
    window = span - k + 1
    nothing = F.array().cast("array<bigint>")
    n = F.size("h")
    grams = F.transform(
        F.sequence(F.lit(0), n - k),
        lambda i: F.xxhash64(*[F.get("h", i + j) for j in range(k)]).bitwiseAND(F.lit(HASH_BITS)) * POSITIONS + i)
    df = df.withColumn("grams", F.when(n >= span, grams).otherwise(nothing))
    lowest = F.transform(
        F.sequence(F.lit(0), F.size("grams") - window),
        lambda i: F.least(*[F.get("grams", i + j) for j in range(window)]) if window > 1 else F.get("grams", i))
    return df.withColumn("kept", F.when(F.size("grams") > 0, F.array_distinct(lowest)).otherwise(nothing)).drop("grams")


def _first_words(h: Column) -> Column:
    return F.transform(h, lambda x, i: (x.bitwiseAND(F.lit(HASH_BITS)) + FIRST_WORD) * POSITIONS + i)


def fingerprint_items(items: DataFrame, span: int) -> DataFrame:
    """Rows of key, item, the words before the key (nearest first), those from it on, and how many must agree."""
    hashed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                          word_hashes(F.col("text")).alias("h")).filter(F.size("h") > 0)
    k = span // 2 + span % 2
    short = F.size("h") < span
    entry = F.when(short, F.slice(_first_words(F.col("h")), 1, 1)).otherwise(F.col("kept"))
    at = F.col("fingerprint").bitwiseAND(F.lit(POSITIONS - 1)).cast("int")
    before = F.least(at, F.lit(span - k))
    return (_winnowed(hashed, span)
            .select("item", "h", F.explode(entry).alias("fingerprint"))
            .select(F.shiftright("fingerprint", 30).alias("key"), "item",
                    F.reverse(F.slice("h", at - before + 1, before)).alias("left"),
                    F.slice("h", at + 1, span).alias("right"),
                    F.least(F.size("h"), F.lit(span)).alias("least_words"))
            .distinct())


def _agreeing(mine: Column, theirs: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(mine, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_difference = F.array_position(same, False)
    return F.when(first_difference == 0, F.size(same)).otherwise(first_difference - 1).cast("int")


def find_contamination(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of ``span`` words shared with an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per ``doc_id``:
    ``n_words``, ``n_hit`` (words inside shared passages), ``items`` (ids of
    the items found, as sorted strings) and ``contaminated``.

    An item of fewer than ``span`` words, but not none, counts where all of
    it occurs.  Null and empty texts have no words.  Rows that share a
    ``doc_id``, null included, are taken as one document: its hits are united
    and ``n_words`` is that of the longest.  Items without an id have the id
    ''; an empty table of items finds nothing.
    """
    index = stage_table(fingerprint_items(items, span), "benchmark-fingerprints")
    k = span // 2 + span % 2
    hashed = _winnowed(docs.select("doc_id", word_hashes(F.col("text")).alias("h")), span)
    lookups = [F.col("kept")]
    if not index.filter(F.col("key") >= FIRST_WORD).isEmpty():
        lookups.append(_first_words(F.col("h")))
    # The first, negative entry stands for the document itself; it matches nothing.
    itself = F.array(-1 - F.abs(F.xxhash64("doc_id") % POSITIONS))
    at = F.col("fingerprint").bitwiseAND(F.lit(POSITIONS - 1)).cast("int")
    before = F.least(at, F.lit(span - k))
    is_document = F.col("fingerprint") < 0
    looked_up = (hashed.select("doc_id", "h", F.explode(F.concat(itself, *lookups)).alias("fingerprint"))
                 .select("doc_id", "fingerprint",
                         F.when(is_document, F.col("fingerprint")).otherwise(F.shiftright("fingerprint", 30)).alias("key"),
                         F.when(is_document, F.size("h")).alias("n_words"),
                         F.when(~is_document, F.slice("h", at - before + 1, before)).alias("doc_left"),
                         F.when(~is_document, F.slice("h", at + 1, span)).alias("doc_right")))
    matches = looked_up.join(index, "key", "left").filter(is_document | F.col("item").isNotNull())
    left = _agreeing(F.reverse("doc_left"), F.col("left"))
    right = _agreeing(F.col("doc_right"), F.col("right"))
    extended = matches.select("doc_id", "n_words", "item", "least_words", at.alias("at"),
                              left.alias("before"), right.alias("after"))
    holds = F.col("before") + F.col("after") >= F.col("least_words")
    passage = F.when(holds, F.sequence(F.col("at") - F.col("before"), F.col("at") + F.col("after") - 1))
    found = (extended.groupBy("doc_id")
             .agg(F.max("n_words").cast("long").alias("n_words"),
                  F.collect_set(passage).alias("passages"),
                  F.array_sort(F.collect_set(F.when(holds, F.col("item")))).alias("items")))
    return found.select("doc_id", "n_words",
                        F.size(F.array_distinct(F.flatten("passages"))).cast("long").alias("n_hit"),
                        "items", (F.size("items") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with an item."""
    bad = find_contamination(docs, items, span).filter("contaminated").select(F.col("doc_id").alias("bad_id"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in every document, with a digest of the items found."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

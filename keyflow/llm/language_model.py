"""Score texts with a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times
its share of the class.  The class takes two choices among eight: a group, and
a class in that group.  Each is a softmax over weights of hashed features: the
word before, the pair before, and the word before that one.  Classes are word
endings, which tell languages and word forms apart.  Each kind of feature has
weights of its own, of a fixed size, so that they fit in every task; the words'
counts grow with the texts.

Training counts every word of the training texts, then updates the weights in
rounds: each task takes gradient steps on its own texts, and the steps of all
tasks are averaged for each row of weights.  Counts of the most frequent words go to
every task; the other words of each text meet their counts in a join.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column
from keyflow.llm.staging import stage_table

WAYS = 8  # of each choice
CLASSES = WAYS * WAYS
BITS = 15  # each kind of feature has 2 ** BITS blocks of weights; more tell more contexts apart, at 288 bytes a block in every task
ROWS = (WAYS + 1) << BITS  # the first row of a block chooses the group, the others a class in each group
CHUNK = 1 << 17  # choices in one gradient step
BLOCK = 4096  # choices made at once, so that their weights fit the processor's cache
PARTS = 64  # ranges of weights that tasks average
TASK_TOKENS = 2_000_000  # about how many tokens a task learns from before the tasks' weights are averaged
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
END = b""  # the token after a text's last word


class Words(dict):
    """Numbers for words, with the hash and class of each number; emptied between batches once it holds ``most``."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most, self.hashes, self.classes = most, array("q"), array("B")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.hashes)
        key = xxhash.xxh64_intdigest(word)
        self.hashes.append(key - (1 << 64) if key >> 63 else key)
        self.classes.append(1 + xxhash.xxh32_intdigest(word.rstrip(b".,;:!?")[-2:]) % (CLASSES - 1) if word else 0)
        return number

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and classes of all tokens of some texts, and how many each text has."""
        if len(self.hashes) > self.most:
            self.clear()
            self.hashes, self.classes = array("q"), array("B")
        numbers, ends = [], [0]
        for text in texts:
            numbers += map(self.__getitem__, (text or "").encode().lower().split())
            numbers.append(self[END])
            ends.append(len(numbers))
        flat = np.array(numbers, np.int64)
        return np.array(self.hashes)[flat], np.array(self.classes)[flat], np.diff(ends)


_WORDS = Words()


def find_choices(hashes: np.ndarray, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two choices of every token: the rows of their three features, and which of the ways is right."""
    h = hashes.view(np.uint64)
    one, two = np.roll(h, 1), np.roll(h, 2)
    starts = np.cumsum(lengths) - lengths
    one[starts] = two[starts] = 1
    two[(starts + 1)[lengths > 1]] = 1
    mixed = np.stack([one * MIXERS[0], (one ^ two * MIXERS[1]) * MIXERS[0], (two + MIXERS[2]) * MIXERS[1]])
    blocks = (mixed >> np.uint64(64 - BITS)).astype(np.int32) * (WAYS + 1) + np.arange(3, dtype=np.int32)[:, None] * ROWS
    group, member = np.divmod(classes.astype(np.int32), WAYS)
    return np.stack([blocks, blocks + 1 + group], axis=2).reshape(3, -1), np.stack([group, member], axis=1).ravel()


def logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each choice the sum of the weights of its three features."""
    found = weights.take(rows[0], axis=0)
    found += weights.take(rows[1], axis=0)
    found += weights.take(rows[2], axis=0)
    return np.minimum(found, 80, out=found)  # so that its exponential is finite


def sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, how often each occurs, and the sums of their ``values``."""
    # Numpy sorts 16-bit numbers in linear time, so the rows are sorted by their lower and then by their upper half.
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    order = order[np.argsort((rows[order] >> 16).astype(np.uint16), kind="stable")]
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.diff(first, append=len(order)), np.add.reduceat(values.take(order, axis=0), first, axis=0)


@dataclass
class LanguageModel:
    """Weights, class totals, and the words' counts: the frequent ones in memory, all in a table of ``key`` and ``n``."""

    weights: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray
    counts: DataFrame


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` (a 64-bit hash), ``class`` and ``n`` of every distinct word of column ``text``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = Counter(), 1 << 18

        def rows() -> Iterator[pa.RecordBatch]:
            words = list(counts)
            for at in range(0, len(words), size):
                known = Words()
                part = words[at:at + size]
                for w in part:
                    known[w]
                yield pa.RecordBatch.from_pydict({"key": np.array(known.hashes), "class": np.array(known.classes, np.int32),
                                                  "n": np.array([counts[w] for w in part], np.int64)})

        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or "").encode().lower().split())
                counts[END] += 1
                if len(counts) > 1_000_000:
                    yield from rows()
                    counts.clear()
        yield from rows()

    return (docs.select("text").mapInArrow(work, "key long, class int, n long")
            .groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of the most frequent words, at most ``most``."""
    size = F.floor(F.log2("n") * 8).cast("int")
    total, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = counts.filter(size >= least).select("key", "n").toPandas().sort_values("key")
    return found["key"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def _steps(texts: list[str | None], weights: np.ndarray, seen: np.ndarray, rate: float) -> None:
    """Gradient steps over the tokens of some texts, changing ``weights`` and ``seen``."""
    choices, right = find_choices(*_WORDS.look_up(texts))
    ones = np.ones(WAYS, np.float32)
    for at in range(0, len(right), CHUNK):
        mine, chosen = choices[:, at:at + CHUNK], right[at:at + CHUNK]
        slope = np.empty((len(chosen), WAYS), np.float32)
        for start in range(0, len(chosen), BLOCK):
            odds = logits(weights, mine[:, start:start + BLOCK])
            np.exp(odds, out=odds)
            np.multiply(odds, (1 / (odds @ ones))[:, None], out=slope[start:start + BLOCK])
        slope[np.arange(len(chosen)), chosen] -= 1
        for kind in mine:
            touched, times, sums = sum_by_row(kind, slope)
            seen[touched] += times
            sums *= (rate / np.sqrt(seen[touched])).astype(np.float32)[:, None]
            weights[touched] -= sums


def _round(docs: DataFrame, weights: np.ndarray, rate: float) -> np.ndarray:
    """Weights after each task's steps over its texts, averaged by how often the tasks met each row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def pack(change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        """What happened to the rows that were seen, in ``PARTS`` ranges of rows."""
        touched = np.flatnonzero(seen)
        borders = np.searchsorted(touched, np.arange(PARTS + 1) * (3 * ROWS // PARTS + 1))
        found = [(part, touched[start:stop]) for part, (start, stop) in enumerate(zip(borders, borders[1:])) if stop > start]
        return pa.RecordBatch.from_arrays([
            pa.array([part for part, _ in found], pa.int32()),
            pa.array([rows.astype(np.int32).tobytes() for _, rows in found], pa.binary()),
            pa.array([seen[rows].astype(np.float32).tobytes() for _, rows in found], pa.binary()),
            pa.array([change[rows].astype(np.float16).tobytes() for _, rows in found], pa.binary()),
        ], ["part", "rows", "seen", "change"])

    def unpack(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for rows, seen, change in zip(*(batch[c].to_pylist() for c in ("rows", "seen", "change"))):
            yield np.frombuffer(rows, np.int32), np.frombuffer(seen, np.float32), np.frombuffer(change, np.float16).reshape(-1, WAYS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen = shared.value.copy(), np.zeros(3 * ROWS)
        for batch in batches:
            for at in range(0, len(batch), 500):
                _steps(batch["text"].slice(at, 500).to_pylist(), mine, seen, rate)
        yield pack(mine - shared.value, seen)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((3 * ROWS, WAYS), np.float32), np.zeros(3 * ROWS)
        for batch in batches:
            for rows, times, change in unpack(batch):
                total[rows] += change * times[:, None]
                seen[rows] += times
        yield pack(total / np.maximum(seen, 1)[:, None], seen)

    kind = "part int, rows binary, seen binary, change binary"
    after = weights.copy()
    for rows, _, change in unpack(docs.select("text").mapInArrow(learn, kind).repartition("part").mapInArrow(average, kind).toArrow()):
        after[rows] += change
    return after


def train_language_model(docs: DataFrame, rounds: int = 2, rate: float = 0.4, most_frequent: int = 1 << 17) -> LanguageModel:
    """Count all words of column ``text`` and fit the class weights; each round takes its own share of the texts.

    Null texts are empty, and an empty table gives a model in which every
    class is equally likely.  Only the weights and at most ``most_frequent``
    counts are held in memory.
    """
    counts = stage_table(count_words(docs), "word-counts")
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        tokens[row["class"]], words[row["class"]] = row["tokens"], row["words"]
    # Without any evidence, a group or class is as likely as it is frequent.
    weights = np.zeros((3 * ROWS, WAYS), np.float32)
    frequent = (tokens + 1).reshape(WAYS, WAYS)
    ways = np.log(np.vstack([frequent.sum(axis=1) / frequent.sum(), frequent / frequent.sum(axis=1, keepdims=True)]))
    weights[:ROWS] = np.tile(ways, (1 << BITS, 1))
    tasks = math.ceil(tokens.sum() / rounds / TASK_TOKENS) or 1
    for number in range(rounds):
        part = docs.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        weights = _round(part.coalesce(tasks), weights, rate)
    return LanguageModel(weights, tokens, words, *_frequent(counts, most_frequent), counts.select("key", "n"))


SCORED = {"n_tokens": "long", "class_score": "double", "frequent_score": "double", "n_frequent": "long", "rare": "array<long>"}


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each document's text under the model and under word counts alone.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per ``doc_id``:
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``.  Null texts have only the
    end.  Rows that share a ``doc_id``, null included, are one document whose
    scores add up.
    """
    shared = docs.sparkSession.sparkContext.broadcast((
        model.weights, np.log10(model.class_tokens + 0.5 * (model.class_words + 1)),
        model.frequent_keys, np.log10(model.frequent_counts + 0.5)))

    def make(rows: pa.RecordBatch) -> pa.Array:
        weights, class_sizes, keys, logs = shared.value
        hashes, classes, lengths = _WORDS.look_up(rows["text"].to_pylist())
        choices, right = find_choices(hashes, classes, lengths)
        found, ones = np.empty(len(right)), np.ones(WAYS, np.float32)
        for at in range(0, len(right), BLOCK):
            chosen = right[at:at + BLOCK]
            odds = logits(weights, choices[:, at:at + BLOCK])
            found[at:at + BLOCK] = odds[np.arange(len(chosen)), chosen]
            found[at:at + BLOCK] -= np.log(np.exp(odds, out=odds) @ ones)
        scores = found.reshape(-1, 2).sum(axis=1) / np.log(10) - class_sizes[classes]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
        common = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
        known = np.bincount(owner[common], logs[place[common]], len(lengths)).astype(float)
        n_rare = np.bincount(owner[~common], minlength=len(lengths))
        rare = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_rare]), pa.int32()), pa.array(hashes[~common]))
        return pa.StructArray.from_arrays([pa.array(lengths), pa.array(np.bincount(owner, scores, len(lengths))),
                                           pa.array(known), pa.array(lengths - n_rare), rare], list(SCORED))

    kind = ", ".join(f"{field}: {of}" for field, of in SCORED.items())
    scored = with_column(docs.select("doc_id", "text"), "scored", "text", f"struct<{kind}>", make).select("doc_id", "scored.*")
    # The first entry stands for the document itself; its key only spreads such rows over the tasks.
    itself = F.struct(F.lit(True).alias("is_document"), F.xxhash64("doc_id").alias("key"))
    looked_up = scored.select("*", F.inline(F.concat(F.array(itself), F.transform(
        "rare", lambda key: F.struct(F.lit(False).alias("is_document"), key.alias("key")))))).select(
        "doc_id", "is_document", "key",
        *[F.when(F.col("is_document"), F.col(c)).alias(c) for c in SCORED if c != "rare"])
    found = looked_up.join(model.counts, "key", "left")
    rare = F.when(~F.col("is_document"), F.log10(F.coalesce("n", F.lit(0)) + 0.5))
    n, v = float(model.class_tokens.sum()), float(model.class_words.sum())
    sums = found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("class_score").alias("class_score"),
        (F.sum("frequent_score") + F.coalesce(F.sum(rare), F.lit(0.0))).alias("word_score"),
        (F.sum("n_frequent") + F.count(F.when(~F.col("is_document"), F.col("n")))).alias("n_known"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"),
                       (F.col("word_score") - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
                       (F.col("word_score") + F.col("class_score")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document's text, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

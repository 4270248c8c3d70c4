"""Tell the language of a text: first its family, then the language among its relatives.

Related languages share most of their letter sequences, so the few that
differ are drowned out by the many that tell a family from another.  Here a
first step knows only families, and each family has classifiers of its own
that are trained on its languages alone.  In both steps there is a linear
support vector machine for every pair, and the pairs vote.

Texts are described by how often each sequence of one to three letters occurs,
with the blanks around words as letters.  Sequences are hashed to a fixed
number of features, which are counted for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column

FEATURES = 1 << 12
MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# Languages by family (ISO 639-1 codes).  A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "sinitic": "yue zh",
    "malayic": "id jv ms su tl",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def count_sequences(texts: list[str | None]) -> np.ndarray:
    """A row for each text with the share of its letter sequences that falls on each feature, scaled to length 1."""
    codes = [np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) for text in texts]
    lengths = np.array([len(c) for c in codes])
    letters = np.concatenate(codes)
    is_blank = (letters < 97) | (letters > 122) & (letters < 170)  # all of ASCII and Latin-1 that isn't a letter
    letters = np.where(is_blank, np.uint32(32), letters)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, lengths)
    hashed = np.zeros(len(letters), np.uint32)
    found = np.zeros(len(texts) * FEATURES)
    for back in range(3):
        hashed[back:] = (hashed[back:] + letters[:len(letters) - back]) * MIXERS[back]
        hashed ^= hashed >> np.uint32(15)
        whole = ~is_blank if back == 0 else ~(is_blank & np.roll(is_blank, 1))
        whole[:back] = False
        found += np.bincount((owner + (hashed >> np.uint32(20)))[whole], minlength=len(found))
    rows = np.sqrt(found.reshape(len(texts), FEATURES)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def train_machine(rows: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine that tells ``side`` 1 from -1, both of equal weight.

    Minimizes the squared hinge loss by accelerated gradient descent.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead)) * share * side
        after = ahead - (penalty * ahead - 2 * (short @ rows)) / (penalty + 4)  # rows have length 2 ** 0.5
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


@dataclass
class PairwiseVote:
    """Machines for all pairs of ``names``, and how steeply their margins turn into probabilities."""

    names: list[str]
    weights: np.ndarray
    slope: float = 4.0

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """For each row the share of the votes that each name gets; a vote is divided by its margin."""
        votes = np.zeros((len(rows), len(self.names)))
        if len(self.names) == 1:
            return votes + 1
        first = 1 / (1 + np.exp(-self.slope * (rows @ self.weights[:, :-1].T + self.weights[:, -1])))
        for vote, (a, b) in zip(first.T, combinations(range(len(self.names)), 2)):
            votes[:, a] += vote
            votes[:, b] += 1 - vote
        return votes / (len(self.names) - 1)


def train_vote(rows: np.ndarray, labels: np.ndarray) -> PairwiseVote:
    """A machine for each pair of labels."""
    names = sorted(set(labels.tolist()))
    machines = [np.zeros(rows.shape[1] + 1, np.float32)] * 0
    for a, b in combinations(names, 2):
        mine = (labels == a) | (labels == b)
        machines.append(train_machine(rows[mine], np.where(labels[mine] == a, 1, -1).astype(np.float32)))
    return PairwiseVote(names, np.array(machines, np.float32).reshape(len(machines), rows.shape[1] + 1))


@dataclass
class LanguageClassifier:
    """A vote among families, and one among the languages of each; no families if nothing was learned."""

    families: PairwiseVote | None
    languages: dict[str, PairwiseVote]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the votes; ``und`` and 0 for texts without a letter."""
        found, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        spoken = np.array([i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))], np.int64)
        if self.families is None or not len(spoken):
            return found.tolist(), scores
        rows = count_sequences([texts[i] for i in spoken])
        shares = self.families.shares(rows)
        for number, family in enumerate(self.families.names):
            mine = np.flatnonzero(shares.argmax(axis=1) == number)
            if len(mine):
                among = self.languages[family].shares(rows[mine])
                found[spoken[mine]] = np.array(self.languages[family].names, object)[among.argmax(axis=1)]
                scores[spoken[mine]] = shares[mine, number] * among.max(axis=1)
        return found.tolist(), scores


def sample_languages(docs: DataFrame, most: int) -> DataFrame:
    """``lang`` and ``text`` of at most ``most`` texts of each language, chosen by a hash of the text."""
    known = docs.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return known.select("lang", "text")
    # Twice as many as needed pass a threshold on the hash, and only those are sorted.
    parts = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 2 * most / n))])
    few = known.filter(F.pmod("key", F.lit(1 << 20)) < parts[F.col("lang")] * (1 << 20))
    order = Window.partitionBy("lang").orderBy("key")
    return few.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).select("lang", "text")


def train_classifier(docs: DataFrame, families: dict[str, str] | None = None, most: int = 1000) -> LanguageClassifier:
    """Learn from columns ``text`` and ``lang``; rows where either is null are left out.

    The machines are fitted to at most ``most`` texts of each language, each
    of them read whole.  ``families`` gives the family of each language; a
    language that it lacks is a family of its own.
    """
    families = FAMILY_OF if families is None else families

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                rows = batch.slice(at, 50)
                counts = count_sequences(rows["text"].to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([rows["lang"], pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "row"])

    sample = sample_languages(docs, most).mapInArrow(describe, "lang string, row binary").toArrow()
    if not len(sample):
        return LanguageClassifier(None, {})
    rows = np.frombuffer(b"".join(sample["row"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    labels = np.array(sample["lang"].to_pylist(), object)
    order = np.lexsort((rows @ np.arange(FEATURES, dtype=np.float32), labels.astype(str)))  # the same sums in every run
    rows, labels = rows[order], labels[order]
    related = np.array([families.get(language, language) for language in labels], object)
    return LanguageClassifier(train_vote(rows, related), {
        family: train_vote(rows[related == family], labels[related == family]) for family in set(related.tolist())})


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """``docs`` with ``language``, a struct of ``name`` and ``score``, from the whole of column ``text``.

    The score is the family's share of the votes times the language's share
    within it.  Null texts and those without a letter are ``und`` with score
    0, as are all if nothing was learned.  A column called ``language`` is
    replaced; every other column and every repeated row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def make(rows: pa.RecordBatch) -> pa.Array:
        found = [shared.value.predict(rows["text"].slice(at, 100).to_pylist()) for at in range(0, len(rows), 100)]
        return pa.StructArray.from_arrays([pa.array([name for names, _ in found for name in names], pa.string()),
                                           pa.array(np.concatenate([scores for _, scores in found]))], ["name", "score"])

    return with_column(docs, "language", "text", "struct<name: string, score: double>", make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a classifier that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.drop("lang"), train_classifier(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                        F.col("language.score").alias("score"))

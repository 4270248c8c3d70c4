"""Score texts for toxicity with boosted trees over a few dense features.

The features are how densely a text uses words of a lexicon, how close those
stand to second-person words, and its rates of capitals, punctuation and
obfuscated words.  The lexicon is learned from labelled rows: words and
beginnings of words that toxic texts have far more often than others, in
whatever languages the labels cover.  Isotonic regression on rows that the
trees haven't seen turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column
from keyflow.llm.staging import stage_table

EDGES = b".,;:!?'\"()[]%$&*#|-_"
SECOND_PERSON = {w.encode() for w in (
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros")}
OBFUSCATED = re.compile(r"[A-Za-z][0-9@$*!#]+[A-Za-z]")
FEATURES = ["hits", "hit_density", "hit_weight", "strongest", "near_second_person", "second_person", "capitals",
            "shouted_words", "exclamations", "marks", "obfuscated", "length"]


def lexicon_keys(word: bytes) -> tuple[bytes, ...]:
    """What a word is looked up by: itself and its first four and five characters."""
    if word.isascii():
        return (word, word[:4] + b"~", word[:5] + b"~") if len(word) > 4 else (word,)
    letters = word.decode()
    return (word, letters[:4].encode() + b"~", letters[:5].encode() + b"~") if len(letters) > 4 else (word,)


def _words(text: str) -> list[bytes]:
    return [w.strip(EDGES) for w in text.encode().lower().split()]


def features(text: str, lexicon: dict[bytes, float]) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    words = _words(text)
    weights = {w: max(lexicon.get(k, 0.0) for k in lexicon_keys(w)) for w in set(words)}
    weights = {w: x for w, x in weights.items() if x}
    n, size = max(1, len(words)), max(1, len(text))
    at = [i for i, w in enumerate(words) if w in weights] if weights else []
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 3):i + 4]) for i in at)
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    shouted = sum(1 for w in text.split() if len(w) > 2 and w.isupper())
    marks = sum(map(text.count, "!?.,;:*$%&#@|"))
    return [math.log1p(len(at)), len(at) / n, sum(weights[words[i]] for i in at) / n, max(weights.values(), default=0.0),
            near / n, sum(w in SECOND_PERSON for w in words) / n, upper / size, shouted / n, text.count("!") / n,
            marks / size, len(OBFUSCATED.findall(text)) / n, math.log1p(len(words))]


def learn_lexicon(labelled: DataFrame, entries: int = 1000, least_texts: int = 4) -> dict[bytes, float]:
    """Log-odds of the words and beginnings of words that mark toxic texts.

    ``labelled`` has ``text`` and ``toxic``.  Keeps at most ``entries`` keys,
    each found in ``least_texts`` toxic texts and at least five times as
    often there as elsewhere.
    """
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update({k for w in set(_words(text)) for k in lexicon_keys(w)})
        yield pd.DataFrame({"key": list(counts), "n": list(counts.values())})

    def texts_with(toxic: int, n: str) -> DataFrame:
        rows = labelled.filter(F.col("toxic") == toxic).select("text")
        return rows.mapInPandas(work, "key binary, n long").groupBy("key").agg(F.sum("n").alias(n))

    n_toxic, n_other = (labelled.filter(F.col("toxic") == x).count() for x in (1, 0))
    odds = (F.log((F.col("n") + 0.1) / (n_toxic + 1))
            - F.log((F.coalesce("others", F.lit(0)) + 0.1) / (n_other + 1)))
    found = texts_with(1, "n").filter(F.col("n") >= least_texts).join(texts_with(0, "others"), "key", "left")
    best = (found.withColumn("odds", odds).filter(F.col("odds") >= math.log(5))
            .orderBy(F.desc(F.col("odds") * F.sqrt("n")), "key").limit(entries))
    return {bytes(r["key"]): r["odds"] for r in best.collect()}


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features and their calibration; ``share`` is the score if there are no trees."""

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _with_features(rows: DataFrame, lexicon: dict[bytes, float], name: str) -> DataFrame:
    def make(batch: pa.RecordBatch) -> pa.Array:
        values = [features(text or "", lexicon) for text in batch["text"].to_pylist()]
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.array(values, np.float64).reshape(-1)))

    return with_column(rows, name, "text", "array<double>", make)



def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, trees: int = 10) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0; rows with null are ignored).  At most ``most_rows``
    rows of each label are used, chosen by a hash of their id, and weighted
    so that the share of toxic rows stays that of all labels.  A fifth of
    them only calibrates.  Without rows of both labels every score is the
    share of toxic rows.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(totals) < 2:
        return ToxicityModel({}, None, None, share)
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("toxic") == x).orderBy(order, "doc_id").limit(most_rows)
              .withColumn("weight", F.lit(n / min(n, most_rows))) for x, n in sorted(totals.items())]
    sample = chosen[0].unionByName(chosen[1]).withColumn("calibrates", F.pmod(F.shiftright(order, 8), F.lit(5)) == 0)
    # The sample has at most twice most_rows small rows, so every executor can hold it.
    labelled = stage_table(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                           .join(F.broadcast(sample), "doc_id").drop("doc_id"), "labelled-texts")
    lexicon = learn_lexicon(labelled.filter("not calibrates"))
    rows = _with_features(labelled, lexicon, "values").select(
        array_to_vector("values").alias("features"), F.col("toxic").cast("double").alias("label"), "weight", "calibrates")
    rows = stage_table(rows, "labelled-features").coalesce(4).persist()
    try:
        fitted, rest = rows.filter("not calibrates"), rows.filter("calibrates")
        if fitted.select("label").distinct().count() < 2:
            return ToxicityModel({}, None, None, share)
        model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, weightCol="weight", seed=7).fit(fitted)
        scored = model.transform(rest).select(vector_to_array("probability")[1].alias("features"), "label", "weight")
        calibration = IsotonicRegression(weightCol="weight").fit(scored) if not rest.isEmpty() else None
    finally:
        rows.unpersist()
    return ToxicityModel(lexicon, model, calibration, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add column ``name``: the probability, 0 to 1, that ``text`` is toxic; null texts are scored as empty.

    Calibrated scores have steps; a hundredth of the trees' own output keeps
    the order within a step.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.share))
    rows = _with_features(docs, model.lexicon, "toxicity features")
    rows = rows.withColumn("toxicity vector", array_to_vector("toxicity features"))
    trees = model.trees.copy().setFeaturesCol("toxicity vector").setProbabilityCol("toxicity probabilities")
    trees = trees.setRawPredictionCol("").setPredictionCol("")
    raw = trees.transform(rows).withColumn("toxicity raw", vector_to_array("toxicity probabilities")[1])
    score = F.col("toxicity raw")
    if model.calibration is not None:
        calibration = model.calibration.copy().setFeaturesCol("toxicity raw").setPredictionCol("toxicity calibrated")
        raw = calibration.transform(raw)
        score = 0.99 * F.col("toxicity calibrated") + 0.01 * score
    return raw.withColumn(name, score).select(*[f"`{c}`" for c in docs.columns if c != name], name)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text scores below 0.5 with a model of the labelled ones."""
    scored = score_toxicity(docs, train_toxicity(docs, labels), "toxicity of this row")
    return scored.filter(F.col("toxicity of this row") < 0.5).select(docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that hasn't seen the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))

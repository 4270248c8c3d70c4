"""Quality rules for documents: repetition limits, and distance from what is usual in their language.

For every language, the corpus itself gives two references: how often each
class of characters occurs, and how often each of the most common words
does.  A document whose own frequencies lie too far from either (by
Jensen-Shannon distance, 0 to 1) is rejected.  Short texts vary by chance, so
each comparison needs a least number of words.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column
from keyflow.llm.staging import stage_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CLASSES = ["space", "newline", "lower", "upper", "digit", "comma or stop", "other mark", "other"]
MOST_HELD = 50_000  # distinct words that a task counts before it passes the counts on


def _character_class(c: str) -> int:
    kind = unicodedata.category(c)
    if c in SPACES:
        return 1 if c == "\n" else 0
    if c in ".,":
        return 5
    return {"Ll": 2, "Lo": 2, "Lu": 3, "Lt": 3, "Nd": 4}.get(kind, 6 if kind[0] in "PS" else 7)


_CLASS_OF: list[np.ndarray] = []


def class_counts(text: str) -> np.ndarray:
    """How many characters of each class a text has."""
    if not _CLASS_OF:  # built once in each process; all characters from U+3000 on count as letters
        _CLASS_OF.append(np.array([_character_class(chr(c)) for c in range(0x3000)] + [2], np.uint8))
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.bincount(_CLASS_OF[0][np.minimum(points, 0x3000)], minlength=len(CLASSES))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three that the text has at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(runs)
    ranked = runs[order]
    equal = ranked[1:] == ranked[:-1]
    inside = np.zeros(len(words), bool)
    for hit in (order[1:][equal], order[:-1][equal]):
        for step in range(3):
            inside[hit + step] = True
    return int(inside.sum())


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 if either is empty."""
    if not counts.sum() or not reference.sum():
        return 0.0
    p, q = counts / counts.sum(), reference / reference.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def count_languages(docs: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """``lang``, ``kind``, ``key`` and ``n``: characters by class, each word, and all words of every language.

    A task passes its counts on whenever it holds ``most_held`` words of a language, so its memory doesn't grow with the vocabulary.
    """
    def rows(classes: dict, words: dict) -> pd.DataFrame:
        return pd.DataFrame(
            [(lang, "class", str(i), n) for lang, c in classes.items() for i, n in enumerate(c.tolist())]
            + [(lang, "word" if w else "words", w.decode(), n) for lang, c in words.items() for w, n in c.items()],
            columns=["lang", "kind", "key", "n"])

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, words = {}, {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                classes[lang] = classes.get(lang, 0) + class_counts(text)
                said = text.encode().lower().split()
                counts = words.setdefault(lang, Counter())
                counts.update(said)
                counts[b""] += len(said)
                if len(counts) > most_held:
                    yield rows({}, {lang: words.pop(lang)})
        yield rows(classes, words)

    read = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return (read.mapInPandas(work, "lang string, kind string, key string, n long")
            .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))


def language_references(docs: DataFrame, common_words: int = 100, least_words: int = 10_000) -> DataFrame:
    """``of_lang`` and ``reference`` of every language with at least ``least_words`` words.

    A reference has the class counts, the most common words, and how
    many words the language has in all.  Fewer words would measure chance.
    Texts whose ``lang`` is null or empty belong to no language.
    """
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))
    common = count_languages(docs).filter("lang <> ''").withColumn("place", place).filter(F.col("place") <= common_words)

    def entries(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("key", "n"))))

    found = common.groupBy(F.col("lang").alias("of_lang")).agg(F.struct(
        entries("class").alias("classes"), entries("word").alias("words"),
        F.max(F.when(F.col("kind") == "words", F.col("n"))).alias("said")).alias("reference"))
    return stage_table(found.filter(F.col("reference")["said"] >= least_words), "language-references")


Reference = tuple[np.ndarray, list[bytes], np.ndarray]


def _histograms(reference: dict | None) -> Reference | None:
    """Class counts, common words, and their counts with that of all other words."""
    if reference is None:
        return None
    classes = np.zeros(len(CLASSES), np.int64)
    for entry in reference["classes"]:
        classes[int(entry["key"])] = entry["n"]
    counts = [entry["n"] for entry in reference["words"]]
    return classes, [entry["key"].encode() for entry in reference["words"]], np.array([*counts, reference["said"] - sum(counts)])


SCORES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
          "base_failed": "boolean", "class_distance": "double", "word_distance": "double", "kept": "boolean"}


def score_quality(docs: DataFrame, name: str = "quality", min_words: int = 50, most_repeated: float = 0.5,
                  class_limit: float = 0.3, word_limit: float = 0.3, word_chance: float = 2.0) -> DataFrame:
    """Add a struct column ``name`` with the counts, distances and verdict for each row's ``text``.

    A text fails outright (``base_failed``) with fewer than ``min_words``
    words or with more than ``most_repeated`` of them in repeated runs of
    three.  Of the others, it is kept if its character classes lie within
    ``class_limit`` of its language's and its common words within
    ``word_limit + word_chance / sqrt(n_words)``, which allows for how far
    short texts stray by chance.

    Null texts have no words.  Where ``lang`` is null, empty or has too few
    words for a reference, both distances are null and only the outright
    rules count.  Repeated rows are scored alike.
    """
    def score(reference: Reference | None, text: str) -> tuple:
        said = text.encode().split()
        n, repeated = len(said), repeated_words(said)
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        failed = n < min_words or repeated > most_repeated * n
        shape = (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                 len(lines) - len(set(lines)), repeated, failed)
        if reference is None:
            return *shape, None, None, not failed
        classes, words, counts = reference
        mine = Counter(text.encode().lower().split())
        common = [mine[w] for w in words]
        class_distance = distance(class_counts(text), classes)
        word_distance = distance(np.array([*common, n - sum(common)]), counts)
        kept = not failed and class_distance <= class_limit and word_distance <= word_limit + word_chance / n ** 0.5
        return *shape, class_distance, word_distance, kept

    def make(rows: pa.RecordBatch) -> pa.Array:
        references, scores = {}, []
        for i, (lang, text) in enumerate(zip(rows["lang"].to_pylist(), rows["text"].to_pylist())):
            if lang not in references:
                references[lang] = _histograms(rows["reference of this row"][i].as_py())
            scores.append(score(references[lang], text or ""))
        kinds = [{"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[kind] for kind in SCORES.values()]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*scores), kinds)], list(SCORES))

    kind = ", ".join(f"{field}: {of}" for field, of in SCORES.items())
    references = language_references(docs).withColumnsRenamed(
        {"of_lang": "language of this row", "reference": "reference of this row"})
    rows = docs.join(references, F.col("lang") == F.col("language of this row"), "left").drop("language of this row")
    return with_column(rows, name, "text", f"struct<{kind}>", make).drop("reference of this row")


def drop_unusual(docs: DataFrame) -> DataFrame:
    """The rows whose text passes the quality rules."""
    return score_quality(docs, "quality of this row").filter(F.col("quality of this row")["kept"]).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return score_quality(docs).select("doc_id", "quality.*")

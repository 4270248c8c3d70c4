"""The corpus pipeline on a small corpus with documents that must go and others that must stay.

All texts are made up: invented words, an invented insult, and passages of an invented benchmark.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "de", "fi", "go", "lu") for b in ("la", "mi", "no", "ru") for c in ("n", "s", "t", "")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", *rng.choices(WORDS, k=4)]) + ("." if i % 12 == 11 else "") for i in range(n))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    rng = random.Random(9)
    folder = f"{scratch}/corpus"
    clean = {i: prose(rng, 120) for i in range(400)}
    passage = prose(rng, 40)
    toxic = {i: " ".join(w + (" grubnik!" if j % 5 == 0 else "") for j, w in enumerate(prose(rng, 120).split())) for i in range(1000, 1120)}
    planted = {
        2000: clean[7], 2001: clean[7], 2002: clean[8].replace(" ", "  "),  # copies, the last with wider spaces
        2003: prose(rng, 60) + " " + passage + " " + prose(rng, 60),  # a passage of the benchmark
        2004: "too short", 2005: "go on " * 200, 2006: None, 2007: "",
    }
    texts = clean | toxic | planted
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], schema).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts if i < 300 or 1000 <= i < 1090],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, set(toxic)


def test_what_must_go_goes_and_the_rest_stays(spark, corpus):
    folder, texts, toxic = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    kept = {row["doc_id"]: row for row in result.collect()}
    assert not toxic & set(kept)
    assert not {2003, 2004, 2005, 2006, 2007} & set(kept)
    assert len({7, 2000, 2001} & set(kept)) == 1 and len({8, 2002} & set(kept)) == 1
    clean = set(range(400)) - {7, 8}
    assert len(clean & set(kept)) >= 0.9 * len(clean)
    assert all(row["text"] == texts[i] and row["ids"] for i, row in kept.items())


def test_every_stage_takes_an_empty_table(spark, corpus):
    folder, _, _ = corpus
    for name, stage in corpus_pipeline.STAGES:
        none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
        assert stage(spark, none, folder).count() == 0, name

"""Languages of texts that a classifier hasn't seen, from sentences made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from keyflow.llm.language_id import FEATURES, count_sequences, identify_languages, train_classifier

# Made-up vocabularies of common words; Danish and Norwegian share most of theirs.
WORDS = {
    "da": "jeg ikke hvad af efter mig nogle hus kage uge og det er som til en på med han var",
    "no": "jeg ikke hva av etter meg noen hus kake uke og det er som til en på med han var",
    "es": "yo no que de después mi algunos casa semana y ella es como para una en con fue él",
    "pt": "eu não que de depois meu alguns casa semana e ela é como para uma em com foi ele",
    "ru": "я не что из после мой дом неделя и она это как для один на с был он они мы",
}


def sentences(language: str, count: int, seed: int) -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [" ".join(rng.choices(WORDS[language].split(), k=rng.randrange(12, 60))) + "." for _ in range(count)]


def test_held_out_texts_and_odd_ones(spark):
    known = [(lang, text) for lang in WORDS for text in sentences(lang, 60, 1)] + [(None, "yo"), ("es", None)]
    classifier = train_classifier(spark.createDataFrame(known, "lang string, text string"), most=40)
    assert classifier.families.names == ["germanic", "romance", "slavic"]
    assert {family: vote.names for family, vote in classifier.languages.items()} == {
        "germanic": ["da", "no"], "romance": ["es", "pt"], "slavic": ["ru"]}

    new = [(lang, text) for lang in WORDS for text in sentences(lang, 40, 2)]
    odd = [("und", None), ("und", ""), ("und", "12 * 3 = 36 !"), ("ru", sentences("ru", 1, 3)[0] * 20_000)]
    docs = spark.createDataFrame(new + odd * 2, "name string, text string").selectExpr("*", "'mine' as language")
    found = identify_languages(docs, classifier).collect()
    assert len(found) == len(new) + 2 * len(odd)
    assert all(row["language"]["name"] == row["name"] for row in found if len(row["text"] or "") < 30 or row["name"] in ("ru", "und"))
    assert sum(row["language"]["name"] == row["name"] for row in found) > 0.97 * len(found)
    assert all((row["language"]["score"] == 0) if row["name"] == "und" else 0 < row["language"]["score"] <= 1 for row in found)
    assert identify_languages(docs.limit(0), classifier).count() == 0


def test_nothing_learned_and_one_language(spark):
    none = spark.createDataFrame([], "lang string, text string")
    one = spark.createDataFrame([("es", "yo no")], "lang string, text string")
    assert [tuple(row["language"]) for row in identify_languages(one, train_classifier(none)).collect()] == [("und", 0.0)]
    assert [tuple(row["language"]) for row in identify_languages(one, train_classifier(one)).collect()] == [("es", 1.0)]


def test_sequences_equal_a_plain_count():
    text = "Abab  c"
    padded = f" {text.lower()} "
    counts = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    counts = {s: n for s, n in counts.items() if s[-2:].strip()}  # two blanks in a row end no sequence
    row = count_sequences([text, "x"])[0]
    assert row.shape == (FEATURES,)
    assert sorted((row[row > 0] ** 2 * sum(counts.values())).round().astype(int)) == sorted(counts.values())

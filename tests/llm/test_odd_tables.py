"""Every text operator on rows that go wrong easily: repeated, without an id or text, very long, with clashing column names."""

from __future__ import annotations

import os

import pytest

from keyflow.llm import (byte_bpe, decontaminate, divergence, language_id, language_model, section_tokens, simhash, token_files,
                         toxicity)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Names that the operators use for columns of their own.
CLASHES = ["score", "fingerprint", "h", "key", "item", "side", "node", "root", "component_id", "sections", "quality", "n", "held_out",
           "toxic", "bad_id", "kept", "a", "b", "reference", "of_lang", "start", "uri", "token", "word", "label", "lang_pred"]
PROSE = " ".join(f"word{i % 97} and the {i % 13} others," for i in range(60))
LONG = PROSE * 150 + "x" * 300_000
ROWS = [(1, PROSE, "en"), (1, PROSE, "en"), (2, PROSE, None), (None, PROSE + " more", "en"), (None, None, None), (3, None, "en"), (4, "", "en"),
        (5, LONG, "en"), (6, LONG, "en"), (7, "\x00퟿ \U0001f600 ́", "")]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{name}` string" for name in CLASHES)
    return spark.createDataFrame([(*row, *CLASHES) for row in ROWS], schema)


def labels(docs):
    return docs.sparkSession.createDataFrame([(1, 1, 1), (5, 1, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def items(docs):
    return docs.sparkSession.createDataFrame([(1, "others, word5 and the 5 others,"), (None, None)], "item_id long, text string")


EVERY_ROW = {  # operators that return a row for each row
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.select("doc_id", "text"), labels(docs)), "verdict"),
    "quality": lambda docs: divergence.score_quality(docs, "verdict"),
    "tokens": lambda docs: byte_bpe.encode_texts(docs, VOCABULARY),
    "language": lambda docs: language_id.identify_languages(docs, language_id.train_classifier(docs)),
    "token files": lambda docs: token_files.read_token_files(token_files.write_token_files(docs, WORDS, 1)),
}


@pytest.mark.parametrize("name", EVERY_ROW)
def test_every_row_has_a_result(docs, name):
    found = EVERY_ROW[name](docs).toPandas()
    assert sorted(found["doc_id"].fillna(-1)) == sorted(-1 if i is None else i for i, *_ in ROWS)
    assert EVERY_ROW[name](docs.limit(0)).count() == 0


def test_documents_are_taken_by_their_id(docs):
    ids = {i for i, *_ in ROWS}
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(docs, items(docs)).collect()}
    assert set(found) == ids and {i for i, r in found.items() if r["contaminated"]} == {1, 2, 5, 6, None}
    sections = section_tokens.count_section_tokens(docs, VOCABULARY).select("doc_id").distinct().collect()
    assert {r["doc_id"] for r in sections} == ids
    scores = language_model.score_texts(docs, language_model.train_language_model(docs)).collect()
    assert sorted(r["doc_id"] or 0 for r in scores) == sorted(i or 0 for i in ids) and all(r["score"] < 0 for r in scores)


def test_filters_keep_whole_rows(docs):
    for kept, ids in [(decontaminate.drop_contaminated(docs, items(docs)), {3, 4, 7}), (divergence.drop_unusual(docs), None),
                      (simhash.drop_near_duplicates(docs), None), (toxicity.drop_toxic(docs, labels(docs)), None)]:
        found = kept.collect()
        assert kept.columns == docs.columns and {tuple(r) for r in found} <= {(*row, *CLASHES) for row in ROWS}
        assert ids is None or {r["doc_id"] for r in found} == ids


def test_near_duplicates_of_odd_rows(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    # The long texts repeat the others, so they have the same shingles.
    assert {found[i] for i in (1, 2, 5, 6)} == {1} and found[3] == found[4] == 3

"""Tokens of sections add up to their document's, and spans follow the tokenizer's own offsets."""

import os

import pytest
from tokenizers import Tokenizer

from keyflow.llm.section_tokens import count_section_tokens, line_starts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["one line", "first line\nsecond line\n\n\nlast", "", None, "\n", "été\n漢字 \n\n  x\n", "a\n" * 2000]


def test_line_starts():
    assert line_starts("a\n\nb\n") == [0, 2, 3]
    assert line_starts("") == [0]


def test_sections_follow_token_offsets(spark):
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, section string")
    got = {(r.doc_id, r.section): r for r in count_section_tokens(rows, VOCABULARY).collect()}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(t or "" for t in TEXTS):
        starts = line_starts(text)
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        for n, (start, end) in enumerate(zip(starts, [*starts[1:], len(text)])):
            mine = [b for a, b in spans if start <= a < end]
            row = got.pop((i, n))
            assert (row.start, row.n_chars, row.n_tokens, row.n_crossing) == (
                start, end - start, len(mine), sum(b > end for b in mine))
    assert not got


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_empty_table(spark, schema):
    assert count_section_tokens(spark.createDataFrame([], schema), VOCABULARY).count() == 0

"""Count the tokens of each section of a document without encoding sections apart.

Encoded alone, sections would not add up to their document, as tokens can
reach across a boundary.  So each document is encoded once, its tokens' spans
are matched with the sections' spans, and a token that crosses a boundary
counts for the section in which it starts.  Sections then always add up.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column
from keyflow.llm.byte_bpe import BytePairEncoder, encoder

COUNTED = {"section": "int", "start": "long", "n_chars": "long", "n_tokens": "long", "n_crossing": "long"}


def line_starts(text: str) -> list[int]:
    """Sections that are lines, each with its line break."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def count_sections(text: str, ids: np.ndarray, starts: list[int], vocabulary: BytePairEncoder) -> list[tuple]:
    """The fields of ``COUNTED`` for the sections that begin at the characters ``starts``."""
    data = np.frombuffer(text.encode(), np.uint8)
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    bounds = characters[starts]
    ends = np.cumsum(vocabulary.token_sizes[ids])
    begins = ends - vocabulary.token_sizes[ids]
    owner = np.searchsorted(bounds, begins, side="right") - 1
    crossing = ends > np.append(bounds[1:], len(data))[owner]
    n_tokens = np.bincount(owner, minlength=len(starts))
    n_crossing = np.bincount(owner[crossing], minlength=len(starts))
    sizes = np.diff([*starts, len(text)])
    return list(zip(range(len(starts)), starts, sizes.tolist(), n_tokens.tolist(), n_crossing.tolist()))


def count_section_tokens(docs: DataFrame, vocabulary: str, cut: Callable[[str], list[int]] = line_starts) -> DataFrame:
    """One row for each section: ``doc_id``, ``section`` (from 0), ``start``, ``n_chars``, ``n_tokens``, ``n_crossing``.

    ``docs`` has ``doc_id`` and ``text``.  ``cut`` gives the characters at
    which sections begin: rising, the first 0.  ``vocabulary`` is the path of
    a byte-level BPE vocabulary.  ``n_crossing`` of a section's tokens reach
    into the next.  Null and empty texts are one empty section; repeated rows
    give repeated sections.
    """
    def make(rows: pa.RecordBatch) -> pa.Array:
        known = encoder(vocabulary)
        texts = [t or "" for t in rows["text"].to_pylist()]
        counted = [count_sections(text, np.frombuffer(ids, "<i4"), cut(text), known)
                   for text, ids in zip(texts, known.encode(texts))]
        offsets = np.cumsum([0, *map(len, counted)])
        columns = zip(*(section for sections in counted for section in sections))
        kinds = [pa.int32(), *[pa.int64()] * 4]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], list(COUNTED)))

    kind = ", ".join(f"{field}: {of}" for field, of in COUNTED.items())
    counted = with_column(docs.select("doc_id", "text"), "sections", "text", f"array<struct<{kind}>>", make)
    return counted.select("doc_id", F.inline("sections"))


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

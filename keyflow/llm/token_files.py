"""Write token ids to compact binary files in document order, and read them back.

Within a file, ids are replaced by their frequency rank, so that common
tokens take one byte and most others two.  Byte lengths stand apart from the
bytes, two bits for each value, so a block is decoded with a few numpy table
lookups and no loop over values.

File layout, little-endian: the magic text; four 64-bit counts (documents,
ids, ranks, blocks); the ids by rank (32 bits each); document ids and lengths
(64 bits each); then blocks.  A block has its number of values and of data
bytes (32 bits each), the control bytes and the data bytes.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyflow.llm.byte_letters import to_letters
from keyflow.llm.staging import file_folder, stage_table

MAGIC = b"ranked-ids-1\n"
BLOCK = 1 << 20
NO_ID = -(1 << 63)  # stands for a null document id
LENGTHS = np.stack([(np.arange(256) >> 2 * i & 3) + 1 for i in range(4)], axis=1).astype(np.uint8)


def pack(values: np.ndarray) -> bytes:
    """One block: two-bit lengths of ``values``, then their low bytes."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = sizes - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return np.array([len(values), len(data)], "<u4").tobytes() + control.tobytes() + data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The values of a block."""
    sizes = LENGTHS[control].reshape(-1)[:count]
    ends = np.cumsum(sizes, dtype=np.int64)
    starts, padded = ends - sizes, np.concatenate([data, np.zeros(3, np.uint8)])
    values = padded[starts].astype(np.uint32)
    for extra in (1, 2, 3):
        longer = np.flatnonzero(sizes > extra)
        values[longer] |= padded[starts[longer] + extra].astype(np.uint32) << np.uint32(8 * extra)
    return values


class WordEncoder(dict):
    """Token ids of words, as little-endian bytes; words not seen yet are encoded by the tokenizer.

    For tokenizers that drop white space and case, a text's ids are those of
    its words one after another, so each distinct word is encoded once.  The
    memory is emptied when it holds ``most`` words.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def of_text(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_word(self, word: str) -> bytes:
        """Letters in composed form are one piece to every rule, so the model can take them directly."""
        lowered = "".join(map(str.lower, word))
        if not lowered.isalpha() or not unicodedata.is_normalized("NFC", word):
            return self.of_text(word)
        return np.array([t.id for t in self.model.tokenize(to_letters(lowered.encode()))], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?%$&*#|")
        if stem and stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = self.of_word(word.decode())
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may be a special token, which is matched before words are
            return self.of_text(text)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_file(uri: str, doc_ids: list[int | None], ids: list[bytes]) -> int:
    """Write the ids of some documents to one file; returns how many ids it holds."""
    values = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(values) if len(values) else np.zeros(0, np.int64)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_output_stream(path) as out:
        out.write(MAGIC)
        out.write(np.array([len(ids), len(values), len(by_rank), -(-len(values) // BLOCK)], "<i8").tobytes())
        out.write(by_rank.astype("<u4").tobytes())
        out.write(np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes())
        out.write(np.array([len(x) // 4 for x in ids], "<i8").tobytes())
        for at in range(0, len(values), BLOCK):
            out.write(pack(ranks[values[at:at + BLOCK]]))
    return len(values)


def read_file(uri: str) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Document ids, numbers of ids, and an iterator over blocks of ids."""
    store, path = fs.FileSystem.from_uri(uri)
    source = store.open_input_stream(path)

    def take(dtype: str, count: int) -> np.ndarray:
        data = source.read(count * np.dtype(dtype).itemsize)
        if len(data) != count * np.dtype(dtype).itemsize:
            raise ValueError(f"{uri} ends too early")
        return np.frombuffer(data, dtype)

    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError(f"{uri} is not a file of ranked ids")
    n_docs, _, n_ranks, n_blocks = take("<i8", 4)
    by_rank = take("<u4", n_ranks)
    doc_ids, lengths = take("<i8", n_docs), take("<i8", n_docs)

    def blocks() -> Iterator[np.ndarray]:
        for _ in range(n_blocks):
            count, size = map(int, take("<u4", 2))
            control = take("u1", -(-count // 4))
            yield by_rank[unpack(control, take("u1", size), count)]
        source.close()

    return doc_ids, lengths, blocks()


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, ids_per_file: int = 1 << 22) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids to files in ascending ``doc_id`` order.

    Returns one row for each file: ``shard``, ``part`` (files sort by both),
    ``uri`` and ``n_ids``.  A file is closed after the document that brings
    it to ``ids_per_file``.  Null texts are empty and get the end id alone.
    Null ids come first; rows with equal ids are ordered by text.  Files have
    names of their own for each attempt of a task, and only those of the
    attempt that succeeded are listed.  An empty table makes no files.
    """
    folder = file_folder(docs.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, part = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            uri = f"{folder}/{shard:06d}-{part:06d}-{uuid.uuid4().hex}.ids"
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "part": part, "uri": uri, "n_ids": write_file(uri, doc_ids, ids)}],
                pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("uri", pa.string()), ("n_ids", pa.int64())]))

        fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= ids_per_file:
                    yield close()
                    doc_ids, ids, held, part = [], [], 0, part + 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "shard long, part long, uri string, n_ids long")
    return stage_table(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents in the listed files: ``doc_id``, ``start`` (ids in all documents before it) and ``ids``."""
    before = F.sum("n_ids").over(Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("uri", F.coalesce(before, F.lit(0)).alias("start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, lengths, blocks = read_file(row["uri"])
            ends = np.cumsum(lengths)
            done, held, first = 0, np.zeros(0, np.uint32), 0
            for block in blocks:
                held = np.concatenate([held, block])
                last = int(np.searchsorted(ends, first + len(held), side="right"))
                if last > done:  # documents that are complete by now
                    size = int(ends[last - 1]) - first
                    offsets = np.concatenate([[0], ends[done:last] - first]).astype(np.int32)
                    known = doc_ids[done:last]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(known, mask=known == NO_ID),
                        pa.array(row["start"] + first + offsets[:-1].astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(held[:size].astype(np.int32))),
                    ], schema=schema)
                    done, held, first = last, held[size:], first + size

    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids array<int>")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes()))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read from the token files."""
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(files).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
                                          ids_crc32("ids").alias("ids_crc32"))

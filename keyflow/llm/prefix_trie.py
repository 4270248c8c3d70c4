"""A trie of all conversations, which shows what they share from their first turn on.

Each conversation becomes a path: one digest for every turn, made from the
turns up to it, so that equal digests mean equal beginnings.  Equal paths are
counted once, sorted, and dealt to the tasks in ranges, so that even a first
turn that most conversations share is spread over many tasks.

Every task inserts its paths, a batch at a time, into a z-fast trie.  A node of
that trie stands for a run of turns without branches.  A hash table finds it
by one depth inside its run, the one that the largest power of two divides.
That is enough for a binary search over depths to find where a path leaves the
trie (Belazzougui, Boldi, Pagh and Vigna, "Fast prefix search in little
space", 2010).  In the end the runs are expanded into single turns and the
tasks' sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage_table

SIZE = 16  # bytes of a digest


def digest_at(path: bytes, depth: int) -> bytes:
    """What stands for the first ``depth`` turns of a path; empty for none."""
    return path[SIZE * (depth - 1):SIZE * depth] if depth else b""


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


def common_depth(a: bytes, b: bytes, low: int = 0) -> int:
    """How many turns two paths share, of which ``low`` are known to be shared."""
    high = min(len(a), len(b)) // SIZE
    while low < high:
        middle = (low + high + 1) // 2
        if digest_at(a, middle) == digest_at(b, middle):
            low = middle
        else:
            high = middle - 1
    return low


class Run:
    """Turns ``start + 1`` to ``end`` of a path, with no branch before the last."""

    __slots__ = ("start", "end", "path")

    def __init__(self, start: int, end: int, path: bytes):
        self.start, self.end, self.path = start, end, path


class ZFastTrie:
    """Runs by their handle, and by their first turn; ``inner`` has every digest with turns after it."""

    def __init__(self) -> None:
        self.handles: dict[bytes, Run] = {}
        self.first_turns: dict[bytes, Run] = {}
        self.inner: set[bytes] = set()

    def _add(self, run: Run) -> None:
        self.handles[digest_at(run.path, fattest(run.start, run.end))] = run
        self.first_turns[digest_at(run.path, run.start + 1)] = run
        self.inner.add(digest_at(run.path, run.start))

    def find_exit(self, path: bytes) -> tuple[Run | None, int]:
        """The run in which a path leaves the trie, if it does so inside one, and the depth at which it leaves."""
        low, high = 0, len(path) // SIZE
        length = high
        while low < high:
            middle = fattest(low, high)
            run = self.handles.get(digest_at(path, middle))
            if run is None:
                high = middle - 1
            elif run.end <= length and digest_at(path, run.end) == digest_at(run.path, run.end):
                low = run.end
            else:
                return run, common_depth(path, run.path, middle)
        run = self.first_turns.get(digest_at(path, low + 1)) if low < length else None
        return run, common_depth(path, run.path, low + 1) if run else low

    def insert(self, path: bytes) -> int:
        """Add a path and return how many of its turns the trie had already."""
        run, depth = self.find_exit(path)
        if run is not None and depth < run.end:
            del self.handles[digest_at(run.path, fattest(run.start, run.end))]
            self._add(Run(run.start, depth, run.path))
            self._add(Run(depth, run.end, run.path))
        if depth < len(path) // SIZE:
            self._add(Run(depth, len(path) // SIZE, path))
        return depth


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, its ``path`` and ``words``, how many words each turn has."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (turns.select("conv_id", "turn", *text).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    schema = turns.select("conv_id", F.lit(b"").alias("path"), F.array(F.lit(0).cast("long")).alias("words")).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, words, last = None, bytearray(), [], b""
        for batch in batches:
            ids, paths, counts = [], [], []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if words and conv_id != current:
                    ids.append(current), paths.append(bytes(path)), counts.append(words)
                    path, words, last = bytearray(), [], b""
                current, said = conv_id, text.encode()
                role = role.encode()
                last = hashlib.blake2b(b"%b%d:%b%b" % (last, len(role), role, said), digest_size=SIZE).digest()
                path += last
                words.append(len(said.split()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(paths, pa.binary()),
                                              pa.array(counts, pa.list_(pa.int64()))], schema.names)
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([bytes(path)]),
                                              pa.array([words], pa.list_(pa.int64()))], schema.names)

    return ordered.mapInArrow(work, schema)


def _insert_paths(paths: DataFrame) -> DataFrame:
    """Add to each path how deep it was ``known`` before it, whether it ``is_leaf``, and where its task begins and ends.

    Both hold for the paths of one task only.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = ZFastTrie(), []
        for batch in batches:
            rows.append((batch, [trie.insert(path) for path in batch["path"].to_pylist()]))
        rows = [(batch, known) for batch, known in rows if known]
        for number, (batch, known) in enumerate(rows):
            ends = (digest_at(path, len(path) // SIZE) for path in batch["path"].to_pylist())
            last = len(known) - 1 if number == len(rows) - 1 else -1
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(known, pa.int64()), pa.array([end not in trie.inner for end in ends]),
                pa.array([TaskContext.get().partitionId()] * len(known), pa.int32()),
                pa.array([number == i == 0 for i in range(len(known))]), pa.array([i == last for i in range(len(known))]),
            ], [*batch.schema.names, "known", "is_leaf", "task", "begins", "ends"])

    added = {"known": F.lit(0).cast("long"), "is_leaf": F.lit(True), "task": F.lit(0), "begins": F.lit(True), "ends": F.lit(True)}
    return paths.mapInArrow(work, paths.withColumns(added).schema)


def _between_tasks(inserted: DataFrame) -> dict[bytes, tuple[int | None, bool]]:
    """How deep each task's first path was known to the task before, and whether its last one goes on in the next.

    At most two paths of each task are read, however many there are.
    """
    border = inserted.filter("begins or ends").select("task", "path", "begins", "ends").collect()
    border.sort(key=lambda row: (row["task"], not row["begins"]))
    found: dict[bytes, tuple[int | None, bool]] = {}
    for before, row, after in zip([None, *border], border, [*border[1:], None]):
        path = bytes(row["path"])
        known = common_depth(path, bytes(before["path"])) if row["begins"] and before else None
        found[path] = known, bool(row["ends"] and after and bytes(after["path"]).startswith(path))
    return found


def _expand(inserted: DataFrame) -> DataFrame:
    """One row for every turn of every path, and one for its beginning, with what the path adds to that node."""
    borders = inserted.sparkSession.sparkContext.broadcast(_between_tasks(inserted))
    schema = inserted.select(
        F.lit(b"").alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                nodes, parents, sums, lengths = [], [], [], []
                for path, words, n, known, is_leaf in zip(*(rows[c].to_pylist() for c in (
                        "path", "words", "n_convs", "known", "is_leaf"))):
                    shared, goes_on = borders.value.get(path, (None, False))
                    known = known if shared is None else shared
                    length = len(path) // SIZE
                    depths = np.arange(length + 1)
                    left = np.zeros(length + 2, np.int64)  # words from each depth on
                    left[1:-1] = np.cumsum(words[::-1])[::-1]
                    left[0] = left[1]
                    made = [digest_at(path, d) for d in range(length + 1)]
                    nodes += made
                    parents += [None, *made[:-1]]
                    lengths.append(length + 1)
                    sums.append(np.stack([depths, np.full(length + 1, n), (depths >= known) & (depths < length),
                                          np.full(length + 1, is_leaf and not goes_on),
                                          n * left[depths] - left[np.maximum(depths, known + 1)]]))
                depth, n, children, leaves, saved = np.concatenate(sums, axis=1)
                owners = pa.array(np.repeat(np.arange(len(lengths)), lengths))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depth),
                     rows["conv_id"].take(owners), *map(pa.array, (n, children, leaves, saved))], schema.names)

    return inserted.mapInArrow(work, schema)


def _ending_here(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of the ids of the conversations that end there, in order and with commas between."""
    ended = paths.select(F.substring("path", -SIZE, SIZE).alias("node"), "conv_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            ids = ["" if i is None else str(i) for i in batch["conv_id"].to_pylist()]
            ends = batch["node"].to_pylist()
            borders = [0, *(i for i in range(1, len(ends)) if ends[i] != ends[i - 1]), len(ends)]
            for start, stop in zip(borders, borders[1:]):
                if stop == start:
                    continue
                if digest is not None and ends[start] == current:
                    digest.update(b",")
                elif digest is not None:
                    nodes.append(current), digests.append(digest.hexdigest())
                    digest = None
                current, digest = ends[start], digest or hashlib.sha256()
                digest.update(",".join(ids[start:stop]).encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                             ["node", "ends_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return (ended.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(work, "node binary, ends_sha256 string"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one to whole conversations.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; other columns are ignored.  ``conversations`` may name in
    ``conv_id`` all conversations, so that those without turns count too.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (in turns),
    ``parent_conv_id`` (the ``conv_id`` of the beginning one turn shorter),
    ``n_convs`` (how many conversations begin so), ``n_children``,
    ``n_leaves`` (beginnings that nothing follows, itself included),
    ``saved_tokens`` (words that needn't be processed again when what
    conversations share is processed once, from this turn on) and
    ``ends_sha256`` (of the ids of the conversations that end here).

    Turns are ordered by ``turn``, nulls first, and ties by role and text.
    Null roles and texts are empty, repeated rows are repeated turns, and
    rows without a ``conv_id`` form one conversation.  Without any
    conversation the result is empty.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
            F.coalesce("words", F.array().cast("array<long>")).alias("words"))
    paths = stage_table(paths, "conversation-paths")
    distinct = paths.groupBy("path", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    inserted = stage_table(_insert_paths(distinct.repartitionByRange("path").sortWithinPartitions("path")), "conversation-trie")
    nodes = _expand(inserted).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = stage_table(nodes.join(_ending_here(paths), "node", "left"), "conversation-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

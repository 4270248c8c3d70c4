"""Byte-level BPE encoding by speculation and verification, and decoding.

A greedy longest match proposes the tokens of each distinct word.  The
proposal is the exact BPE result if and only if every pair of neighbours is
compatible: no merge across their boundary would have come before the merges
that formed them.  All pairs of a batch are checked at once with numpy; only
words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.arrow_columns import with_column
from keyflow.llm.byte_letters import LETTERS, to_letters

# How byte-level vocabularies split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a non-space always starts a new piece.
CHUNKS = re.compile(r" (?=\S)")
NEVER = np.int64(1) << 40


class BytePairEncoder:
    """The vocabulary and merges of a ``tokenizers`` JSON file with byte-level BPE.

    ``most`` bounds how many distinct chunks of text are remembered.
    """

    def __init__(self, path: str, most: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = np.array([[self.vocab[a], self.vocab[b], self.vocab[a + b]] for a, b in pairs], np.int64)
        self.size = max(self.vocab.values()) + 1
        self.made = ids[:, 2]
        # How each token was made: its rank (-1 for a byte) and its two parts.
        self.rank = np.full(self.size, -1, np.int64)
        self.parts = np.zeros((self.size, 2), np.int64)
        self.rank[ids[:, 2]], self.parts[ids[:, 2]] = np.arange(len(ids)), ids[:, :2]
        keys = ids[:, 0] * self.size + ids[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        longest: dict[str, int] = {}
        for token in self.vocab:
            longest[token[:2]] = max(longest.get(token[:2], 0), len(token))
        self.longest = longest
        self.most, self.pieces, self.chunks = most, {}, {}
        letters = {letter: byte for byte, letter in LETTERS.items()}
        self.token_bytes = [b""] * self.size
        for token, i in self.vocab.items():
            if all(ord(c) in letters for c in token):
                self.token_bytes[i] = bytes(letters[ord(c)] for c in token)
        for token, i in self.special.items():
            self.token_bytes += [b""] * (i + 1 - len(self.token_bytes))
            self.token_bytes[i] = token.encode()
        self.token_sizes = np.array([len(b) for b in self.token_bytes], np.int64)

    def propose(self, letters: str) -> list[int]:
        """Longest tokens from left to right."""
        found, at, vocab, longest = [], 0, self.vocab, self.longest
        while at < len(letters):
            end = min(len(letters), at + longest.get(letters[at:at + 2], 1))
            while end > at + 1 and letters[at:end] not in vocab:
                end -= 1
            found.append(vocab[letters[at:end]])
            at = end
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of tokens side by side.

        Goes back in time: while tokens can be taken apart, the one made last
        is replaced by its part at the boundary.  The pair fails if its two
        edges could have merged before the token around either of them was
        made.  At equal rank the leftmost merge comes first.
        """
        ok = np.ones(len(left), bool)
        open_ = np.arange(len(left))
        left, right = left.astype(np.int64), right.astype(np.int64)
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(open_):
            merge = self.pair_merges(left, right)
            fails = (merge < left_until) & (merge <= right_until) & (merge < NEVER)
            ok[open_[fails]] = False
            rank_left, rank_right = self.rank[left], self.rank[right]
            go_on = ~fails & ((rank_left >= 0) | (rank_right >= 0))
            open_, left, right = open_[go_on], left[go_on], right[go_on]
            left_until, right_until = left_until[go_on], right_until[go_on]
            rank_left, rank_right = rank_left[go_on], rank_right[go_on]
            undo_left = rank_left >= rank_right
            left_until = np.where(undo_left, rank_left, left_until)
            right_until = np.where(undo_left, right_until, rank_right)
            left = np.where(undo_left, self.parts[left, 1], left)
            right = np.where(undo_left, right, self.parts[right, 0])
        return ok

    def pair_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or ``NEVER``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Exact merging: in each word the lowest rank first, the leftmost of equals.  Words advance together."""
        tokens = np.fromiter((self.vocab[c] for word in words for c in word), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            ranks = np.full(len(tokens), NEVER)
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self.pair_merges(tokens[:-1], tokens[1:]), NEVER)
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            final = lowest == NEVER
            for word, at in zip(owner[starts[final[starts]]].tolist(), np.split(tokens[final], np.flatnonzero(
                    np.diff(owner[final])) + 1)):
                done[word] = at
            # Of pairs that overlap, as in "aaa", every second one merges.
            best = np.flatnonzero((ranks == lowest) & ~final)
            run = np.cumsum(np.diff(best, prepend=-2) != 1)
            first = np.concatenate([[0], best[np.flatnonzero(np.diff(run)) + 1]]) if len(best) else best
            if len(best):
                first[0] = best[0]
                best = best[(best - first[run - 1]) % 2 == 0]
            tokens[best] = self.made[ranks[best]]
            keep = ~final
            keep[best + 1] = False
            tokens, owner = tokens[keep], owner[keep]
        return done

    def learn(self, pieces: list[str]) -> dict[str, np.ndarray]:
        """Token ids of distinct pieces of text."""
        letters = [to_letters(p.encode()) for p in pieces]
        proposed = [self.propose(x) for x in letters]
        flat = np.fromiter((t for p in proposed for t in p), np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in proposed])
        inside = owner[1:] == owner[:-1]
        pairs, inverse = np.unique(flat[:-1][inside] * self.size + flat[1:][inside], return_inverse=True)
        wrong = ~self.compatible(pairs // self.size, pairs % self.size)[inverse]
        failed = np.unique(owner[1:][inside][wrong]).tolist()
        for i, merged in zip(failed, self.merge([letters[i] for i in failed])):
            proposed[i] = merged
        return {p: np.array(t, "<i4").tobytes() for p, t in zip(pieces, proposed)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text."""
        cut, unseen = [], {}
        for text in texts:
            parts = [text] if not self.special_split else self.special_split.split(text)
            marks = [] if len(parts) == 1 else self.special_split.findall(text)
            rows = []
            for part in parts:
                first, *rest = CHUNKS.split(part)
                # A chunk after the first begins with the space it was split at.
                rows.append([first, *[" " + x for x in rest]] if rest else [first])
                unseen.update((x, None) for x in rows[-1] if x not in self.chunks)
            cut.append((rows, marks))
        known = self.chunks
        if unseen:
            pieces = {chunk: PIECES.findall(chunk) for chunk in unseen}
            new = list({p: None for found in pieces.values() for p in found if p not in self.pieces})
            if len(self.pieces) + len(new) > self.most:
                self.pieces = {}
                new = list({p: None for found in pieces.values() for p in found})
            self.pieces.update(self.learn(new) if new else {})
            if len(self.chunks) + len(unseen) > self.most:
                old, self.chunks = self.chunks, {}
                known = self.chunks
                known.update((x, old[x]) for rows, _ in cut for row in rows for x in row if x in old)
            known.update((c, b"".join([self.pieces[p] for p in found])) for c, found in pieces.items())
        encoded = []
        for rows, marks in cut:
            ids = b"".join([known[x] for x in rows[0]])
            for mark, row in zip(marks, rows[1:]):
                ids += np.array([self.special[mark]], "<i4").tobytes() + b"".join([known[x] for x in row])
            encoded.append(ids)
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


_ENCODERS: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """One encoder for each Python worker, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = BytePairEncoder(path)
    return _ENCODERS[path]


def encode_texts(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids``, the tokens of column ``text``, replacing a column of that name.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file with byte-level
    BPE, readable by every executor.  Special tokens written out in a text
    are single tokens.  Null and empty texts have no tokens.
    """
    def make(rows: pa.RecordBatch) -> pa.Array:
        ids = encoder(vocabulary).encode([t or "" for t in rows["text"].to_pylist()])
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return with_column(df, "ids", "text", "array<int>", make)


def decode_ids(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of column ``ids``, replacing a column of that name; null ids give an empty text."""
    def make(rows: pa.RecordBatch) -> pa.Array:
        known, values = encoder(vocabulary), rows["ids"].values.to_numpy(zero_copy_only=False)
        offsets = rows["ids"].offsets.to_numpy()
        return pa.array([known.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

    return with_column(df, "decoded", "ids", "string", make)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and the digest of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, vocabulary).drop("text"), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

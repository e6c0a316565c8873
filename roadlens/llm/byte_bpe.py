"""Byte-level BPE: texts to token ids and back, from a table of merge ranks.

Each match of the split pattern is encoded by itself.  A segment tree over its
byte positions stores the leftmost smallest rank of all pairs of neighbouring
parts.  A merge takes the root's pair and updates the two pairs that its live
neighbours form, each in logarithmic time, so even a match of a million bytes
takes n log n steps.  Short matches of one size keep their trees side by side in
one array and take each step together.  Matches recur, so a task keeps the ids
of recent ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.memory import release

#: How the vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct matches whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 600_000
#: Matches of up to this many bytes are merged side by side.
SHORT = 64
_NONE = 1 << 62


def load_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_parts(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: always merge the leftmost pair of the lowest rank."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    size = 1 << max(0, (n - 1).bit_length())
    # A pair's key is rank * size + its position, so the smallest key is the leftmost lowest rank.
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(position: int, key: int) -> None:
        node = size + position
        tree[node] = key
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            best = key if key < other else other
            if tree[node] == best:
                return
            tree[node] = key = best

    def pair(position: int) -> int:
        middle = after[position]
        if middle >= n:
            return _NONE
        rank = ranks.get(piece[position:after[middle]])
        return _NONE if rank is None else rank * size + position

    while (least := tree[1]) != _NONE:
        start = least % size
        gone = after[start]
        after[start] = after[gone]
        if after[gone] < n:
            before[after[gone]] = start
        put(gone, _NONE)
        put(start, pair(start))
        if before[start] >= 0:
            put(before[start], pair(before[start]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class PairTable:
    """Ranks of all pairs of tokens that together are a token, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for middle in range(1, len(token)):
                left, right = ranks.get(token[:middle]), ranks.get(token[middle:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] or [0], np.int64)
        self.keys = np.append(self.keys, np.int64(_NONE))[:max(1, len(self.keys))]
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a value above all ranks."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NONE)


def merge_side_by_side(pieces: list[bytes], width: int, table: PairTable) -> list[bytes]:
    """Packed ids of many matches of at most ``width`` bytes, a power of two.

    Each match has a segment tree as in ``merge_parts``, stored as one row.
    """
    count = len(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, count)
    letters = np.frombuffer(b"".join([piece.ljust(width + 1, b"\0") for piece in pieces]), np.uint8).reshape(count, width + 1)
    step = width + 1
    ids = table.bytes[letters].ravel()
    places = np.arange(width + 1)
    live = places < sizes[:, None]
    after = np.broadcast_to(places + 1, live.shape).copy().ravel()
    before = np.broadcast_to(places - 1, live.shape).copy().ravel()
    tree = np.full((count, 2 * width), _NONE)
    pairs = np.flatnonzero(live[:, 1:])
    row, place = pairs // width, pairs % width
    rank = table.find(ids[row * step + place], ids[row * step + place + 1])
    tree[row, width + place] = np.where(rank == _NONE, _NONE, rank * width + place)
    half = width
    while half > 1:
        np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2], out=tree[:, half // 2:half])
        half //= 2
    tree = tree.ravel()
    alive = live.ravel()
    rows = np.arange(count)
    while True:
        least = tree[rows * 2 * width + 1]
        rows, least = rows[least != _NONE], least[least != _NONE]
        if not len(rows):
            break
        base, root, end = rows * step, rows * 2 * width, sizes[rows]
        start = least % width
        gone = after[base + start]
        far = after[base + gone]
        ids[base + start] = least // width
        alive[base + gone] = False
        after[base + start] = far
        before[base + np.minimum(far, width)] = start
        prior = before[base + start]

        def key(left: np.ndarray, right: np.ndarray, there: np.ndarray) -> np.ndarray:
            found = table.find(ids[base + left], ids[base + right])
            return np.where(there & (found != _NONE), found * width + left, _NONE)

        head, tail = np.maximum(prior, 0), np.minimum(far, width)
        for place, value, there in ((gone, np.full(len(rows), _NONE), None), (start, key(start, tail, far < end), None),
                                    (head, key(head, start, prior >= 0), prior >= 0)):
            node, own = width + place, root
            if there is not None:
                node, own, value = node[there], root[there], value[there]
            tree[own + node] = value
            while len(node) and node[0] > 1:
                value = np.minimum(value, tree[own + (node ^ 1)])
                node = node >> 1
                tree[own + node] = value
    kept = ids[alive].astype("<u4").tobytes()
    ends = (4 * np.cumsum(alive.reshape(count, step).sum(axis=1))).tolist()
    return [kept[a:b] for a, b in zip([0, *ends], ends)]


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split, self.table = ranks, regex.compile(pattern).findall, PairTable(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    def _learn(self, matches: set[str]) -> None:
        """Find the packed ids of new matches."""
        by_width: dict[int, list[str]] = {}
        for match in matches:
            piece = match.encode()
            if piece in self.ranks:
                self._known[match] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > SHORT:
                self._known[match] = np.array(merge_parts(piece, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(match)
        for width, some in by_width.items():
            for begin in range(0, len(some), 1 << 14):
                part = some[begin:begin + (1 << 14)]
                self._known.update(zip(part, merge_side_by_side([x.encode() for x in part], width, self.table)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, without special tokens."""
        split = [self.split(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = set().union(*split)
        new.difference_update(self._known)
        self._learn(new)
        known = self._known.__getitem__
        return [b"".join(map(known, matches)) for matches in split]

    def forget(self) -> None:
        """Drop the ids of all known matches."""
        self._known = {}

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def byte_runs(texts: list[str], size: int = 2 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``size`` characters; a longer text is a run of its own."""
    run, room = [], size
    for text in texts:
        run.append(text)
        room -= len(text)
        if room < 0:
            yield run
            run, room = [], size
    if run:
        yield run


@lru_cache(maxsize=1)
def _bpe(rank_lines: str, pattern: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    return ByteBpe(load_ranks(rank_lines.splitlines()), pattern)


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All other columns as struct ``row``, ``ids`` (binary, 32-bit little-endian) and ``decoded`` (binary).

    A null or empty text has no ids.  The rank table is read once on the
    driver and reaches each executor as one broadcast of about a megabyte.
    """
    with open(rank_file, encoding="ascii") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value, pattern)
        for batch in batches:
            done = 0
            for texts in byte_runs(batch["text"].fill_null("").to_pylist()):
                ids = bpe.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(done, len(texts)), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                    ["row", "ids", "decoded"])
                done += len(texts)
        # Few matches would serve the next task, and the worker may go on with other work.
        bpe.forget()
        release()

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded binary")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens_from(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, rank_file or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

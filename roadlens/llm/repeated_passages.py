"""Removes passages that already stand in a document with a smaller id.

A byte goes when it lies in a string of ``min_length`` bytes that also starts
in a document with a smaller id.  Matches never cross documents and are judged
on the input, not on what is left of it.

How the work is dealt out:

1. Documents are hashed to homes of a bounded number of bytes.
2. In every window of ``min_length`` bytes the 16-byte string with the smallest
   hash is the window's anchor.  Equal windows have equal anchors, so an anchor
   found in one document only rules out all its windows.  Each home sends every
   anchor once, however many copies it holds.
3. The text around anchors of several documents goes to the bucket of the
   anchor.  Equal pieces are merged first: all but the one of the smallest id
   are known to repeat.
4. A window reaches past its anchor by at least half of its other bytes on one
   side.  Pieces whose bytes there stand in no other document match nothing.
   Each bucket sorts the suffixes of the others and takes their Burrows-Wheeler
   transform.  Breadth-first backward extension from the empty string finds the
   common prefix of neighbouring suffixes by increasing value.  It stops at
   ``min_length``: what is undivided then shares at least that many bytes.
5. The spans found return to the homes, which cut them out.

Nothing is collected: a very common passage costs one entry per home and one
piece per distinct surrounding.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix, slice_hashes, text_buffers, text_chunks
from roadlens.llm.memory import released

#: Bytes of the strings that serve as anchors.
ANCHOR = 16
#: Ends each piece in a bucket; no UTF-8 text holds this byte.
END = 255
_LOW = np.uint64(0xFFFFFFFF)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, first window, last window) of the anchor of each run of windows with one anchor."""
    n = len(data) - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    data = np.ascontiguousarray(data)
    head = np.ndarray((n,), "<u8", data, 0, (1,))
    tail = np.ndarray((n,), "<u8", data, ANCHOR - 8, (1,))
    hashes = mix(head * np.uint64(0x9E3779B97F4A7C15) ^ (tail + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F))
    least = (hashes & ~_LOW) | np.arange(n, dtype=np.uint64)  # ties: the leftmost
    span, width = 1, length - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    fits = np.zeros(len(least) + 1, np.int32)
    first, last = offsets[:-1], np.minimum(offsets[1:] - length + 1, len(least))
    some = last > first
    np.add.at(fits, first[some], 1)
    np.add.at(fits, last[some], -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = fits.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
    over = fits.copy()
    over[:-1] &= (least[1:] != least[:-1]) | ~fits[1:]
    starts = np.flatnonzero(new)
    places = (least[starts] & _LOW).astype(np.int64)
    return hashes[places], places, starts, np.flatnonzero(over)


def _addresses(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's bucket in the upper 32 bits and its name there in the lower."""
    return ((hashes >> np.uint64(33)) % np.uint64(buckets)) << np.uint64(32) | mix(hashes) & _LOW


def _cut(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and the bounds of their runs."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[edges], np.append(edges, len(keys))


def _in_several(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which keys also stand beside another id."""
    order = np.argsort(keys)
    _, edges = _cut(keys[order])
    several = np.zeros(len(keys), bool)
    if len(keys):
        ids = ids[order]
        several[order] = np.repeat(np.minimum.reduceat(ids, edges[:-1]) != np.maximum.reduceat(ids, edges[:-1]), np.diff(edges))
    return several


def _blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each slice of an array."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All arrays of a binary column end to end, and the number of values of each."""
    data, offsets = text_buffers(column)
    return np.frombuffer(np.ascontiguousarray(data), kind), np.diff(offsets) // np.dtype(kind).itemsize


def _in_order(rows: pa.Table) -> pa.Table:
    """A home's documents in an order that every pass finds again."""
    return rows.take(pc.sort_indices(rows.select(["id", "text"]), sort_keys=[("id", "ascending"), ("text", "ascending")]))


def _anchors_of_home(rows: pa.Table, length: int, buckets: int) -> pa.Table:
    """Each anchor of a home once, by bucket; names of those in several ids apart."""
    names, ids = [], []
    id_values = rows["id"].to_numpy()
    for row, data, offsets in text_chunks(rows["text"], 1 << 17):
        hashes, _, starts, _ = _anchors(data, offsets, length)
        names.append(_addresses(hashes, buckets))
        ids.append(id_values[row + np.searchsorted(offsets, starts, "right") - 1])
    names, ids = np.concatenate(names), np.concatenate(ids)
    order = np.argsort(names)
    names, ids = names[order], ids[order]
    names, edges = _cut(names)
    several = (np.minimum.reduceat(ids, edges[:-1]) != np.maximum.reduceat(ids, edges[:-1])) if len(names) else np.zeros(0, bool)
    bucket, bounds = _cut(names >> np.uint64(32))
    return pa.table({"bucket": bucket.astype(np.int32), "home": np.full(len(bucket), rows["home"][0].as_py(), np.int32),
                     "names": _blobs((names & _LOW).astype(np.uint32), bounds), "several": _blobs(several, bounds)})


def _shared_of_bucket(sent: pa.Table) -> pa.Table:
    """The anchors of a bucket that several documents have, for each home that sent them."""
    names, counts = _joined(sent["names"], np.uint32)
    several = _joined(sent["several"], np.bool_)[0]
    source = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(names, kind="stable")
    _, edges = _cut(names[order])
    shared = np.zeros(len(names), bool)
    shared[order] = np.repeat((np.diff(edges) > 1) | (np.maximum.reduceat(several[order], edges[:-1]) if len(names) else several),
                              np.diff(edges))
    kept = np.bincount(source[shared], minlength=len(counts))
    found = pa.table({"home": sent["home"], "bucket": sent["bucket"],
                      "names": _blobs(names[shared], np.concatenate([[0], np.cumsum(kept)]))})
    return found.filter(pa.array(kept > 0))


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices data[start:start+size] end to end."""
    some = sizes > 0
    starts, ends = starts[some], (starts + sizes)[some]
    return np.concatenate([data[:0], *(data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))])


def _known_repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which pieces equal one of a smaller id."""
    order = np.lexsort((ids, hashes))
    _, edges = _cut(hashes[order])
    repeats = np.zeros(len(hashes), bool)
    repeats[order] = ids[order] > np.repeat(ids[order][edges[:-1]], np.diff(edges))
    return repeats


def _pieces_of_home(rows: pa.Table, shared: pa.Table, length: int, buckets: int) -> pa.Table:
    """The text around shared anchors, by bucket; places of known repeats without text."""
    schema = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), *((c, pa.binary()) for c in ("ids", "rows", "starts", "sizes", "anchors", "known", "text"))])
    if not rows.num_rows or not shared.num_rows:
        return schema.empty_table()
    rows = _in_order(rows)
    ids = rows["id"].to_numpy()
    names, counts = _joined(shared["names"], np.uint32)
    wanted = np.sort(np.repeat(shared["bucket"].to_numpy().astype(np.uint64) << np.uint64(32), counts) | names)
    text, offsets = text_buffers(rows["text"])
    found = []
    for row, data, inner in text_chunks(rows["text"], 1 << 17):
        hashes, place, first, last = _anchors(data, inner, length)
        address = _addresses(hashes, buckets)
        hit = wanted[np.minimum(np.searchsorted(wanted, address), len(wanted) - 1)] == address
        first, end = first[hit], last[hit] + length
        found.append(np.stack([(address[hit] >> np.uint64(32)).astype(np.int64), first + offsets[row], end - first,
                               place[hit] - first, slice_hashes(data, first, end).view(np.int64)]))
    found = np.concatenate(found, axis=1)
    bucket, start, size, anchor, digest = found[:, np.argsort(found[0], kind="stable")]
    row = np.searchsorted(offsets, start, "right") - 1
    known = _known_repeats(digest, ids[row])
    text_sizes = np.where(known, 0, size)
    bucket, bounds = _cut(bucket)
    return pa.table([
        pa.array(bucket, pa.int32()), pa.array(np.full(len(bucket), rows["home"][0].as_py()), pa.int32()),
        _blobs(ids[row], bounds), _blobs(row.astype(np.int32), bounds), _blobs((start - offsets[row]).astype(np.int32), bounds),
        _blobs(size.astype(np.int32), bounds), _blobs(anchor.astype(np.int32), bounds), _blobs(known, bounds),
        _blobs(_gather(text, start, text_sizes), np.concatenate([[0], np.cumsum(text_sizes)])[bounds])], schema)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte array in the order of at least the first ``depth`` bytes from each.

    Each sort ranks strings by as many ranks of shorter ones as fit in 64 bits.
    """
    n = len(text)
    ranks = np.cumsum(np.bincount(text, minlength=256) > 0).astype(np.uint64)[text]
    known = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for ahead in range(known, 64 // bits * known, known):
            keys <<= np.uint64(bits)
            keys[:-ahead] |= ranks[ahead:]
        known *= 64 // bits
        order = np.argsort(keys)
        if known >= depth:
            return order
        ordered = keys[order]
        ranks[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        if ranks[order[-1]] == n:
            return order


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, ``length`` if no less.

    Works on the Burrows-Wheeler transform: the interval of all suffixes that
    start with a string is extended backward by each byte that precedes it.
    Level by level, an interval whose right edge is new fixes the common prefix
    there and is extended in turn.  Strings never hold END, so prefixes end at it.
    """
    n = len(text)
    before = text[order - 1]
    back = np.argsort(before, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)
    step[back] = np.arange(n, dtype=np.int32)
    same = before[back[1:]] == before[back[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[back[:-1][same]] = back[1:][same]
    previous[back[1:][same]] = back[:-1][same]
    step[before == END] = -1
    prefixes = np.full(n + 1, length, np.int32)
    prefixes[0] = prefixes[n] = 0
    low, high = np.zeros(1, np.int32), np.full(1, n - 1, np.int32)
    for level in range(length):
        sizes = high - low + 1
        ends = np.cumsum(sizes)
        within = np.arange(ends[-1], dtype=np.int32) + np.repeat((low - ends + sizes).astype(np.int32), sizes)
        first = step[within[previous[within] < np.repeat(low, sizes)]]
        last = step[within[following[within] > np.repeat(high, sizes)]]
        first, last = np.sort(first[first >= 0]), np.sort(last[last >= 0])
        new = prefixes[last + 1] == length
        low, high = first[new], last[new]
        prefixes[high + 1] = level
        if not len(low):
            break
    return prefixes[:n]


def _spans_of_bucket(sent: pa.Table, length: int) -> pa.Table:
    """Places in documents whose bytes also stand in a document with a smaller id."""
    ids, counts = _joined(sent["ids"], np.int64)
    rows, starts, sizes, anchors = (_joined(sent[c], np.int32)[0] for c in ("rows", "starts", "sizes", "anchors"))
    known = _joined(sent["known"], np.bool_)[0]
    homes = np.repeat(sent["home"].to_numpy(), counts)
    text = text_buffers(sent["text"])[0]
    places = [np.stack([homes[known], rows[known], starts[known], sizes[known]]).astype(np.int64)]
    homes, rows, starts, sizes, anchors, ids = (x[~known] for x in (homes, rows, starts, sizes.astype(np.int64), anchors, ids))
    begin = np.cumsum(sizes) - sizes
    end, anchors = begin + sizes, begin + anchors
    half = (length - ANCHOR + 1) // 2
    left, right = np.maximum(anchors - half, begin), np.minimum(anchors + ANCHOR + half, end)
    whole, before, behind = slice_hashes(text, np.concatenate([begin, left, anchors]),
                                         np.concatenate([end, anchors + ANCHOR, right])).reshape(3, -1)
    known = _known_repeats(whole, ids)
    places.append(np.stack([homes[known], rows[known], starts[known], sizes[known]]).astype(np.int64))
    compared = np.zeros(len(ids), bool)
    for side, full in ((before, anchors - left == half), (behind, right - anchors == ANCHOR + half)):
        some = np.flatnonzero(full & ~known)
        compared[some] |= _in_several(side[some], ids[some])
    homes, rows, starts, sizes, ids, begin = (x[compared] for x in (homes, rows, starts, sizes, ids, begin))
    if len(sizes) > 1:
        ends = np.cumsum(sizes + 1)
        joined = np.full(ends[-1], END, np.uint8)
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
        inside = np.ones(len(joined), bool)
        inside[ends - 1] = False
        joined[inside] = _gather(text, begin, sizes)
        order = suffix_order(joined, length)
        new = common_prefixes(joined, order, length) < length
        window = order <= (ends - 1 - length)[piece[order]]
        group = np.cumsum(new)[window]
        order = order[window]
        owner = ids[piece[order]]
        _, edges = _cut(group)
        later = np.sort(order[owner > np.repeat(np.minimum.reduceat(owner, edges[:-1]), np.diff(edges))])
        if len(later):
            run = np.flatnonzero(np.concatenate([[True], (np.diff(later) > 1) | (np.diff(piece[later]) > 0)]))
            at = piece[later[run]]
            offset = later[run] - (ends - sizes - 1)[at]
            width = np.diff(np.append(run, len(later))) + length - 1
            places.append(np.stack([homes[at], rows[at], starts[at] + offset, width]).astype(np.int64))
    home, row, start, size = np.concatenate(places, axis=1)
    order = np.argsort(home, kind="stable")
    home, bounds = _cut(home[order])
    return pa.table({"home": home.astype(np.int32), "rows": _blobs(row[order].astype(np.int32), bounds),
                     "starts": _blobs(start[order], bounds), "sizes": _blobs(size[order], bounds)})


def _kept_of_home(rows: pa.Table, spans: pa.Table, schema: pa.Schema) -> pa.Table:
    """Each document's bytes outside all spans."""
    if not rows.num_rows:
        return schema.empty_table()
    rows = _in_order(rows)
    data, offsets = text_buffers(rows["text"])
    edges = np.zeros(len(data) + 1, np.int32)
    if spans.num_rows:
        start = offsets[_joined(spans["rows"], np.int32)[0]] + _joined(spans["starts"], np.int64)[0]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + _joined(spans["sizes"], np.int64)[0], -1)
    gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]

    def per_text(marks: np.ndarray) -> np.ndarray:
        np.cumsum(marks, dtype=np.int32, out=edges[1:])
        edges[0] = 0
        return np.diff(edges[offsets]).astype(np.int64)

    removed = per_text(gone)
    kept = _blobs(data[~gone], np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]))
    return pa.table([rows["row"], kept, pa.array(np.diff(offsets)), pa.array(removed), pa.array(per_text(begins))],
                    schema=schema)


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = 50, home_bytes: int = 8 << 20, bucket_bytes: int = 3 << 19) -> DataFrame:
    """Every document without the passages that stand in a document with a smaller id.

    Returns one row per input row: ``row`` (struct of all columns but the
    text), ``kept`` (binary, the remaining bytes end to end), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    A null text is empty.  Rows with one id never remove each other's text; a
    null id counts as larger than any other.  Texts under ``min_length`` bytes
    stay whole.  ``home_bytes`` and ``bucket_bytes`` bound what a task holds.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    homes, buckets = max(1, math.ceil(total / home_bytes)), max(1, math.ceil(total / bucket_bytes))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(homes)).cast("int").alias("home"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), others.alias("row"))
    by_home = rows.groupBy("home")
    shared = (by_home.applyInArrow(lambda t: released(_anchors_of_home(t, min_length, buckets)),
                                   "bucket int, home int, names binary, several binary")
              .groupBy("bucket").applyInArrow(_shared_of_bucket, "home int, bucket int, names binary"))
    spans = (by_home.cogroup(shared.groupBy("home"))
             .applyInArrow(lambda a, b: released(_pieces_of_home(a, b, min_length, buckets)),
                           "bucket int, home int, ids binary, rows binary, starts binary, sizes binary, anchors binary, known binary, text binary")
             .groupBy("bucket").applyInArrow(lambda t: released(_spans_of_bucket(t, min_length)),
                                             "home int, rows binary, starts binary, sizes binary"))
    counts = [(c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")]

    def kept(a: pa.Table, b: pa.Table) -> pa.Table:
        return released(_kept_of_home(a, b, pa.schema([("row", a.schema.field("row").type), ("kept", pa.binary()), *counts])))

    out = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return by_home.cogroup(spans.groupBy("home")).applyInArrow(kept, out)


def repeated_passages_from(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and the digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return strip_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

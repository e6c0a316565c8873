"""Writes token ids as Arrow files of equal-length sequences, and reads them back.

Documents are put in ascending order of id and their ids run on from one to the
next, cut into sequences of one length.  A file holds record batches with

* ``ids``: fixed-size list of the sequence's token ids;
* ``mask``: fixed-size list of booleans, false where the file's last sequence is padded;
* ``docs`` and ``ends``: which documents end in the sequence, and where.

As every sequence has the same size in bytes, a reader that maps a file into
memory gets any sequence and its mask without copying or decoding.

Each task writes files of its own under new names and reports them.  Only
reported files count, so a task that ran twice or was lost leaves no doubles.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.byte_bpe import byte_runs, tokenizer_file
from roadlens.session import scratch_folder

SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 128
#: Distinct parts of texts whose ids a Python worker remembers, and their characters; beyond either it starts anew.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 1 << 24


#: ASCII signs that always end a run of letters or digits; an apostrophe may go on with it.
SIGNS = r"!-&(-/:-@\[-`{-~"
#: Parts that such tokenizers encode by themselves: a word, a run of signs, a line break, or all up to the end of a word.
#: The first pattern only finds the most frequent words sooner than the second.
PARTS = (rf" [0-9A-Za-zÀ-ÖØ-öø-ÿ]+(?![^ \n{SIGNS}])"
         rf"| ?[^\W_]+(?![^ \n{SIGNS}])| ?[{SIGNS}]+(?=[ \n0-9A-Za-z])|\n(?=[!-~]|[^\W_])"
         rf"|(?s:.)+?(?:(?<=[^\W_])(?=[ \n{SIGNS}])|\Z)")
#: Parts that are a single run of letters, so that they need no further split.
LETTERS = r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+"


def byte_letters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class PartIds(dict):
    """Packed ids by part of a text, found when a part is first looked up."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__()
        self.chars = 0
        self._tokenizer, self._type, self._merge = tokenizer, kind, tokenizer.model.tokenize
        self._is_letters, self._written = re.compile(LETTERS).fullmatch, byte_letters()
        self._packed = {i: i.to_bytes(kind.itemsize, "little") for i in tokenizer.get_vocab().values()}

    def __missing__(self, part: str) -> bytes:
        if self._is_letters(part):
            written = (part.replace(" ", self._written[32]) if part.isascii()
                       else part.encode().decode("latin-1").translate(self._written))
            packed = self._packed
            ids = b"".join([packed[token.id] for token in self._merge(written)])
        else:
            ids = np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, self._type).tobytes()
        self[part] = ids
        self.chars += len(part)
        return ids


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct part once.

    A run of letters goes straight to the tokenizer's merge model; all other parts
    take its full path.  A special token that stands in a text is a part of its own
    and gets its own id, as in the tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._parts = re.compile(PARTS).findall
        self._special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._around_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split
        self._known = PartIds(self.tokenizer, self.type)

    def _split(self, text: str) -> list[str]:
        if not any(token in text for token in self._special):
            return self._parts(text)
        pieces = self._around_special(text)  # every other piece is a special token
        return [part for k, piece in enumerate(pieces) for part in ([piece] if k % 2 else self._parts(piece))]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED or self._known.chars > REMEMBERED_CHARS:
            self._known.clear()
            self._known.chars = 0
        known = self._known.__getitem__
        return [b"".join(map(known, self._split(text))) for text in texts]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the parts that it knows."""
    return WordEncoder(tokenizer_json)


def _sequences(ids: np.ndarray, docs: list, ends: np.ndarray, length: int) -> pa.RecordBatch:
    """A record batch of whole sequences; the last may be padded."""
    count = -(-len(ids) // length)
    padded = np.zeros(count * length, ids.dtype)
    padded[:len(ids)] = ids
    mask = np.arange(count * length) < len(ids)
    bounds = pa.array(np.searchsorted((ends - 1) // length, np.arange(count + 1)), pa.int32())
    return pa.record_batch({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "docs": pa.ListArray.from_arrays(bounds, pa.array(docs, pa.int64())),
        "ends": pa.ListArray.from_arrays(bounds, pa.array((ends - 1) % length + 1, pa.int32()))})


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Encode all texts, write them below ``folder`` and return the list of files.

    The list has ``file``, ``part`` (files in ascending order of document id),
    ``n_docs`` and ``n_tokens``.  Every document ends in ``end_id``, so a null or
    empty text has one token.  ``folder`` is a path or URI that all executors share.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.type).tobytes()
        store, path = pa.fs.FileSystem.from_uri(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow")
        writer, ids, names, sizes, totals = None, [], [], [], [0, 0]

        def flush(last: bool) -> None:
            nonlocal writer, ids, names, sizes
            data = np.frombuffer(b"".join(ids), encoder.type)
            whole = len(data) if last else len(data) // (length * BATCH) * length * BATCH
            ends = np.cumsum(sizes, dtype=np.int64)
            done = int(np.searchsorted(ends, whole, "right"))
            for begin in range(0, whole, length * BATCH):
                stop = min(whole, begin + length * BATCH)
                a, b = np.searchsorted(ends, [begin, stop], "right")
                batch = _sequences(data[begin:stop], names[a:b], ends[a:b] - begin, length)
                if writer is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = pa.ipc.new_file(store.open_output_stream(path), batch.schema)
                writer.write_batch(batch)
            ids, names, sizes = [data[whole:].tobytes()], names[done:], [int(e) for e in np.diff(np.append(whole, ends[done:]))]

        for batch in batches:
            row_ids = batch["id"].to_pylist()
            done = 0
            for texts in byte_runs(batch["text"].fill_null("").to_pylist()):
                coded = [x + end for x in encoder.encode(texts)]
                ids += coded
                names += row_ids[done:done + len(texts)]
                sizes += [len(x) // encoder.type.itemsize for x in coded]
                totals[0] += len(texts)
                totals[1] += sum(len(x) for x in coded) // encoder.type.itemsize
                done += len(texts)
                flush(False)
        if totals[0]:
            flush(True)
            writer.close()
            yield pa.record_batch({"file": [path], "part": [part], "n_docs": [totals[0]], "n_tokens": [totals[1]]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    return ordered.mapInArrow(write, "file string, part long, n_docs long, n_tokens long").checkpoint()


def sequence_at(file: str, position: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence's ids, as a view of the mapped local file, and its mask."""
    reader = pa.ipc.open_file(pa.memory_map(file))
    batch = reader.get_batch(position // BATCH)
    return (batch["ids"][position % BATCH].values.to_numpy(),
            batch["mask"][position % BATCH].values.to_numpy(zero_copy_only=False))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents read from the listed files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the tokens of all documents before; ``ids`` has the
    document's ids, the end id included, as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    listed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long").alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(file) as source:
                    reader = pa.ipc.open_file(source)
                    rest = np.zeros(0, "<u4")
                    for i in range(reader.num_record_batches):
                        part = reader.get_batch(i)
                        length = part["ids"].type.list_size
                        ids = np.concatenate([rest, part["ids"].flatten().to_numpy().astype("<u4")])
                        sequence = np.repeat(np.arange(len(part)), part["ends"].value_lengths().to_numpy())
                        ends = np.concatenate([[0], len(rest) + sequence * length + part["ends"].flatten().to_numpy()]).astype(np.int64)
                        values = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                            None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                        yield pa.record_batch({"doc_id": part["docs"].flatten(), "start": pa.array(start + ends[:-1]), "ids": values})
                        start, rest = start + int(ends[-1]), ids[ends[-1]:]

    return (listed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_file_index_from(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's ids lie in the written files, their number and checksum."""
    folder = scratch_folder(spark, "token-files")
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        files = write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, text.read(), end_id=2)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

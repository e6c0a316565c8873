"""Document operators against brute-force versions, on odd and empty tables."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import (benchmark_leaks, byte_bpe, jaccard_join, licenses, quality, repeated_passages, sharding,
                          token_files)
from roadlens.session import scratch_folder
from tests.llm.conftest import odd_texts, prose

LAST = (1 << 63) - 1


def stripped(rows, length=50):
    """Expected (bytes, removed, runs, rest) per row: quadratic in nothing but plain sets."""
    first = {}
    texts = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for j in range(len(text) - length + 1):
            first[text[j:j + length]] = min(i, first.get(text[j:j + length], LAST))
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for j in range(len(text) - length + 1):
            if first[text[j:j + length]] < i:
                gone[j:j + length] = b"\1" * length
        runs = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        found.append((len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return Counter(found)


def test_repeated_passages(odd_docs):
    # Small homes and buckets, so that matches cross them.
    got = repeated_passages.strip_repeats(odd_docs, home_bytes=40_000, bucket_bytes=20_000)
    rows = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    assert Counter(rows) == stripped(odd_texts())
    assert got.select("row.*").columns == [c for c in odd_docs.columns if c != "text"]


def test_pieces_are_gathered_in_little_more_than_their_own_size():
    data = np.arange(1_000_000, dtype=np.uint32).astype(np.uint8)
    starts, sizes = np.arange(0, 990_000, 500), np.tile([1000, 0], 990)
    tracemalloc.start()
    got = repeated_passages._gather(data, starts, sizes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.tobytes() == b"".join(data[a:a + n].tobytes() for a, n in zip(starts, sizes))
    assert peak < 3 * len(got)


def test_short_common_phrases_are_not_sorted(monkeypatch):
    def sorted_bytes(phrase):
        texts = [f"{prose(k, 40)} {phrase} {prose(100 + k, 40)}".encode() for k in range(20)]
        rows = pa.table({"home": pa.array([0] * 20, pa.int32()), "id": range(20), "text": pa.array(texts, pa.binary())})
        shared = repeated_passages._shared_of_bucket(repeated_passages._anchors_of_home(rows, 50, 1))
        pieces = repeated_passages._pieces_of_home(rows, shared, 50, 1)
        assert pieces.num_rows
        seen.clear()
        repeated_passages._spans_of_bucket(pieces, 50)
        return sum(seen)

    seen, order = [], repeated_passages.suffix_order
    monkeypatch.setattr(repeated_passages, "suffix_order", lambda text, depth: (seen.append(len(text)), order(text, depth))[1])
    passage = "The quick brown fox jumps over the lazy dog, then sleeps in the sun."
    assert sorted_bytes(passage[:24]) == 0
    assert sorted_bytes(passage) > 0


def test_common_prefixes_against_sorted_suffixes():
    text = np.frombuffer(b"banana\xffbandana\xffananas\xffbanana\xff", np.uint8)
    order = repeated_passages.suffix_order(text, 4)
    got = repeated_passages.common_prefixes(text, order, 4)
    for k in range(1, len(order)):
        a, b = (bytes(text[i:]).partition(b"\xff")[0] for i in order[k - 1:k + 1])
        shared = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        if shared < 4 and min(len(a), len(b)) > shared:
            assert got[k] == shared
        elif shared >= 4:
            assert got[k] == 4


def test_similar_documents(odd_docs):
    rows = odd_texts()
    sets = []
    for i, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower()) if i is not None else []
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links, classes = defaultdict(int), {}
    for a, (i, _) in enumerate(rows):
        near = [b for b in range(len(rows)) if b != a and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
        links[i] = len(near)
        classes[i] = min([i, *(rows[b][0] for b in near)]) if near else i
    got = jaccard_join.join_similar(odd_docs, slice_rows=2).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_links, r.class_id) for r in got} == {i: (links[i], classes[i]) for i, _ in rows}
    assert all(r.kept == (r.class_id == r.doc_id) for r in got)


def test_case_and_punctuation_of_any_script_do_not_count(spark):
    texts = ["Élan à l’été — «où» ÊTES vous donc allés, mes amis", "élan À l'ÉTÉ - \"OÙ\" êtes\xa0vous donc allés mes amis",
             "СЛОВО о полку Игореве, сына Святославля", "слово О ПОЛКУ игореве… сына святославля",
             "春天来了，花都开了。鸟在唱歌，人在走路。天很蓝！", "春天来了 花都开了 鸟在唱歌 人在走路 天很蓝"]
    got = jaccard_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in got} == {i: (1, i - i % 2) for i in range(len(texts))}


def test_every_text_of_a_repeated_id_is_compared(spark):
    one, other = sorted([prose(21, 60), prose(22, 60)])
    rows = [(5, one), (5, other), (7, other + " more"), (3, one + " more")]
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert {tuple(r) for r in got} == {(5, 1, 3, True), (7, 1, 5, False), (3, 1, 3, True)}


def test_one_of_repeated_rows_is_kept(spark):
    one, other = prose(31, 60), prose(32, 60)
    rows = [(1, one), (1, one), (1, other), (2, one), (3, prose(33, 60)), (4, None), (4, None), (None, one), (None, one)]
    got = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, got.collect())) == Counter([(1, one), (1, other), (3, prose(33, 60)), (4, None), (None, one), (None, one)])


def test_shards(odd_docs):
    got = sharding.assign_shards(odd_docs, 5).collect()
    sizes = Counter((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in odd_texts())
    assert Counter((r.size, r.text_crc32) for r in got) == sizes
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert all(r.grown_shard in (r.shard, 5) for r in got)


def test_shard_weights(spark):
    ids = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1, 2, 0, 1]).alias("shard"))
    counts = {r.shard: r["count"] for r in ids.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1, 3} and abs(counts[1] - 10_000) < 500


def test_byte_bpe(odd_docs):
    path = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path) as lines:
        ranks = byte_bpe.load_ranks(lines)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.encode_texts(odd_docs, path).collect()
    expected = Counter((tuple(known.encode_ordinary(t or "")), (t or "").encode()) for _, t in odd_texts())
    assert Counter((tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in got) == expected
    for piece in (b"a", b"the", b"x" * 700, "é".encode() * 33):
        assert byte_bpe.merge_parts(piece, ranks) == known._encode_single_piece(piece)


def test_workers_keep_no_matches_after_a_task(spark, odd_docs):
    file = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    byte_bpe.encode_texts(odd_docs, file).collect()
    with open(file, encoding="ascii") as lines:
        ranks = spark.sparkContext.broadcast(lines.read())

    def remembered(batches):
        for _ in batches:
            yield pa.record_batch({"n": [len(byte_bpe._bpe(ranks.value, byte_bpe.SPLIT_PATTERN)._known)]})

    workers = spark.range(0, 8, numPartitions=8).mapInArrow(remembered, "n long").collect()
    assert {r.n for r in workers} == {0}


def test_token_files(spark, odd_docs):
    folder = scratch_folder(spark, "token-files-test")
    with open(byte_bpe.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        content = text.read()
    known = Tokenizer.from_str(content)
    files = token_files.write_token_files(odd_docs, folder, content, end_id=2, length=64)
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in odd_texts()), key=lambda i: -1 if i is None else i)
    expected = Counter((i, tuple(known.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in odd_texts())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == expected
    ends = np.cumsum([len(r.ids) // 4 for r in got])
    assert [r.start for r in got] == [0, *ends[:-1].tolist()]
    file = files.orderBy("part").first().file
    ids, mask = token_files.sequence_at(file, 0)
    run = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])[:64]
    assert ids[mask].tolist() == run[:mask.sum()].tolist()


def test_parts_of_a_text_are_encoded_as_the_whole():
    with open(byte_bpe.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        encoder = token_files.WordEncoder(text.read())
    signs = [*" \n\t\r'_,.!-s tre aé×Ωя一①²́\xa0\x1c\x8509<>", "'s", "'ll", "  ", "\n\n", "<s>", "</s>", " foo", "bar", "😀", "<|endoftext|>"]
    choose = random.Random(5)  # made-up texts that mix signs which end a word with signs that do not
    texts = ["".join(choose.choices(signs, k=choose.randint(0, 14))) for _ in range(30_000)]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(x, encoder.type).tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]


def test_parts_are_held_for_one_text_at_a_time():
    with open(byte_bpe.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        encoder = token_files.WordEncoder(text.read())
    texts = [prose(1, 2000)] * 200
    encoder.encode(texts[:1])
    tracemalloc.start()
    coded = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * sum(map(len, coded))


def test_remembered_parts_are_bounded_by_their_length(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_CHARS", 10_000)
    with open(byte_bpe.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as text:
        encoder = token_files.WordEncoder(text.read())
    for k in range(20):
        text = chr(0x4E00 + k) * 3000  # no sign ends a part, so the text is one
        assert np.frombuffer(encoder.encode([text])[0], encoder.type).tolist() == encoder.tokenizer.encode(text).ids
        assert sum(map(len, encoder._known)) <= 13_000


def test_benchmark_leaks(spark, odd_docs):
    item = prose(9, 30)
    items = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None), (4, prose(10, 20))], "item_id long, text string")
    leaked = [(100, f"?! {prose(11, 50)} {item.upper()}. {prose(12, 9)}"), (101, item), (102, item[:60]), (103, prose(13, 50)), (101, item)]
    docs = odd_docs.select("doc_id", "text", "id", "label").unionByName(
        spark.createDataFrame(leaked, "doc_id long, text string"), allowMissingColumns=True)
    got = {(r.doc_id, r.item, r.first_word, round(r.similarity, 6)) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert got == {(100, 1, 50, 1.0), (101, 1, 0, 1.0)}


def test_licenses(spark, odd_docs):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    text = f"é {mit}\n{mit} And more. {gpl.replace('General ', '').upper()}"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(200, text), (201, "the MIT of old")], "doc_id long, text string"))
    got = sorted((r.start, r.doc_id, r.license, text.encode()[r.start:r.end].decode()) for r in licenses.scan_licenses(docs).collect())
    assert [g[1:3] for g in got] == [(200, "MIT"), (200, "MIT"), (200, "GPL-3.0")]
    assert got[0][3] == mit.rstrip(".")


def test_short_notices_are_found_wherever_they_stand(spark):
    notice = licenses.NOTICES["All-Rights-Reserved"]
    docs = spark.createDataFrame([(i, f"{prose(i, 9 + i % 5)} {notice}\n{prose(i + 500, 9)}") for i in range(60)], "doc_id long, text string")
    templates = {"three": notice, "four": "No rights are reserved."}
    docs = docs.union(spark.createDataFrame([(100, f"{prose(1, 9)} {templates['four']} {prose(2, 9)}")], docs.schema))
    got = licenses.scan_licenses(docs, templates).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [*((i, "three") for i in range(60)), (100, "four")]
    assert licenses.scan_licenses(docs).where("license = 'All-Rights-Reserved' and coverage = 1").count() == 60


def test_only_the_best_of_overlapping_notices_counts(spark):
    names = list(licenses.NOTICES)
    docs = spark.createDataFrame([(i, licenses.NOTICES[name]) for i, name in enumerate(names)]
                                 + [(100, " ".join(licenses.NOTICES.values()))], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.license) for r in licenses.scan_licenses(docs).collect())
    assert [(i, name) for i, _, name in got] == [*enumerate(names), *((100, name) for name in names)]


def test_quality_learns_a_signal_and_takes_odd_rows(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 60) if i % 2 else " | ".join(prose(i, 60).split()), i % 2) for i in range(1000, 1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 1400").select("doc_id", "quality"))
    held = quality.score_quality(docs.where("doc_id >= 1400"), model).select("row.quality", "score").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    scored = quality.score_quality(odd_docs, model)
    assert scored.where("score between 0 and 1").count() == len(odd_texts())
    assert scored.select("row.*").columns == odd_docs.columns


@pytest.mark.parametrize("apply", [
    lambda d: repeated_passages.strip_repeats(d), lambda d: jaccard_join.join_similar(d), lambda d: sharding.assign_shards(d),
    lambda d: byte_bpe.encode_texts(d, byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")), lambda d: licenses.scan_licenses(d),
    lambda d: benchmark_leaks.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: quality.score_quality(d, quality.fit_quality(d, d.select("doc_id", F.lit(1).alias("quality")))),
], ids=["repeats", "similar", "shards", "bpe", "licenses", "leaks", "quality"])
def test_empty_tables(no_docs, apply):
    assert apply(no_docs).count() == 0


def test_digests_are_of_whole_texts(spark, odd_docs):
    kept = repeated_passages.strip_repeats(odd_docs.where("doc_id = 11")).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(dict(odd_texts())[11].encode()).hexdigest()

"""Exact and near-duplicates, common lines and repeated strings against brute force."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import exact, lines, simhash, suffixes
from starload.llm.components import components

# Texts in this file are made up for the tests.


def frame(spark, texts):
    rows = [(number, text, "clash") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)


def test_exact_duplicates_tell_hash_collisions_apart(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab \n", k=draw.randint(0, 14))) for _ in range(150)] + [None, ""]
    squeezed = ["".join((text or "").split()) for text in texts]
    got = exact.duplicates(frame(spark, texts), block_chars=3, content_hash=F.length).collect()
    assert len(got) == len(texts)
    for row in got:
        group = [n for n, text in enumerate(squeezed) if text == squeezed[row.doc_id]]
        best = min(group, key=lambda n: (-len(texts[n] or ""), n))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(group), row.doc_id == best)


def test_exact_duplicates_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    rows = exact.duplicates(docs).collect()
    assert [row.kept for row in rows].count(True) == 1 and {row.keep_id for row in rows} == {1}


def test_common_lines(spark):
    draw = random.Random(2)
    texts = ["\n".join(draw.choices(["A", " a\t", "b", "É", "é", "", "c", "only"], k=draw.randint(1, 7)))
             for _ in range(60)] + [None, ""]
    keys = [[lines.line_key(line.encode()) for line in (text or "").split("\n")] for text in texts]
    documents = Counter(key for found in keys for key in set(found))
    docs = frame(spark, texts)
    for least in (2, 25):
        maps = lines.keep_bitmaps(docs, min_documents=least, keep_first=False)
        for row in lines.apply_bitmaps(docs, maps).collect():
            kept = [line for line, key in zip((texts[row.doc_id] or "").split("\n"), keys[row.doc_id])
                    if not key or documents[key] < least]
            assert (row.text or "") == "\n".join(kept)
            assert row.n_lines - row.n_dropped == len(kept)
    once = lines.apply_bitmaps(docs, lines.keep_bitmaps(docs, min_documents=2))
    left = Counter(lines.line_key(line.encode()) for row in once.collect()
                   for line in (row.text or "").split("\n"))
    assert all(left[key] == 1 for key in documents if key and documents[key] >= 2)


def test_fingerprint_and_links(spark):
    words = "The  cat sat\non the mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n:n + 3]), 42) for n in range(len(words) - 2)]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"The  cat sat\non the mat", 3) % (1 << 64) == bits
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0

    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for value in list(prints):
        prints |= {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(20)}
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in prints]
    got = {frozenset(row) for row in simhash.links(
        spark.createDataFrame(signed, "fingerprint long")).collect()}
    assert got == {frozenset((a, b)) for a, in signed for b, in signed
                   if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def test_near_duplicates_join_copies_and_empty_texts(spark):
    docs = frame(spark, ["one two three four", "ONE two  three four", None, "", "something else"])
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 120)] + [(7, 7), (200, 200)]
    random.Random(0).shuffle(edges)
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def repeated_bytes(texts, length):
    counts = Counter(text[n:n + length] for text in texts for n in range(len(text) - length + 1))
    for text in texts:
        cover = np.zeros(len(text) + 1, dtype=int)
        for n in range(len(text) - length + 1):
            if counts[text[n:n + length]] > 1:
                cover[n:n + length] = 1
        kept = bytes(byte for byte, gone in zip(text, cover) if not gone)
        yield kept, int(cover.sum()), int((np.diff(cover, prepend=0) == 1).sum())


def test_repeated_strings(spark):
    draw = random.Random(4)
    parts = ["".join(draw.choices("abcd é", k=draw.randint(20, 60))) for _ in range(10)]
    texts = ["".join(draw.choice(parts)[draw.randint(0, 9):] if draw.random() < 0.5 else
                     "".join(draw.choices("abcd ", k=draw.randint(5, 40)))
                     for _ in range(draw.randint(0, 9))) for _ in range(80)]
    texts += ["a" * 200, "ab" * 90, None, "", "xyz" * 20, "xyz" * 20]
    want = list(repeated_bytes([(text or "").encode() for text in texts], 24))
    docs = frame(spark, texts)
    for most in (10_000, 3, 1):  # at once, and after splitting crowded anchors
        spans = suffixes.repeats(docs, length=24, anchor_bytes=8, max_compared=most)
        rows = suffixes.remove(docs, spans).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert (bytes(row.kept), row.n_removed, row.n_spans) == want[row.doc_id]


def test_anchor_shared_by_very_many_passages(spark):
    draw = random.Random(5)
    shared = "".join(draw.choices("abcdefgh", k=20))
    texts = [f"{draw.randrange(10 ** 6):06}{shared}{draw.randrange(10 ** 6):06}" for _ in range(50_000)]
    want = list(repeated_bytes([text.encode() for text in texts], 24))
    docs = frame(spark, texts)
    rows = suffixes.remove(docs, suffixes.repeats(docs, length=24, anchor_bytes=16)).collect()
    assert len(rows) == len(texts) and 0 < sum(gone > 0 for _, gone, _ in want)
    for row in rows:
        assert (bytes(row.kept), row.n_removed, row.n_spans) == want[row.doc_id]


def test_hash_collisions_are_noticed():
    starts = np.arange(40)
    assert suffixes.SuffixSorter(b"abcabd" * 10, 16, collide=True).repeated(starts) is None
    assert len(suffixes.SuffixSorter(b"abcabd" * 10, 16).repeated(starts)) == 40


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    docs = docs.unionByName(docs.limit(20)).withColumn("row", F.lit("clash"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()

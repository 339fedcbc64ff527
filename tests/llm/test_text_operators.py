"""Licenses, languages, BPE, token totals, web archives and benchmark passages."""

import gzip
import hashlib
import os
import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.llm import bpe, decontaminate, jobs, language, licenses, token_counts, warc
from starload.warehouse import Warehouse

# Texts in this file are made up for the tests.


def frame(spark, texts):
    rows = [(number, text, "clash") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_license_labels(spark):
    docs = frame(spark, ["x The MIT-License, mit\nlicense; Apache license", None, "",
                         "Licensed under CC BY-NC 4.0.", "mit LICENSED", "the Apache\x00License" * 2])
    rows = {row.doc_id: row for row in licenses.license_labels(docs).collect()}
    assert rows[0][1:7] == (8, 3, 2, 6, "apache,mit", "apache,mit")
    assert rows[1][1:] == rows[2][1:] == (0, 0, None, None, "", "", 0.0)
    assert (rows[3].base_labels, rows[3].labels, rows[3].score) == ("", "cc-by-nc-4.0", 1.0)
    assert rows[4].labels == "" and rows[5].n_base == 1
    assert licenses.license_labels(docs.limit(0)).count() == 0


def test_template_join_equals_brute_force(spark):
    draw = random.Random(5)
    templates = {"one": ["a b c d e f"], "two": ["c d x y"], "three": ["a a b"]}
    texts = ["\n".join(" ".join(draw.choices("abcdefxyz", k=draw.randint(0, 9))) for _ in range(3))
             for _ in range(60)]
    docs = frame(spark, texts).select(F.struct("doc_id").alias("row"), "text")
    got = {(row.row.doc_id, row.label) for row in
           licenses.template_matches(docs, templates, 0.6).collect()}
    def blocks(text, template):
        width, all_words = licenses.SPREAD * len(template.split()), text.split()
        return [all_words[start:start + width] for start in range(len(all_words))]

    want = {(number, label) for number, text in enumerate(texts)
            for label, (template,) in templates.items() for block in blocks(text, template)
            if len(set(block) & set(template.split())) >= 0.6 * len(set(template.split()))}
    assert got == want


def test_wrapped_license_statements(spark):
    wrap = lambda label, width, mark: "\n".join(
        mark + line for line in textwrap.wrap(licenses.TEMPLATES[label][-1], width))
    before = "some words of another text\n" * 30
    scattered = "\n".join(f"{word} and then {'more ' * 9}" for word in
                          licenses.TEMPLATES["isc"][0].split())
    docs = frame(spark, [before + wrap("mit", 50, "# ") + "\n" + before, wrap("bsd", 30, " * "),
                         before + wrap("isc", 40, "REM "), wrap("apache-2.0", 30, "// "), scattered,
                         scattered.replace("\n", " "), "word " * 900 + licenses.TEMPLATES["mit"][0]])
    rows = {row.doc_id: row for row in licenses.license_labels(docs).collect()}
    assert [rows[number].labels for number in range(7)] == [
        "mit", "bsd", "isc", "apache,apache-2.0", "", "", "mit"]
    assert [rows[number].score for number in range(7)] == [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0]


def test_languages_of_held_out_documents(spark, sf001):
    docs = jobs.read_table(spark, sf001, "documents")
    found = jobs.identify_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_languages_without_letters_or_training(spark):
    docs = frame(spark, [None, "", "12 !", "word"])
    untrained = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row.lang_pred for row in language.identify(docs, untrained).collect()} == {"und"}
    model = language.train(docs.withColumn("lang", F.lit("xx")))
    assert [row.lang_pred for row in language.identify(docs, model).orderBy("doc_id").collect()] == [
        "und", "und", "und", "xx"]


def test_bpe_equals_encoding_at_once(spark):
    draw, ranks = random.Random(2), jobs.tokenizer_ranks()
    alphabet = ["a", "Zé", " ", "  ", "\n", "\x1c", "　", "'s", "12", "!?", "漢", "🙂", "\r\n "]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 400))) for _ in range(60)] + [
        None, "", " " * 500, "x" * 500]
    coder = bpe.WordCoder(ranks).coder
    encoded = bpe.encode(frame(spark, texts), ranks, chunk_chars=50)
    rows = {row.doc_id: row for row in bpe.decode(encoded, ranks).collect()}
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        assert rows[number].ids == coder.encode_ordinary(text or "")
        assert bytes(rows[number].bytes) == (text or "").encode()


def test_token_totals_follow_changes(spark, scratch):
    warehouse = Warehouse(spark, scratch + "/ledger")
    columns = "id string, source string, lang string, tokenizer string, tokens long"
    batch = lambda *rows: spark.createDataFrame(rows, columns)
    totals = lambda: {tuple(row) for row in token_counts.totals(warehouse).collect()}
    assert totals() == set()
    first = batch(("1", "a", "en", "t", 5), ("2", "a", None, "t", 7), ("2", "a", None, "t", 3),
                  (None, "a", "en", "t", 1))
    assert token_counts.commit(warehouse, "first", first)
    assert totals() == {("a", "en", "t", 2, 6), ("a", None, "t", 1, 7)}
    second = batch(("1", "b", "en", "t", 4), ("2", None, None, "t", None), ("9", "a", "en", "t", None))
    assert token_counts.commit(warehouse, "second", second)
    assert not token_counts.commit(warehouse, "second", second)
    assert totals() == {("a", "en", "t", 1, 1), ("b", "en", "t", 1, 4)}
    assert token_counts.commit(warehouse, "nothing", spark.createDataFrame([], columns))
    assert totals() == {("a", "en", "t", 1, 1), ("b", "en", "t", 1, 4)}


def test_archives_round_trip(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = spark.createDataFrame([(3, None, long), (1, "http://a\r\nb", long), (2, "u", "short"),
                                   (4, "u", "short"), (5, "u", None), (None, "u", long)],
                                  "page_id long, url string, html string")
    warc.write_pages(pages, scratch + "/archive")
    rows = {row.record_id: row for row in warc.read_archives(spark, scratch + "/archive").collect()}
    assert len(rows) == 6 and not any(row.problem for row in rows.values())
    assert rows["<urn:page:3>"].record_type == "revisit"
    assert rows["<urn:page:3>"].refers_to == "<urn:page:1>"
    assert rows["<urn:page:3>"].payload_bytes == len(long.encode())
    assert bytes(rows["<urn:page:1>"].payload).decode() == long
    assert rows["<urn:page:4>"].record_type == rows["<urn:page:2>"].record_type == "response"


def test_salvage_skips_damage():
    record = lambda text: (f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n"
                           f"{text}\r\n\r\n").encode()
    data = record("one") + b"junk" + record("two")[:-6] + record("three")
    found = list(warc.salvage(data))
    assert [part.payload for part in found] == [b"one", None, b"three"]
    assert [part.start for part in found[1:]] == [part.end for part in found[:-1]]
    members = [gzip.compress(record(text)) for text in ("one", "two", "three")]
    members[1] = members[1][:20] + b"\0\0\0" + members[1][23:]
    assert [part.payload for part in warc.salvage(b"".join(members))] == [b"one", None, b"three"]
    assert list(warc.salvage(b"")) == []


def test_salvage_inside_gzip_members():
    # Records and damage are made up for the test.
    def record(text, digest=True):
        sha = f"WARC-Payload-Digest: sha256:{hashlib.sha256(text.encode()).hexdigest()}\r\n"
        return (f"WARC/1.0\r\nWARC-Type: resource\r\n{sha * digest}Content-Length: {len(text)}"
                f"\r\n\r\n{text}\r\n\r\n").encode()

    payloads = lambda data: [part.payload for part in warc.salvage(data)]
    bad = record("two").replace(b"two", b"too")
    whole = gzip.compress(record("one") + bad + record("three"))
    assert payloads(whole + gzip.compress(record("four"))) == [b"one", None, b"three", b"four"]
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh", k=3_000)) for _ in range(100)]
    many = gzip.compress(b"".join(map(record, texts)))
    cut = payloads(many[:len(many) // 2])
    assert 45 <= len(cut) - 1 <= 52 and cut == [*(t.encode() for t in texts[:len(cut) - 1]), None]
    wrong_sum = lambda data: data[:-8] + bytes([data[-8] ^ 1]) + data[-7:]
    found = payloads(wrong_sum(gzip.compress(record("one") + record("two", digest=False))))
    assert found[0] == b"one" and set(found[1:]) == {None}


@pytest.fixture(scope="module")
def items():
    draw = random.Random(4)
    return [" ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(30))
            for _ in range(40)]


def test_edited_passages_are_found(items):
    draw, searcher = random.Random(6), decontaminate.Searcher(list(enumerate(items)), 0.08)
    texts = []
    for item in items * 5:
        edited = list(item)
        for _ in range(decontaminate.edits_allowed(item, 0.08)):
            place = draw.randrange(len(edited))  # one edit each: delete, replace or insert
            edited[place] = draw.choice(["", "q", edited[place] + "q"])
        texts.append("before " + "".join(edited) + " after")
    found = {row for row, number, *_ in searcher.search(texts) if number == row % len(items)}
    assert len(found) >= 0.9 * len(texts)


def test_leaks_in_a_table(spark, items):
    docs = frame(spark, [None, "", "clean text", "x " + items[3].upper() + " y", items[3] + items[4]])
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "short")],
                                      "item_id long, text string")
    found = decontaminate.leaks(docs, benchmark).collect()
    assert Counter((row.row.id, row.item_id, row.edits) for row in found) == Counter(
        [(3, 3, 0), (4, 3, 0), (4, 4, 0)])
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_stand_between_word_boundaries(spark):
    docs = frame(spark, ["Q: Who wrote Emma?\nA", "who wrote emmas", "who wrotten emma", "12 + 30",
                         "他问:水的沸点是多少?", "a ??? b", "a\n???\nb", "2 + 3", "xwho wrote emma"])
    benchmark = spark.createDataFrame([(1, "who wrote Emma"), (2, "水的沸点是多少"), (3, "2 + 3"), (4, "???"),
                                       (5, ""), (6, " \n")], "item_id long, text string")
    found = decontaminate.leaks(docs, benchmark).collect()
    assert {(row.row.id, row.item_id, row.start, row.end, row.edits) for row in found} == {
        (0, 1, 3, 17, 0), (1, 1, 0, 15, 1), (4, 2, 3, 10, 0), (6, 4, 2, 5, 0), (7, 3, 0, 5, 0),
        (8, 1, 0, 15, 1)}


def test_short_items_with_edits_against_every_part_of_a_text():
    draw, items = random.Random(8), ["who wrote emma", "is the sky ever green", "one two", "a red-hot pan"]
    searcher = decontaminate.Searcher(list(enumerate(items)), 0.08)
    texts = []
    for item in items * 60:
        edited = list("so " + item + " or")
        for _ in range(draw.randint(0, 2)):
            place = draw.randrange(len(edited))
            edited[place] = draw.choice(["", "q", " ", edited[place] + "s"])
        texts.append("".join(edited))
    found = {(row, number, edits) for row, number, _, _, edits in searcher.search(texts)}
    want = set()
    for row, text in enumerate(texts):
        for number, item in enumerate(items):
            least = min(decontaminate.distance(item, text[start:end]) for start in range(len(text))
                        for end in range(start + 1, len(text) + 1)
                        if decontaminate.stands_alone(text, start, end))
            if least <= len(item) * 0.08:
                want.add((row, number, least))
    assert found <= want and len(found) >= 0.95 * len(want) > 100


def test_tokenizer_folder_is_a_parameter():
    assert jobs.tokenizer_ranks(os.environ["TOKENIZER_DIR"]) == jobs.tokenizer_ranks()


def test_training_documents_have_the_smallest_hashes(spark):
    keys = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, "a").when(
        F.col("id") < 30, "b").when(F.col("id") % 7 > 0, "c").alias("language"))
    ranked = sorted((r.language, r.hash, r.id) for r in keys.withColumn(
        "hash", F.xxhash64("id")).where("language is not null").collect())
    want = {row[2] for name in "abc" for row in [r for r in ranked if r[0] == name][:50]}
    assert {r.id for r in language.choose(keys, 50).collect()} == want

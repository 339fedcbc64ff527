"""Source divergence, tokenizer alignment and source mixing against plain readings of their rules."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starload.llm import alignment, divergence, jobs, mixture

DOCUMENTS = "doc_id long, text string, lang string, source string"
# Made-up texts with what tokenizers and word patterns treat specially.
BITS = [" ", "  ", "\n", "\t", "x", "hello", "Hello", "dog's", "é", "漢字", "▁", "<|endoftext|>", "</s>",
        "<0x0A>", "\x1c", "\x85", "\xa0", "　", "😀", "\x00", "12", "!!", "é", "\r\n", "​"]


def made_up(rows: int, seed: int = 1) -> list[tuple]:
    pick = random.Random(seed)
    docs = [(n, "".join(pick.choice(BITS) for _ in range(pick.randint(0, 30))),
             pick.choice(["en", "de", None]), pick.choice(["a", "b", "B", "ü", None]))
            for n in range(rows)]
    return [*docs, docs[0], docs[0], (None, None, None, None), (7, "", "xx", "alone"), (8, "1 2", "xx", "b")]


def shares_by_hand(docs: list[tuple]) -> set[tuple]:
    known, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        known[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    found = set()
    for lang, sources in groups.items():
        kept = {term for term, documents in known[lang].items() if documents >= 3}

        def share(count: Counter) -> dict:
            total = sum(count[term] for term in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = share(sum((counts[lang, source] for source in sources), Counter()))
        of = {source: share(counts[lang, source]) for source in sources}
        for source, p in of.items():
            pairs = [(sum((p[t] - q[t])**2 // q[t] for t in kept), item)
                     for item, q in of.items() if item != source]
            terms = [((p[t] - whole[t])**2 // whole[t], t) for t in kept
                     if counts[lang, source][t] and p[t] > whole[t]]
            for part, items, last in ("pair", pairs, None), ("term", terms, 200):
                ranked = sorted(items, key=lambda found: (-found[0], found[1].encode()))[:last]
                found |= {(lang, source, part, item, value, n + 1)
                          for n, (value, item) in enumerate(ranked)}
    return found


def test_divergence_equals_its_definition(spark, odd):
    docs = made_up(400)
    found = divergence.audit(spark.createDataFrame(docs, DOCUMENTS)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == shares_by_hand(docs)
    table = jobs.read_table(spark, odd, "documents").select("doc_id", "text", "lang", "source")
    assert set(map(tuple, jobs.audit_sources(spark, odd).collect())) == shares_by_hand(table.collect())


def test_terms_equal_the_matches_of_their_pattern():
    texts = [text or "" for _, text, *_ in made_up(300)] + ["ab", "cD", "", "É1é", ""]
    for part in texts, texts[7:], [], [""]:
        array = pa.array(["skipped", *part], pa.string())[1:]
        terms, counts = divergence.cut_terms(array)
        want = [[re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)] for text in part]
        assert terms.to_pylist() == sum(want, []) and counts.tolist() == list(map(len, want))


def test_documents_of_a_source_are_counted_together(spark):
    # Made-up texts for the test.
    rows = [(n, "one two two", "en", "a") for n in range(300)] + [(300, "two", "de", "a")]
    lists = divergence._terms_of_sources(spark.createDataFrame(rows, DOCUMENTS).coalesce(1)).collect()
    counts = Counter()
    for row in lists:
        assert len(set(row.terms)) == len(row.terms)
        counts.update({(row.lang, row.source, term): row.copies for term in row.terms})
    assert counts == {("en", "a", "one"): 300, ("en", "a", "two"): 600, ("de", "a", "two"): 1}
    assert sum(len(row.terms) for row in lists) < 20


def test_divergence_without_terms(spark):
    assert divergence.audit(spark.createDataFrame([], DOCUMENTS)).collect() == []
    rows = spark.createDataFrame([(1, "one", "en", "a"), (2, None, "en", "b")], DOCUMENTS)
    found = divergence.audit(rows.withColumn("count", rows.doc_id)).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_share_of_counts_that_overflow_when_scaled(spark):
    count, total = 90_000_000_000, 123_456_789_012
    row = spark.range(1).selectExpr(f"{count} as count", f"{total} as total", "10L as terms")
    share = row.select(divergence._share(row["count"], row["total"], row["terms"])).first()[0]
    assert share == 1 + 10**9 * (count + 1) // (total + 10)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, jobs.BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, jobs.PIECE_FILE), "rb") as file:
        return byte_level, file.read()


def groups_by_hand(texts: list, tokenizers: tuple) -> list[tuple]:
    """``n_a, n_b, groups, links`` of each text, by walking over both sides' tokens."""
    whole = Tokenizer.from_str(tokenizers[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    a_bytes = alignment.ByteLevelSide(tokenizers[0]).bytes
    b_bytes = alignment.PieceSide(tokenizers[1]).bytes
    found = []
    for text in texts:
        a = whole.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        raw = f" {text}".encode()
        if b"".join(a_bytes[n] for n in a) != raw or b"".join(b_bytes[n] for n in b) != raw:
            found.append((0, 0, "", []))
            continue
        groups, links, run_a, run_b, left_b, ahead = [], [], [], [], list(b), 0
        for n in a:
            run_a.append(n)
            ahead += len(a_bytes[n])
            while ahead > 0:
                run_b.append(left_b.pop(0))
                ahead -= len(b_bytes[run_b[-1]])
            if ahead == 0:
                groups.append(f"{','.join(map(str, run_a))}|{','.join(map(str, run_b))}")
                links.append((n, run_b[-1]))
                run_a, run_b = [], []
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_equals_a_walk_over_the_tokens(spark, odd, tokenizers):
    rows = [row[:2] for row in made_up(3000)] + [(n, " " * n) for n in range(4)]
    rows += [(row.doc_id, row.text) for row in jobs.read_table(spark, odd, "documents").collect()]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, id string")
    size = alignment.vocabulary_size(tokenizers[1])
    found = [(r.doc_id, r.n_a, r.n_b, r.groups, tuple(divmod(link, size) for link in r.links))
             for r in alignment.align(docs, *tokenizers).collect()]
    by_hand = groups_by_hand([text for _, text in rows], tokenizers)
    assert Counter(found) == Counter((row[0], *hand[:3], tuple(hand[3])) for row, hand in zip(rows, by_hand))


def test_alignment_rates_links(spark, odd, tokenizers):
    docs = jobs.read_table(spark, odd, "documents").select("doc_id", "text").collect()
    by_hand = groups_by_hand([row.text for row in docs], tokenizers)
    counts = Counter(link for *_, links in by_hand for link in links)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    expected = Counter(
        (row.doc_id, a, b, len(links), len(links), sum(counts[link] == best[link[1]] for link in links),
         sum(counts[link] for link in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for row, (a, b, groups, links) in zip(docs, by_hand))
    assert Counter(map(tuple, jobs.align_tokenizers(spark, odd).collect())) == expected


def test_alignment_forgets_pieces(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_KNOWN_PIECES", 20)
    monkeypatch.setattr(alignment, "BATCH_BYTES", 200)
    texts = [row[1] for row in made_up(300, seed=2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = alignment.align(docs, *tokenizers).orderBy("doc_id").collect()
    assert [row.groups for row in found] == [hand[2] for hand in groups_by_hand(texts, tokenizers)]
    assert alignment.align(docs.limit(0), *tokenizers).collect() == []


def targets_by_hand(sizes: dict, weights: dict, epochs: int) -> dict:
    targets, left, rest = {}, sum(sizes.values()), set(sizes)
    while rest:
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        full = {s for s in rest if share[s] > epochs * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: float(epochs * sizes[s]) for s in full}
        left -= sum(epochs * sizes[s] for s in full)
        rest -= full
    return targets


def test_mix_meets_its_targets(spark, odd):
    rows = jobs.read_table(spark, odd, "documents").collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
    order = sorted(filter(None, sizes)) + [None] * (None in sizes)
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(order)}
    targets = targets_by_hand(sizes, weights, 3)
    docs = jobs.read_table(spark, odd, "documents")
    mixed = mixture.mix(docs, jobs.source_weights(docs)).collect()
    assert len(mixed) == len(rows)
    taken = Counter()
    for row in mixed:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.part < max(row.size, 1) and row.copies * row.size + row.part <= 3 * row.size
        taken[row.source] += row.copies * row.size + row.part
    assert all(abs(taken[source] - target) <= 0.51 for source, target in targets.items())
    again = jobs.mix_sources(spark, odd)
    assert Counter(map(tuple, again.collect())) == Counter(
        (r.row.id, r.size, r.source_size, r.target, r.copies * r.size + r.part) for r in mixed)


def test_mix_shares_again_what_small_sources_leave(spark):
    rows = [(n, "one two three", None, "large") for n in range(1000)]
    rows += [(1000, "a b", None, "small"), (1001, "c d", None, None), (1002, None, None, "empty")]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("size", mixture.F.lit("clash"))
    weights = spark.createDataFrame([("large", 1), ("small", 50), (None, 50), ("empty", 9)],
                                    "source string, weight int")
    mixed = {row.row.id: row for row in mixture.mix(docs, weights).collect()}
    assert (mixed[1000].target, mixed[1001].copies, mixed[1002].target) == (6, 3, 0)
    assert sum(row.copies * row.size + row.part for row in mixed.values()) == 3004
    texts = mixture.texts(docs, mixture.mix(docs, weights)).collect()
    assert sum(len(row.text.split()) for row in texts) == 3004
    assert Counter(row.text for row in texts)["a b"] == 3
    assert mixture.mix(docs.limit(0), weights).collect() == []
    unknown = mixture.mix(docs, weights.where("source = 'small'")).collect()
    assert sum(row.copies * row.size + row.part for row in unknown) == 6

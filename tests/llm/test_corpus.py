"""Text corpus operators against brute-force versions, on small made-up rows."""

import base64
import hashlib
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starlens.llm import decontamination, fingerprints, licences, packing, passages, quality, simhash_dedup, suffix_dedup, url_rules, warc
from starlens.operators.components import components
from starlens.llm.suffix_array import suffix_array
from starlens.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, key string, content string"
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=3 + i % 7)) for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, very long and repetitive ones."""
    shared = prose(99, 80)
    texts = {i: prose(i, 120) for i in range(20)}
    texts |= {20: texts[3], 21: texts[3] + " more", 22: None, 23: "", 24: " \n\t", 25: "one", 26: "é" * 60 + " ß", 27: prose(27, 30_000)}
    texts |= {28: f"{prose(28, 40)} {shared} {prose(29, 40)}", 29: f"{prose(30, 25)} {shared} {prose(31, 60)}", 30: "na " * 300, 31: "na " * 200, 32: None}
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "xx", "k", "c") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(5)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    def simhash(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [sum(xxhash.xxh64_intdigest(p, 42) >> b & 1 for p in parts) for b in range(64)]
        return sum(1 << b for b in range(64) if 2 * votes[b] > len(parts))

    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash_dedup.near_duplicates(empty).isEmpty()


def test_index_finds_every_close_pair():
    values = np.unique(np.random.default_rng(3).integers(0, 2**14, 3000, np.uint64))
    values = values[np.argsort(simhash_dedup.gray_rank(values))]
    a, b = simhash_dedup.links(values, np.array([len(values)]), 2)
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, 1))
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, close.tolist()))


def test_url_rules_follow_precedence(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    expected = {
        "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/east": ("a.net", "/east", "net/e", "block"),
        "http://internet/east": ("internet", "/east", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://example.com/en/" + "a/" * 30_000: ("example.com", "/en/" + "a/" * 30_000, "example.com/en/", "block"),
        "http://" + "a." * 5_000 + "www.example.com/en/": ("a." * 5_000 + "www.example.com", "/en/", "www.example.com/en/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*expected, *expected])], "page_id long, url string, host string")
    rows = url_rules.judge(pages, rules).collect()
    assert len(rows) == 2 * len(expected)
    assert {r.page_id % len(expected): tuple(r[1:]) for r in rows} == dict(enumerate(expected.values()))
    assert {(r.rule, r.verdict) for r in url_rules.judge(pages, rules.limit(0)).collect()} == {(None, "allow")}
    assert url_rules.judge(pages.limit(0), rules).isEmpty()


def test_repeated_bytes_match_brute_force(docs, texts, empty):
    seen, expected = set(), {}
    for i in sorted(texts):
        body = (texts[i] or "").encode()
        strings = [body[p : p + 50] for p in range(len(body) - 49)]
        covered = np.zeros(len(body) + 1, bool)
        for p, s in enumerate(strings):
            if s in seen:
                covered[p : p + 50] = True
        seen |= set(strings)
        kept = bytes(b for b, c in zip(body, covered) if not c)
        runs = int(covered[0]) + sum(b and not a for a, b in pairwise(covered.tolist()))
        expected[i] = (len(body), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup.without_repeats(docs).collect()} == expected
    assert suffix_dedup.without_repeats(empty).isEmpty()


def test_copies_within_different_surroundings_are_sorted_once(monkeypatch):
    """Three documents share 61 bytes and go on differently; a fourth shares only the last 55 of these."""
    rng = random.Random(3)
    passage = bytes(rng.sample(range(32, 127), 61))
    fragments = sorted([(passage + bytes([c]) * 15, doc) for c, doc in ((b"a"[0], 3), (b"b"[0], 1), (b"c"[0], 2))] + [(b"######" + passage[6:] + b"d" * 15, 4)])
    columns = {"key": [5] * 4, "doc_id": [doc for _, doc in fragments], "begin": [100] * 4, "mark": [26] * 4, "fragment": [f for f, _ in fragments]}
    sorted_bytes = []
    covered = suffix_dedup._covered
    monkeypatch.setattr(suffix_dedup, "_covered", lambda parts, length: sorted_bytes.append([c for c, _ in parts]) or covered(parts, length))
    spans = pa.Table.from_batches(suffix_dedup._match(iter([pa.RecordBatch.from_pydict(columns)]), 50)).to_pylist()
    assert sorted((s["doc_id"], s["begin"], s["stop"]) for s in spans) == [(2, 100, 161), (3, 100, 161), (4, 106, 161)]
    assert len(sorted_bytes) == 1 and sorted_bytes[0].count(passage) == 1 and len(sorted_bytes[0]) == 2


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = sorted(packing.pack(docs, packing.default_tokenizer(), length=256).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert r.sequence_id * 256 + r.offset == place and r.offset + r.length <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        place += r.length
    for i, text in texts.items():
        own = [t for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for t in r.ids]
        assert own == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
    assert packing.pack(empty, packing.default_tokenizer()).isEmpty()


def test_archives_round_trip(spark):
    # Made-up pages; some payloads contain what looks like a record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = ["<p>é</p>", "", None, fake, "x" * 70_000 + fake, "<p>é</p>", fake * 500, "", "WARC/1.0\r\n"]
    pages = spark.createDataFrame([(i, f"http://a/{i} \r\nb", b, "d") for i, b in enumerate(bodies)], "page_id long, url string, html string, digest string")
    folder = new_run_dir(spark, "warc")
    warc.write_archives(pages.repartition(2), folder)
    expected = {}
    for i, body in enumerate((b or "").encode() for b in bodies):
        first = next(j for j, b in enumerate(bodies) if (b or "").encode() == body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected[i] = (len(body), digest, "response" if first == i else "revisit", None if first == i else first)
    assert {r[0]: tuple(r[1:]) for r in warc.archived_pages(spark, folder).collect()} == expected
    for range_bytes in (1000, 50_000):
        records = warc.read_archives(spark, folder, range_bytes).collect()
        assert len(records) == len(bodies)
        assert {bytes(r.payload) for r in records if r.payload is not None} == {(b or "").encode() for b in bodies}
    readers = warc.read_archives(spark, folder, 1000).select(F.spark_partition_id().alias("task")).distinct()
    assert readers.count() > 1


def test_edited_texts_and_fingerprints(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + other[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        differ = int(rows[i].fingerprint, 16) ^ int(rows[after].fingerprint, 16)
        assert rows[i].near_next == 1 - differ.bit_count() / 64
    assert rows[3].fingerprint == rows[20].fingerprint
    assert fingerprints.compare_edited(empty).isEmpty()


@pytest.mark.parametrize("radius", [1, 3])
def test_radius_search_finds_all(spark, radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(63) for _ in range(5)]
    values = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(4))) for b in base for _ in range(30)})
    table = spark.createDataFrame([(v,) for v in [*values, *values, None]], "bits long")
    got = sorted((r.query, r.match) for r in fingerprints.within_radius(table, table, radius).collect())
    assert got == [(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= radius]


def test_passages_inside_lines_are_cut(docs, texts, empty):
    found = passages.repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert {20, 21, 29, 31} == set(rows) and rows[29].spans[0].kept_in == 28 and rows[29].removed_words >= 50
    kept = {r.doc_id: r for r in passages.without_passages(docs, found).collect()}
    assert all(kept[i].text == t for i, t in texts.items() if i not in rows)
    body = texts[29].encode()
    for span in reversed(rows[29].spans):
        body = body[: span.start] + body[span.stop :]
    assert kept[29].text == body.decode()
    assert passages.repeated_passages(empty).isEmpty()


def test_passages_with_a_changed_word_are_cut_to_their_ends(spark):
    rows = []
    for i in range(40):
        passage = prose(3000 + i, 51).split()
        changed = [*passage[:25], "changed", *passage[26:]] if i % 2 else passage
        rows += [(i, f"{prose(4000 + i, 60)} {' '.join(passage)} {prose(5000 + i, 60)}"), (100 + i, f"{prose(6000 + i, 60)} {' '.join(changed)} {prose(7000 + i, 60)}")]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sizes = {i: r.removed_words for i, r in found.items()}
    assert len(sizes) >= 38 and min(sizes) >= 100 and all(51 <= n <= 53 for n in sizes.values())
    assert all(r.spans[0].kept_in == i - 100 for i, r in found.items())


def test_all_similar_paragraphs_of_a_common_phrase_are_linked():
    rng = random.Random(7)
    sets = [frozenset([1, *rng.sample(range(2, 3000), 11)]) for _ in range(150)]
    sets += [s | {5000 + i} for i, s in enumerate(sets)]
    rng.shuffle(sets)
    pairs = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)}
    rows = sorted((i, np.array(sorted(s), "<u4").tobytes()) for i, s in enumerate(sets))
    columns = {"key": [9] * len(rows), "doc_id": [i for i, _ in rows], "content": [i for i, _ in rows]}
    columns |= {c: [0] * len(rows) for c in ("start", "stop", "words")} | {c: [False] * len(rows) for c in ("copied", "known")}
    batches = pa.table(columns | {"grams": pa.array([g for _, g in rows], pa.binary())}).to_batches(max_chunksize=64)
    found = [r for b in passages._collisions(iter(batches), 0.8) for r in b.to_pylist() if r["similar_to"] is not None]
    assert len(pairs) == 150 and {frozenset((r["content"], r["similar_to"])) for r in found} == pairs


def test_copied_paragraphs_meet_once():
    sets = {1: [5, 6, 7], 2: [5, 6, 7], 3: [5, 6, 8]}
    rows = [(g << 32, 10 + sets[i][2], i, np.array(sets[i], "<u4").tobytes()) for g in (5, 6) for i in sets]
    columns = dict(zip(("key", "content", "doc_id"), map(list, zip(*rows)))) | {c: [0] * len(rows) for c in ("start", "stop", "words")}
    columns |= {c: [False] * len(rows) for c in ("copied", "known")} | {"grams": pa.array([r[3] for r in rows], pa.binary())}
    for second in (6, 4):  # with and without the different paragraph
        table = pa.table(columns).take([0, 1, 2, 3, 4, 5] if second == 6 else [0, 1, 3, 4])
        found = [r["doc_id"] for b in passages._collisions(iter(table.to_batches()), 0.8) for r in b.to_pylist() if r["similar_to"] is None]
        assert sorted(found) == ([1, 2, 2, 3, 3] if second == 6 else [1, 2])


def test_reordered_benchmark_passages_are_found(spark, docs, texts, empty):
    item = prose(500, 30).split()
    leak = " ".join([*prose(501, 40).split(), *item[15:], "between", *item[:15], "after"])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, prose(502, 30)), (3, None), (4, "short")], "item_id long, text string")
    more = docs.union(spark.createDataFrame([(900, leak, "xx", "k", "c"), (901, " ".join(item[:15]), "xx", "k", "c")], SCHEMA))
    rows = decontamination.contaminated(more, bench, block_items=1).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in rows] == [(900, 1, 30, 2)]
    assert decontamination.contaminated(empty, bench).isEmpty() and decontamination.contaminated(docs, bench.where("false")).isEmpty()


def test_tiles_take_the_longest_run_first():
    assert decontamination.tiles([1, 2, 3, 4, 5, 6], [4, 5, 6, 0, 1, 2, 3, 4], 2) == [(0, 4, 4), (4, 1, 2)]


def test_probabilities_sum_to_one(spark):
    letters = [ord(c) for c in "ab \u0436\u4e2d\uff01"]  # the last is in no trusted text
    counts = np.random.default_rng(1).poisson(0.3, (len(letters),) * quality.ORDER)
    rows = []
    for at, n in np.ndenumerate(counts):
        code = sum(letters[i] << quality.UNIT * (quality.ORDER - 1 - k) for k, i in enumerate(at))
        rows.append(("xx", code - (code >> 63 << 64), 0 if len(letters) - 1 in at else int(n)))
    found = quality.log_probabilities(spark.createDataFrame(rows, "lang string, gram long, n long")).toPandas()
    p = np.exp(found["log"].astype(float))
    assert len(found) == len(rows) and (p > 0).all()
    assert np.allclose(p.groupby(found["gram"] // 2**quality.UNIT).sum(), 1, atol=1e-4)


def test_letters_of_any_script_count(spark):
    """Text of shuffled letters is rejected in Cyrillic as in Latin script; repeated rows keep a score each."""
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "".join(chr(0x430 + i) for i in range(26)))
    shuffled = lambda text, i: "".join(random.Random(i).sample(text, len(text)))
    good = {i: prose(i, 100).lower().translate(cyrillic) for i in range(60)}
    texts = good | {100 + i: " ".join(shuffled(w, i) for w in prose(100 + i, 100).lower().translate(cyrillic).split()) for i in range(10)}
    table = spark.createDataFrame([*texts.items(), (101, texts[101]), (200, "\U0001f600"), (None, good[1])], "doc_id long, text string").selectExpr("*", "'ru' AS lang")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    rows = quality.judge_quality(table.repartition(3), trusted).collect()
    assert sorted(r.doc_id for r in rows if not r.keep) == sorted([*range(100, 110), 101]) and len(rows) == 73
    assert {r.perplexity for r in rows if r.doc_id == 200} == {None}


def test_perplexity_is_the_mean_over_a_texts_characters(spark, docs, texts):
    def grams(text):
        units = np.frombuffer((text or "").encode("utf-16-le"), "<u2").tolist()
        codes = [sum(u << 16 * (3 - k) for k, u in enumerate(units[i : i + 4])) for i in range(len(units) - 3)]
        return [code - (code >> 63 << 64) for code in codes]

    texts = {i: t for i, t in texts.items() if i % 9} | {40: "na \U0001f600 \uff01\uff01\uff01\uff01 na na"}
    uses = Counter(g for i in range(1, 9) for g in grams(texts[i])) 
    rows = [("xx", g, uses[g]) for g in {g for t in texts.values() for g in grams(t)}]
    logs = {r.gram: r.log for r in quality.log_probabilities(spark.createDataFrame(rows, "lang string, gram long, n long")).collect()}
    table = docs.where("lang = 'xx'").select("doc_id", "lang", "text").union(spark.createDataFrame([(40, "xx", texts[40])], "doc_id long, lang string, text string"))
    got = {r.doc_id: r.perplexity for r in quality.perplexity(table, spark.range(1, 9).toDF("doc_id")).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        expected = [logs[g] for g in grams(text)]
        assert got[i] == (pytest.approx(np.exp(-np.mean(expected)), rel=1e-5) if expected else None), i


def test_held_out_junk_is_rejected(spark, docs, empty):
    good = [(1000 + i, prose(1000 + i, 100), "xx", "k", "c") for i in range(60)]
    junk = [(2000 + i, "".join(random.Random(i).choices("#$%&ABCXYZ!0123", k=500)), "xx", "k", "c") for i in range(20)]
    table = spark.createDataFrame(good + junk, SCHEMA).union(docs)
    trusted = spark.createDataFrame([(1000 + i,) for i in range(0, 60, 2)] + [(None,)], "doc_id long")
    keep = {r.doc_id: r.keep for r in quality.judge_quality(table, trusted).collect()}
    assert sum(keep[1000 + i] for i in range(1, 60, 2)) >= 29 and not any(keep[2000 + i] for i in range(20))
    assert keep[22] and keep[23]
    assert quality.judge_quality(empty, trusted).isEmpty()


def test_held_out_insults_are_rejected(spark, docs, empty):
    """The insults are made up for the test, like all of its text."""
    rng = random.Random(8)

    def insulting(i):
        text = prose(i, 150).split()
        for _ in range(3):
            text.insert(rng.randrange(150), rng.choice(["zounderkite", "Gobermouch!", "fopdoodle"]))
        return " ".join(text)

    clean = [(1000 + i, prose(1000 + i, 150), "xx", "k", "c") for i in range(60)]
    toxic = [(2000 + i, insulting(2000 + i), "xx" if i % 3 else None, "k", "c") for i in range(40)]
    # Thirty copies of one toxic document with a rare word, which a clean document uses too.
    toxic += [(3000 + i, f"{insulting(3000)} quicksilver again", "xx", "k", "c") for i in range(30)]
    clean += [(1100, f"{prose(1100, 150)} quicksilver", "xx", "k", "c")]
    ids = lambda rows: spark.createDataFrame([(r[0],) for r in rows] + [(None,)], "doc_id long")
    table = spark.createDataFrame(clean + toxic, SCHEMA).union(docs)
    judged = {r.doc_id: r for r in quality.judge_quality(table, ids(clean[:60:2]), ids(toxic[:40:2] + toxic[40:])).collect()}
    assert not any(judged[2000 + i].keep for i in range(1, 40, 2))
    assert not any(judged[r[0]].toxicity for r in clean) and judged[22].toxicity == 0
    assert {r.toxicity for r in quality.judge_quality(table, ids(clean), ids([])).collect()} == {0}
    assert quality.judge_quality(empty, ids(clean), ids(toxic)).isEmpty()


def test_licence_lines_are_found(spark, empty):
    rows = [(1, f"{prose(1, 20)}\nreleased UNDER the MIT License!\n{prose(2, 9)}"), (2, "Licensed under\nthe MIT license."), (3, prose(3, 50)), (4, None), (5, "")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence, r.line) for r in found] == [(1, "MIT", 2), (2, "MIT", 0)] and found[0].dice == 1
    assert licences.scan_licences(empty).isEmpty()


def test_wrapped_and_inline_notices_are_found(spark):
    notices = {name: text for name, text in licences.TEMPLATES if len(text) > 150}
    rows, expected = [], set()
    for i, (name, text) in enumerate(notices.items()):
        words = text.split()
        wrapped = "\n".join(" ".join(words[j : j + 9]) for j in range(0, len(words), 9))
        rows += [(2 * i, f"{prose(i, 50)}\n{prose(i + 50, 50)}\n{wrapped}\n{prose(i + 90, 80)}"), (2 * i + 1, f"{prose(i, 80)} {text} {prose(i + 90, 80)}")]
        expected |= {(2 * i, name, 3), (2 * i + 1, name, 1)}
    rows.append((99, "\n".join(prose(i, 50) for i in range(20))))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(notices) >= 3 and len(found) == len(expected) and {(r.doc_id, r.licence, r.line) for r in found} == expected


def test_words_with_equal_word_hashes_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    # Made-up words: in this order of two letters, and with both exchanged, sums of powers modulo 2**64 are equal.
    bits = [i.bit_count() % 2 for i in range(2048)]
    pair = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    docs = spark.createDataFrame(list(enumerate([f"x {' '.join(pair)}", *pair])), "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got = {r.doc_id: r.ids for r in packing.pack(docs, packing.default_tokenizer(), length=100_000).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [packing.END] for i, t in enumerate([f"x {' '.join(pair)}", *pair])}

"""Resampling against weights and draws worked out feature by feature, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from starlens.llm import resampling

SCHEMA = "doc_id long, text string, line string, gain long, copies long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target):
    raw, good = (Counter(x for t in texts for x in buckets(t)) for texts in ([t for _, t in rows], target))
    ratio = lambda x: (good[x] + 1) * (raw.total() + 10_000) / ((raw[x] + 1) * (good.total() + 10_000))
    out = []
    for doc_id, text in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log(ratio(x))) for x in found) // max(1, len(found))
        if doc_id is None:
            out.append([None, len(found), weight, None, None])
            continue
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= 39 and r[0] is not None), key=lambda r: (-r[3], r[0], r[1], r[2]))
    for rank, row in enumerate(able[: len(able) // 4], 1):
        row[4] = rank
    return sorted(map(str, map(tuple, out)))


def sample(spark, rows, target):
    docs = spark.createDataFrame([(*r, "clash", 3, 4) for r in rows], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    return sorted(str(tuple(r)) for r in resampling.resample(docs, benchmark).collect())


def test_draws_match_a_count_of_every_feature(spark):
    rng = random.Random(1)
    words = ["Alpha", "beta", "GAMMA", "été", "x1", "ß", "delta", "of", "the"]
    line = lambda n: rng.choice([" ", ", ", "\t"]).join(rng.choices(words, k=n))
    shared = [line(12) for _ in range(5)]
    rows = [(i, "\n".join([line(rng.randint(0, 30)), *rng.choices(shared, k=i % 4), "", " . ", line(3)])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, " -- \n!"), (104, "one"), (105, line(40_000)), (106, rows[5][1]), rows[7], rows[7], (7, line(40)), (None, line(50))]
    target = [line(30), shared[0], None, "", "The of\nbeta"]
    assert sample(spark, rows, target) == expected(rows, target)
    assert sample(spark, rows, []) == expected(rows, [])


def test_no_documents(spark):
    assert sample(spark, [], ["some text"]) == []

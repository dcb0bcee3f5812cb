"""Rule counts against a plain count, and verdicts on made-up prose and junk."""

import random
import re
from collections import Counter

import pytest

from starlens.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, n long, code int, class_share string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COMMON = ["the", "of", "and", "to", "in"]


def prose(seed, n, common=COMMON):
    rng = random.Random(seed)
    words = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefghilmnorstu", k=6)) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n, 12))


def counted(text):
    words = WORDS.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


@pytest.fixture(scope="module")
def texts():
    good = {i: prose(i, 60 + 40 * (i % 9)) for i in range(80)}
    odd = {100: None, 101: "", 102: " \n\t\v", 103: "one", 104: "a a a a", 105: "é ß x y " * 30, 106: "x y z\n\nx y z\n x y z", 107: prose(1, 60_000)}
    junk = {200: re.sub(r"(\w+)", r"\1$%&", prose(200, 200)), 201: prose(201, 300).upper(), 202: prose(202, 300, ["qq", "xx"]), 203: prose(203, 20) * 9}
    return good | odd | junk


def test_counts_and_verdicts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", 1, 2, "clash") for i, t in texts.items()] + [(300, prose(300, 90), None, 0, 0, "")], SCHEMA)
    got = {r.doc_id: r for r in quality_rules.judge_rules(docs.union(docs.where("doc_id = 7")).repartition(4)).collect()}
    for i, text in texts.items():
        counts = counted(text)
        assert tuple(got[i][name] for name in quality_rules.COUNTS) == counts, i
        assert got[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    kept = {i for i in got if got[i].kept}
    assert kept == {*range(80), 107, 300}


def test_no_documents(spark):
    assert quality_rules.judge_rules(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_many_different_words_do_not_overflow():
    words = [str(i).encode() for i in range(3_000_000)] + [b"1", b"2", b"3"]
    import numpy as np

    assert quality_rules.repeated_words(words, np.zeros(len(words), np.int64), 1).tolist() == [6]

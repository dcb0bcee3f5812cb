"""Manifest of a dataset against a tree built in plain Python, on made-up rows."""

import hashlib
from collections import defaultdict

import pytest

from starlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, digest string, pos long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root, and for every leaf its path as digests before and after it."""
    paths, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for at, (_, leaves) in enumerate(run):
                for i in leaves:
                    paths[i].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
        level = [(digest(*(d for d, _ in run)), [i for _, leaves in run for i in leaves]) for run in runs]
    return level[0][0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
    trees = [tree([leaf(r[:5]) for r in sources[name]]) for name in names]
    root, above = tree([t[0] for t in trees])
    for name, (subroot, paths), end in zip(names, trees, above):
        for row, path in zip(sources[name], paths):
            path = path + end
            folded = leaf((*row[:4], row[5]))
            for before, after in path:
                folded = digest(*before, folded, *after)
            siblings = digest(*(d for before, after in path for d in before + after))
            yield row[0], leaf(row[:5]), subroot, root, siblings, folded, folded == root


def same(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 5) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in manifest.check_received(docs, "received").collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_proofs_with_nulls_repeats_and_names_beyond_ascii(spark):
    texts = ["a\nb", "", None, "é:1", "x" * 5000]
    rows = [(i, [None, "", "é", "z", "Z"][i % 5], None if i % 7 == 0 else "en", i, texts[i % 5], texts[i % 4]) for i in range(60)]
    same(spark, rows + [rows[3], rows[3], (None, "z", None, None, None, None), (None, None, None, None, "t", "t"), (99, "alone", "en", 1, "t", "u")])


@pytest.mark.parametrize("n", [1, manifest.BLOCK, manifest.BLOCK + 1, 2 * manifest.BLOCK + 5])
def test_sources_of_one_or_several_blocks(spark, n):
    same(spark, [(i, "hot", "en", 1, str(i), str(i // 2 * 2)) for i in range(n)])


def test_no_documents(spark):
    assert manifest.check_received(spark.createDataFrame([], SCHEMA), "received").isEmpty()

"""Keep documents whose characters and common words are spread as their language spreads them.

A language's reference is counted over all its documents that pass a few plain
rules: how often each class of characters occurs, and how often each of its
commonest words. A document is kept if the Jensen-Shannon distance of both its
histograms to the reference is small. Common words are told apart by hash bin,
so a language's counts have a fixed size however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.text import Words, blocks, utf8, words
from starlens.operators.joins import stored_small

MIN_WORDS = 50
MOST_REPEATED = 0.5
MOST_SYMBOLS = 0.1
MIN_COMMON_WORDS = 80
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.45
COMMON_WORDS = 48
WINDOW = 3

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
_FOLLOWING = bytes(range(128, 192))  # the bytes of a longer character after its first
_BINS = 4096
_LANGUAGES_AT_ONCE = 64
_SMALL_REFERENCES = 20_000

# Classes of characters: lower-case letters, capitals, digits, characters beyond ASCII, blanks,
# marks of ordinary sentences, all other signs. Following bytes count with their character.
_CLASSES = 7
_CLASS = np.full(256, 6)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:], _CLASS[list(BLANKS)], _CLASS[list(b".,;:?'\"()-")] = range(6)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(parts: list[bytes], row: np.ndarray, rows: int, window: int = WINDOW) -> np.ndarray:
    """How many words of each of ``rows`` texts lie in a run of ``window`` words that its text has twice or more.

    ``parts`` holds the words of all texts in order, ``row`` the text of each.
    """
    if len(parts) < window:
        return np.zeros(rows, np.int64)
    number = {word: i for i, word in enumerate(dict.fromkeys(parts))}
    ids = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts))
    starts = len(parts) - window + 1
    run, different = row[:starts], rows
    for i in range(window):
        if different * len(number) >= 2**63:
            run, different = np.unique(run, return_inverse=True)[1], starts
        run, different = run * len(number) + ids[i : starts + i], different * len(number)
    whole = np.flatnonzero(row[:starts] == row[window - 1 :])
    _, run, count = np.unique(run[whole], return_inverse=True, return_counts=True)
    again = np.zeros(len(parts), bool)
    for i in range(window):
        again[whole[count[run] > 1] + i] = True
    return np.bincount(row[again], minlength=rows)


def rule_counts(texts: list[bytes]) -> np.ndarray:
    """A row of :data:`COUNTS` for each text in UTF-8.

    Words are separated by ASCII white space. Counted are words, their
    characters, symbols, lines with a word that equal an earlier line, and
    words in repeated runs.
    """
    parts = [text.split() for text in texts]
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_words = list(map(len, parts))
    return np.array(
        [
            n_words,
            [len(text.translate(None, BLANKS + _FOLLOWING)) for text in texts],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [len(x) - len(set(x)) for x in lines],
            repeated_words(list(chain.from_iterable(parts)), np.repeat(np.arange(len(texts)), n_words), len(texts)),
        ],
        np.int64,
    ).T


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Whether texts with these :data:`COUNTS` are too short or repeat most of their words."""
    return (counts[:, 0] < MIN_WORDS) | (counts[:, 4] > MOST_REPEATED * counts[:, 0])


def _counted(batch: pa.RecordBatch) -> np.ndarray:
    return rule_counts(batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist())


def _histograms(data: np.ndarray, offsets: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character, marked with its row, and every word's bin."""
    first = (data < 128) | (data >= 192)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[first]
    return rows * _CLASSES + _CLASS[data[first]], (found.hash % np.uint64(_BINS)).astype(np.int64)


def _reference_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's characters by class and words by bin, over the texts that pass the plain rules and hold few symbols."""
    sums: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, total in sums.items():
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code), pa.string()), pa.array(code.astype(np.int32)), pa.array(total[code])], ["lang", "code", "n"])
        sums.clear()

    for batch in blocks(batches, "text"):
        counts = _counted(batch)
        good = ~base_failed(counts) & (counts[:, 2] <= MOST_SYMBOLS * counts[:, 0])
        data, offsets = utf8(batch.column("text"))
        found = words(data, offsets)
        classes, bins = _histograms(data, offsets, found)
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in set(langs[good]):
            own = good & (langs == lang)
            total = sums.setdefault(lang, np.zeros(_CLASSES + _BINS, np.int64))
            total[:_CLASSES] += np.bincount(classes, minlength=_CLASSES * len(own)).reshape(-1, _CLASSES)[own].sum(0)
            total[_CLASSES:] += np.bincount(bins[own[found.row]], minlength=_BINS)
        if len(sums) > _LANGUAGES_AT_ONCE:
            yield from flush()
    yield from flush()


def references(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """Each language's share of characters by class and of its commonest words.

    ``docs`` has ``lang`` and ``text``. Returns ``lang``, ``class_share`` and
    ``common``, the bins of the ``common_words`` commonest words with their
    shares of all words.
    """
    counts = docs.select("lang", "text").mapInArrow(_reference_counts, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    is_class = F.col("code") < _CLASSES
    n_class, n_word = F.when(is_class, F.col("n")), F.when(~is_class, F.col("n"))
    # At most one entry for each class and bin of a language meets here.
    tables = counts.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.when(is_class, F.struct("code", "n")))).alias("classes"),
        F.sort_array(F.collect_list(F.when(~is_class, F.struct("n", (F.col("code") - _CLASSES).alias("bin")))), False).alias("words"),
        F.sum(n_class).alias("characters"),
        F.sum(n_word).alias("all_words"),
    )
    by_class = [F.coalesce(F.try_element_at("classes", F.lit(i)) / F.col("characters"), F.lit(0.0)) for i in range(_CLASSES)]
    common = F.transform(F.slice("words", 1, common_words), lambda x: F.struct(x["bin"].alias("bin"), (x["n"] / F.col("all_words")).alias("share")))
    return tables.select("lang", F.array(*by_class).alias("class_share"), common.alias("common"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row of ``p`` to the same row of ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.maximum(bits.sum(-1) / 2, 0))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and distances of every text; a distance is null without a reference or enough words."""
    for batch in blocks(batches, "text"):
        counts = _counted(batch)
        data, offsets = utf8(batch.column("text"))
        found = words(data, offsets)
        classes, bins = _histograms(data, offsets, found)
        n = batch.num_rows
        characters = np.bincount(classes, minlength=n * _CLASSES).reshape(-1, _CLASSES)
        n_found = np.bincount(found.row, minlength=n)
        ends = np.cumsum(n_found)
        by_class, by_word = np.full(n, np.nan), np.full(n, np.nan)
        lists = {}
        for row, (lang, share, common) in enumerate(zip(*(batch.column(c) for c in ("lang", "class_share", "common")))):
            if not share.is_valid or not characters[row].any():
                continue
            key = lang.as_py()
            if key not in lists:
                pairs = common.as_py()
                place = np.full(_BINS, len(pairs))
                place[[x["bin"] for x in pairs]] = np.arange(len(pairs))
                known = np.array([x["share"] for x in pairs])
                lists[key] = np.array(share.as_py()), place, np.append(known, max(0, 1 - known.sum()))
            share, place, known = lists[key]
            by_class[row] = distance(characters[row] / characters[row].sum(), share)
            if n_found[row] >= MIN_COMMON_WORDS:
                own = np.bincount(place[bins[ends[row] - n_found[row] : ends[row]]], minlength=len(known))
                by_word[row] = distance(own / n_found[row], known)
        columns = [pa.array(x, mask=np.isnan(x)) for x in (by_class, by_word)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(base_failed(counts)), *columns],
            ["doc_id", *COUNTS, "base_failed", "character_distance", "word_distance"],
        )


def judge_rules(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Every document's counts, its distances to its language and whether to keep it.

    Returns ``doc_id``, the :data:`COUNTS`, ``base_failed`` (fewer than
    :data:`MIN_WORDS` words, or more than half of them in repeated runs),
    ``character_distance``, ``word_distance`` and ``kept``. A text with fewer
    than :data:`MIN_COMMON_WORDS` words is too short to compare its words and
    is judged by its characters alone. Null and empty texts count zero words
    and fail. A null language is a language of its own. Where no text of a
    language passes the plain rules, none is kept. Repeated rows are
    returned each; an empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(lang, F.lit("")).alias("lang"), F.col(text).alias("text"))
    known = stored_small(references(docs), _SMALL_REFERENCES)
    schema = docs.select("doc_id").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("character_distance", "double").add("word_distance", "double")
    near = (F.col("character_distance") <= max_character_distance) & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True))
    measured = docs.join(known, "lang", "left").select("doc_id", "lang", "text", "class_share", "common").mapInArrow(_measure, schema)
    return measured.withColumn("kept", F.coalesce(~F.col("base_failed") & near, F.lit(False)))

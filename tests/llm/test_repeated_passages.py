"""Removal of repeated passages against a plain scan. All texts are made up."""

import random

import pytest

from tidepool.llm import repeated_passages
from tidepool.llm.repeated_passages import WINDOW, repeated_phrases, without_repeats


def plain(rows):
    """(doc_id, kept text, words, removed) by looking up every window."""
    words = [(i, [w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w]) for i, t in rows]
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, w in words:
        for s in range(len(w) - WINDOW + 1):
            key = tuple(w[s:s + WINDOW])
            first[key] = min(first.get(key, (True, 0)), order(i))
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - WINDOW + 1):
            if first[tuple(w[s:s + WINDOW])] < order(i):
                gone.update(range(s, s + WINDOW))
        out.append((i, " ".join(x for n, x in enumerate(w) if n not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrstuvw")
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 90, 130, 400)]
    passages.append(["again"] * 120)
    rows = []
    for i in rng.sample(range(1000), 120):
        text = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            if rng.random() < 0.3:  # a piece of a passage
                part = part[rng.randint(0, 30):rng.randint(60, 200)]
            text += [word() for _ in range(rng.choice([0, 1, 5, 60]))] + part
        rows.append((i, rng.choice([" ", "\n ", "\t"]).join(text)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "short"), (None, rows[0][1]), (None, rows[1][1]),
             rows[3], (rows[4][0], rows[5][1]), (2004, "é x " * 70), (2005, "é x " * 55)]
    return rows


@pytest.mark.parametrize("seed, text_bytes", [(1, 2 << 20), (2, 900)])
def test_words_left_equal_a_plain_scan(spark, monkeypatch, seed, text_bytes):
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES", text_bytes)
    rows = made_up_rows(seed)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, copy string").repartition(5)
    got = sorted((tuple(r) for r in without_repeats(df).collect()), key=str)
    assert got == plain(rows)


def test_a_copied_passage_is_one_phrase(spark):
    passage = [f"w{i}" for i in range(500)]
    rows = [(1, " ".join(["x", *passage])), (5, " ".join(["y"] * 7 + passage + ["z"]))]
    got = repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).drop("copy").collect()
    assert [tuple(r) for r in got] == [(5, 7, 500 - WINDOW + 1, 1, 1)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

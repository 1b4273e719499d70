"""Repeated passages are found as by comparing all strings of 50 bytes.  All texts are made up for the tests."""

import hashlib
import random

import pytest

from blotter.llm.repeated_passages import SURROUNDINGS, remove_repeats

TEXT = "doc_id long, text string"


def plainly(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        if key is not None:
            for k in range(len(data) - 49):
                string = data[k : k + 50]
                first[string] = min(first.get(string, key), key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if key is not None and first[data[k : k + 50]] < key:
                gone[k : k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((key, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def found(spark, rows, surroundings=SURROUNDINGS):
    docs = spark.createDataFrame(rows, TEXT).selectExpr("*", "1 as version", "'a' as runs", "2 as prefix", "3 as n_bytes")
    return sorted((tuple(r) for r in remove_repeats(docs, surroundings).collect()), key=repr)


@pytest.mark.parametrize("surroundings", [SURROUNDINGS, 3])
def test_shared_and_edited_passages(spark, surroundings):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["é", "漢字", "  ", "\n"]

    def prose(n):
        return " ".join(pick.choice(words) for _ in range(n))

    shared = [prose(pick.choice([8, 12, 14, 20, 80])) for _ in range(12)]
    rows = []
    for key in range(150):
        parts = [prose(pick.randrange(0, 30))]
        for _ in range(pick.randrange(0, 4)):
            passage = pick.choice(shared)
            cut = pick.randrange(0, 1 + len(passage) // 2)
            parts += [passage[cut:] if pick.random() < 0.5 else passage[: len(passage) - cut], prose(pick.randrange(0, 10))]
        rows.append((key, pick.choice(["", " "]).join(parts)))
    pick.shuffle(rows)
    got = found(spark, rows, surroundings)
    assert got == plainly(rows)
    assert sum(r[2] > 0 for r in got) > 50


def test_odd_rows(spark):
    line = "this passage of somewhat over fifty bytes stands in several rows"
    rows = [(3, line), (3, line), (3, "x" + line + "y"), (1, None), (None, line), (None, line), (2, ""), (4, "a" * 3_000), (5, "b" + "a" * 70),
            (6, line[:49]), (7, line[:50]), (8, line[1:] + line[:-1]), (9, "\0" * 60), (10, "\0" * 200), (-1, "é" * 25), (11, "zé" + "é" * 25)]
    assert found(spark, rows) == plainly(rows)
    assert found(spark, []) == []


def test_copies_of_a_very_long_text(spark):
    text = " ".join(str(k * k) for k in range(300_000))
    rows = [(1, text), (2, text), (3, text[1_000_000:1_000_040]), (4, "0" + text[-2_000_000:])]
    got = {r[0]: r for r in found(spark, rows)}
    empty = hashlib.sha256(b"").hexdigest()
    assert got[1][2] == got[3][2] == 0
    assert got[2][1:] == (len(text), len(text), 1, empty)
    assert got[4][2] == 2_000_000

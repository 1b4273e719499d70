"""Token alignment agrees with a plain walk over both token sequences.  All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.packing import pack_documents
from blotter.llm.token_alignment import align_tokens

TEXT = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]


def byte_values():
    """Characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def plainly(rows):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    values = byte_values()

    def bytes_of_a(k):
        return bytes(values[c] for c in a.id_to_token(k))

    def bytes_of_b(k):
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    linked, out = [], []
    for key, text in rows:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        data = [[bytes_of_a(k) for k in ids[0]], [bytes_of_b(k) for k in ids[1]]]
        if not text or any(b"".join(d) != (" " + text).encode() for d in data):
            ids = data = [[], []]
        ends = []
        for d in data:
            at, own = 0, []
            for token in d:
                at += len(token)
                own.append(at)
            ends.append(own)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        last = 0
        groups = []
        for cut in cuts:
            groups.append("|".join(",".join(str(k) for k, e in zip(ids[s], ends[s]) if last < e <= cut) for s in (0, 1)))
            last = cut
        place = [dict(zip(e, i)) for e, i in zip(ends, ids)]
        linked.append([(place[0][c], place[1][c]) for c in cuts])
        out.append((key, len(ids[0]), len(ids[1]), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else ""))
    count = Counter(pair for links in linked for pair in links)
    most = Counter()
    for (x, y), n in count.items():
        most[y] = max(most[y], n)
    return sorted((*row, len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
                  for row, links in zip(out, linked))


ODD = ["", "x", " ", "  two  spaces ", "tab\there\n\n  and\r\n lines", "a\x1c!\x1d b\x85c　d", "literal ▁ mark", "<s> and <0x41> <|endoftext|>",
       "日本語のテキスト と 漢字", "emoji 👩‍👩‍👧 and é é", "\0 nul", "don't we'll 1234567 !!!???", "word" * 40, "﻿mark", "ﬁ ligature \xa0 x"]


def test_alignment_equals_a_plain_walk(spark, medium_dir):
    texts = [r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("text").limit(40).collect()]
    rows = list(enumerate(ODD + texts)) + [(-1, None)]
    docs = spark.createDataFrame(rows, TEXT).selectExpr("*", "1 as pairs", "2 as n_a").repartition(3)
    got = sorted(map(tuple, align_tokens(docs).collect()))
    want = plainly(rows)
    for x, y in zip(got, want):
        assert x == y, rows[x[0]][1]
    assert len(got) == len(want)


def test_very_long_runs(spark):
    long = {1: " " * 1_000_000, 2: "\n" * 1_000_000, 3: "ab" * 300_000}
    docs = spark.createDataFrame(list(long.items()), TEXT)
    got = {r.doc_id: r for r in align_tokens(docs).collect()}
    assert all(r.n_a and r.n_b and r.n_groups for r in got.values())
    pieces = pack_documents(docs).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(pieces) == 3 and all(r[1] == r[2] for r in pieces)
    assert align_tokens(spark.createDataFrame([], TEXT)).collect() == []

"""Align the tokens of two tokenizers over the same texts, for transfer between their models.

Both cut the same bytes.  For each batch, an as-of join keyed by document
gives each token of one side the other side's token that covers its start, in
both directions; together these are all overlaps.  Overlaps that end together
are links, and cut both sequences into groups of equal bytes.  Then each
link's pair of ids is counted over all documents.

Of two tokens that end together, the shorter one's bytes end the longer one's.
So there are at most as many different pairs as the vocabularies have bytes,
about a million, whatever the number of documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.packing import plain_encoder, tokenizer_files
from blotter.llm.words import slices
from blotter.session import store_rows
from blotter.sources.tables import read_input

class Side:
    """One tokenizer: its encoder, its tokens' bytes and lengths, and its ids as text."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        numbers = [str(k) for k in range(len(tokens))]
        # Before another token, at the end of its side of a group, at the end of a group, and at the end of all.
        self.labels = np.array([[(n + mark).encode() for n in numbers] for mark in (",", "|", ";", "")], dtype=object)

    def gives_back(self, ids: list[int], text: str) -> bool:
        """Whether the tokens' bytes are the text's."""
        return b"".join(map(self.tokens.__getitem__, ids)) == text.encode()


@lru_cache(maxsize=1)
def load_sides(definition: str, ranks: bytes, model: bytes) -> tuple[Side, Side]:
    """The byte-level tokenizer and the piece tokenizer."""
    from sentencepiece import SentencePieceProcessor

    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    first = Side(plain_encoder(definition, ranks), [tokens[k] for k in range(len(tokens))])

    pieces = SentencePieceProcessor(model_proto=model)
    texts = [pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]
    data = [bytes([int(text[3:5], 16)]) if pieces.is_byte(k) else text.replace("▁", " ").encode() for k, text in enumerate(texts)]
    return first, Side(lambda text: pieces.encode(text, num_threads=1), data)


def _tokens(side: Side, ids: list[list[int]]) -> pd.DataFrame:
    """All tokens of a batch, with the document each belongs to and its byte range over the batch."""
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=sum(map(len, ids)))
    end = np.cumsum(side.lengths[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(row) for row in ids]), "start": end - side.lengths[flat], "end": end, "id": flat})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both token tables of all pairs that share bytes."""
    keyed = [t[["doc", "start"]].assign(at=np.arange(len(t))) for t in (a, b)]
    covering_b = pd.merge_asof(keyed[0], keyed[1], on="start", by="doc", suffixes=("_a", "_b"))
    covering_a = pd.merge_asof(keyed[1], keyed[0], on="start", by="doc", suffixes=("_b", "_a"))
    later = a["start"].to_numpy()[covering_a["at_a"]] < covering_a["start"]  # equal starts are in the other direction
    return tuple(np.r_[covering_b[at].to_numpy(), covering_a.loc[later, at].to_numpy()] for at in ("at_a", "at_b"))


def _described(first: Side, second: Side, a: pd.DataFrame, b: pd.DataFrame, cuts: np.ndarray, docs: int) -> list[str]:
    """Digest of each document's groups, written as ids of both sides."""
    groups = [np.searchsorted(cuts, t["end"].to_numpy()) for t in (a, b)]
    sizes = [np.bincount(g, minlength=len(cuts)) for g in groups]
    before = [np.cumsum(s) - s for s in sizes]
    written = np.empty(len(a) + len(b), dtype=object)
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in groups)
    ends_text = np.diff(b["doc"].to_numpy(), append=-1) != 0
    written[np.arange(len(a)) + before[1][groups[0]]] = first.labels[last_a.astype(int), a["id"].to_numpy()]
    written[np.arange(len(b)) + (before[0] + sizes[0])[groups[1]]] = second.labels[
        np.where(ends_text, 3, 2 * last_b), b["id"].to_numpy()]
    bounds = np.searchsorted(a["doc"], np.arange(docs + 1)) + np.searchsorted(b["doc"], np.arange(docs + 1))
    return [hashlib.sha256(b"".join(written[x:y])).hexdigest() if y > x else "" for x, y in zip(bounds, bounds[1:])]


def _aligned(files):
    """Token and group counts of each document, its digest, and the id pairs of its links."""

    def run(batches):
        first, second = load_sides(*files.value)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids_a, ids_b = [], []
                for text in batch.column("text").to_pylist():
                    b = second.encode(text) if text else []  # which puts a space before the text itself
                    known = bool(b) and second.gives_back(b, " " + text)
                    ids_a.append(first.encode(" " + text) if known else [])
                    ids_b.append(b if known else [])
                a, b = _tokens(first, ids_a), _tokens(second, ids_b)
                at_a, at_b = overlaps(a, b)
                ends = a["end"].to_numpy()[at_a]
                together = ends == b["end"].to_numpy()[at_b]
                order = np.argsort(ends[together], kind="stable")
                at_a, at_b, ends = at_a[together][order], at_b[together][order], ends[together][order]
                cuts = ends[np.diff(ends, prepend=0) > 0]
                docs = np.arange(batch.num_rows + 1)
                links = np.searchsorted(a["doc"].to_numpy()[at_a], docs)
                pairs = a["id"].to_numpy()[at_a] * len(second.tokens) + b["id"].to_numpy()[at_b]
                bounds = np.r_[0, a["end"].to_numpy()][np.searchsorted(a["doc"], docs)]
                n_groups = np.diff(np.searchsorted(cuts, bounds, "right"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array([len(row) for row in ids], pa.int64()) for ids in (ids_a, ids_b)),
                     pa.array(n_groups, pa.int64()), pa.array(_described(first, second, a, b, cuts, batch.num_rows), pa.string()),
                     pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(pairs, pa.int64()))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return run


def _counted(batches):
    """How often a task's links hold each pair; there are few different ones."""
    pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for batch in batches:
        own, often = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
        pairs, place = np.unique(np.r_[pairs, own], return_inverse=True)
        counts = np.bincount(place, np.r_[counts, often], len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def _scored(table):
    """Sums over each document's links of what the whole corpus says about their pairs."""

    def run(batches):
        pairs, counts, best = table.value
        for batch in batches:
            links = batch.column("pairs")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            bounds = np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(x[at])][bounds]) for x in (best, counts)]
            kept = batch.select(["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(x, pa.int64()) for x in (np.diff(bounds), *sums))],
                names=[*kept.schema.names, "n_links", "n_best", "count_sum"])

    return run


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align both tokenizers' tokens of every text, and count over all documents which ids go together.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts
    are read as if a space stood before them, and special tokens in them are
    plain text.  Returns one row per row: ``doc_id``, tokens of the byte-level
    (``n_a``) and the piece tokenizer (``n_b``), ``n_groups``,
    ``groups_sha256`` over the groups' ids (as in ``1,2|3;4|5``), ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its piece, ties
    included) and ``count_sum`` (their pairs' frequencies added up).  Texts
    that are null, empty, or that the tokens don't give back byte by byte have
    no tokens: zeros and an empty digest.  Rows that repeat an id count each.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR; only the
    driver reads it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, groups_sha256 string"
    aligned = store_rows(docs.select("doc_id", "text").mapInArrow(
        _aligned(context.broadcast((*tokenizer_files(folder), model))), f"doc_id {kind}, {counts}, pairs array<long>"))
    often = (aligned.select("pairs").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .orderBy("pair").toPandas())
    pieces = _vocabulary_size(model)
    most = often.groupby(often["pair"] % pieces)["n"].transform("max")
    table = context.broadcast((often["pair"].to_numpy(np.int64), often["n"].to_numpy(np.int64), (often["n"] == most).to_numpy(np.int64)))
    return aligned.mapInArrow(_scored(table), f"doc_id {kind}, {counts}, n_links long, n_best long, count_sum long")


def _vocabulary_size(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents."""
    return align_tokens(read_input(spark, data_dir, "documents"))

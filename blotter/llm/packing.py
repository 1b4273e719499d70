"""Pack tokenised documents into training sequences of several context sizes.

Whole windows of the longest context are cut from long documents first.
Each rest goes to the tier of the smallest context that holds it.  A tier's
sequence starts with one of its pieces, and its gap is filled with the
best-fitting pieces of shorter tiers; the last of them is cut where the
sequence ends.  So every sequence is full, and few documents are cut.
Sequences are then dealt into step groups of equal token count whose
attention costs are balanced.

Each task packs what it reads, holding a bounded pool of pieces, so packing
needs no shuffle and its padding is at most one sequence per task.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.words import slices
from blotter.sources.tables import read_input

#: How the byte-level vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 20
COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "context long, step_group long")


#: White space of this length in one run is more than the fast encoder's pattern can take.
_LONG_SPACE = re.compile(r"\s{4096}")


@lru_cache(maxsize=1)
def plain_encoder(definition: str, ranks: bytes):
    """An encoder with the ids of a tokenizer definition, given its rank table too; special tokens are plain text.

    It merges bytes several times faster than the library that the definition
    is for, which only takes texts with very long runs of white space.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    patient = []

    def encode(text: str) -> list[int]:
        if not _LONG_SPACE.search(text):
            return core.encode_ordinary(text)
        if not patient:
            from tokenizers import Tokenizer

            patient.append(Tokenizer.from_str(definition))
            patient[0].encode_special_tokens = True
        return patient[0].encode(text, add_special_tokens=False).ids

    return encode


@lru_cache(maxsize=1)
def load_tokenizer(definition: str, ranks: bytes):
    """An encoder with all ids of a tokenizer definition, those of special tokens in the text included."""
    plain = plain_encoder(definition, ranks)
    special = {x["content"]: x["id"] for x in json.loads(definition)["added_tokens"]}

    def encode(text: str) -> list[int]:
        for token, number in special.items():
            if token in text:
                ids: list[int] = []
                for k, part in enumerate(text.split(token)):
                    ids += [number] * (k > 0) + encode(part)
                return ids
        return plain(text)

    return encode


def tokenizer_files(folder: str) -> tuple[str, bytes]:
    """Definition and rank table of the 50k byte-level vocabulary in a folder of tokenizer files."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return definition, file.read()


class Piece:
    """A run of one document's tokens."""

    __slots__ = ("row", "ids", "start", "stop")

    def __init__(self, row, ids: np.ndarray, start: int, stop: int):
        self.row, self.ids, self.start, self.stop = row, ids, start, stop

    def __len__(self) -> int:
        return self.stop - self.start


class Pool:
    """Pieces that wait for a sequence, by length."""

    def __init__(self):
        self.pieces: list[Piece] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        bisect.insort(self.pieces, piece, key=len)
        self.tokens += len(piece)

    def take(self, at: int) -> Piece:
        piece = self.pieces.pop(at)
        self.tokens -= len(piece)
        return piece

    def fill(self, context: int) -> list[Piece]:
        """One full sequence: the longest piece that fits, then the best fit for each gap, the last piece cut."""
        sequence, gap = [], context
        while gap:
            at = bisect.bisect_right(self.pieces, gap, key=len)
            if at:
                piece = self.take(at - 1)
            else:
                whole = self.take(0)
                piece = Piece(whole.row, whole.ids, whole.start, whole.start + gap)
                self.add(Piece(whole.row, whole.ids, piece.stop, whole.stop))
            sequence.append(piece)
            gap -= len(piece)
        return sequence

    def drain(self, contexts: list[int], least: int) -> list[tuple[int, list[Piece]]]:
        """Full sequences, from the longest tier to the shortest, until fewer than ``least`` tokens are left."""
        out = []
        while self.tokens >= least:
            longest = len(self.pieces[-1])
            tier = next(c for c in contexts if c >= min(longest, contexts[-1]))
            while tier > self.tokens:
                tier //= 2
            out.append((tier, self.fill(tier)))
        return out


def _step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int, first: int) -> tuple[list[int], int]:
    """Deal the sequences of each context into groups of ``step_tokens``, the costliest first, to and fro."""
    groups = [0] * len(sequences)
    for context in sorted({c for c, _ in sequences}):
        own = sorted((k for k, (c, _) in enumerate(sequences) if c == context),
                     key=lambda k: -sum(len(p) ** 2 for p in sequences[k][1]))
        n = -(-len(own) * context // step_tokens)
        for place, k in enumerate(own):
            lap, at = divmod(place, n)
            groups[k] = first + (n - 1 - at if lap % 2 else at)
        first += n
    return groups, first


def _pack(contexts: list[int], step_tokens: int, files):
    def run(batches):
        encode = load_tokenizer(*files.value)
        base = TaskContext.get().partitionId() << 32
        pool, done, next_id, next_group = Pool(), [], base, base
        longest = contexts[-1]

        def rows():
            nonlocal done, next_id, next_group
            groups, next_group = _step_groups(done, step_tokens, next_group)
            out = []
            for group, (context, sequence) in zip(groups, done):
                offset = 0
                for p in sequence:
                    out.append((p.row, p.start, len(p), zlib.crc32(p.ids[p.start : p.stop].tobytes()), len(p.ids), next_id, offset, context, group))
                    offset += len(p)
                next_id += 1
            done = []
            columns = list(zip(*out)) or [()] * 9
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                              names=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])

        id_type, waiting = None, 0
        for whole in batches:
            id_type = whole.column("doc_id").type
            for batch in slices(whole, "text"):
                for row, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = encode(text.as_py() or "")
                    ids.append(END_OF_DOCUMENT)
                    ids = np.array(ids, dtype="<u4")
                    cut = len(ids) - len(ids) % longest
                    done += [(longest, [Piece(row, ids, k, k + longest)]) for k in range(0, cut, longest)]
                    if cut < len(ids):
                        pool.add(Piece(row, ids, cut, len(ids)))
                    waiting += len(ids)
                    if waiting >= POOL_TOKENS:
                        done += pool.drain(contexts, longest)
                        yield rows()
                        waiting = pool.tokens
        if id_type is not None:
            done += pool.drain(contexts, contexts[0])
            if pool.tokens:
                done.append((longest, [pool.take(len(pool.pieces) - 1) for _ in range(len(pool.pieces))]))
            yield rows()

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, context: int = 2048, shortest: int = 64,
                   step_tokens: int = 1 << 16) -> DataFrame:
    """Pack every token of every document into sequences of at most ``context`` tokens.

    Contexts are the powers of two from ``shortest`` to ``context``.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each piece: ``doc_id``, ``start`` in its document,
    ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context``
    (the sequence's size; only a task's last sequence may fall short of it)
    and ``step_group``.  A document's last id is END_OF_DOCUMENT; a null or
    empty text has only that.  Rows that repeat an id are packed each by
    itself.  ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR;
    only the driver reads it.
    """
    files = docs.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    contexts = [shortest]
    while contexts[-1] < context:
        contexts.append(contexts[-1] * 2)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_pack(contexts, step_tokens, files), f"doc_id {id_type}, {COLUMNS}")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens."""
    return pack_documents(read_input(spark, data_dir, "documents"))

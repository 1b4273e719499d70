"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

A pattern is a run of words of an item.  All patterns of one length are
searched together over the hashed words of a text.  The last two words of a
window of pattern length form a block, and a table gives for each block how
far the window can move on without missing any pattern; most positions are
never looked at.  Where the table allows no move, the block's bucket names
the patterns that end with it, and comparing all their words confirms them.

Texts are cut into lanes that advance together, one table lookup per step
for all lanes, so the search runs in NumPy at the speed of the tables.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import ALPHANUMERIC, mix, slices, word_hashes
from blotter.sources.tables import read_input

#: Bits of the shift tables.
TABLE_BITS = 18
#: Window ends that one lane covers.
LANE = 64
#: Most words of benchmark text that one search holds in memory; a larger benchmark is searched in parts.
WORDS_PER_SEARCH = 2_000_000


class Patterns:
    """All distinct word runs of one length, with their shift table and suffix buckets."""

    def __init__(self, runs: np.ndarray, owners: list[np.ndarray]):
        """``runs`` has a pattern in each row; ``owners`` the numbers of the items that hold it."""
        self.length = runs.shape[1]
        blocks = np.stack([self._blocks(runs, end) for end in range(min(2, self.length), self.length + 1)])
        self.shifts = np.full(1 << TABLE_BITS, blocks.shape[0], dtype=np.int32)
        for k, column in enumerate(blocks):
            np.minimum.at(self.shifts, self._slot(column), blocks.shape[0] - 1 - k)
        order = np.argsort(blocks[-1], kind="stable")
        self.suffixes, self.runs = blocks[-1][order], runs[order]
        self.owners = [owners[k] for k in order]

    def _blocks(self, words: np.ndarray, end: int) -> np.ndarray:
        """The block that ends before column ``end``."""
        return self.block(words[:, end - 1], words[:, end - 2] if self.length > 1 else None)

    @staticmethod
    def block(last: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        return last if before is None else mix(last + before * np.uint64(3))

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends (exclusive) and pattern numbers of all occurrences within single texts.

        ``starts`` holds the index of each text's first word and the total.
        """
        first = starts[:-1] + self.length
        sizes = np.maximum(starts[1:] - first + 1, 0)
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(sizes)), lanes)
        at = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
        stop = np.minimum(at + LANE, starts[1:][text] + 1)
        ends = []
        while len(at):
            blocks = self.block(words[at - 1], words[at - 2] if self.length > 1 else None)
            move = self.shifts[self._slot(blocks)]
            ends.append(at[move == 0])
            at = at + np.maximum(move, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        end = np.concatenate(ends) if ends else np.empty(0, dtype=np.int64)
        blocks = self.block(words[end - 1], words[end - 2] if self.length > 1 else None)
        low, high = (np.searchsorted(self.suffixes, blocks, side) for side in ("left", "right"))
        found_end, found = [], []
        while len(end):
            inside = low < high
            end, low, high = end[inside], low[inside], high[inside]
            same = (self.runs[low] == words[end[:, None] + np.arange(-self.length, 0)]).all(axis=1)
            found_end.append(end[same])
            found.append(low[same])
            low = low + 1
        if not found:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        return np.concatenate(found_end), np.concatenate(found)


def compile_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Patterns of the items' texts, one search for each length that occurs."""
    words, starts = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict[int, dict[bytes, set[int]]] = {}
    for item in range(len(texts)):
        own = words[starts[item] : starts[item + 1]]
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            by_length.setdefault(n, {}).setdefault(own[k : k + n].tobytes(), set()).add(item)
    return [Patterns(np.frombuffer(b"".join(runs), dtype=np.uint64).reshape(-1, n), [np.array(sorted(x)) for x in runs.values()])
            for n, runs in by_length.items()]


def _search(batch: pa.RecordBatch, searches: list[Patterns], ids: list[list[str]]) -> pa.RecordBatch:
    """Add the occurrences of one part of the benchmark to what earlier parts found.

    Sets each text's words and extends the spans of words inside occurrences
    and the items that occur.
    """
    words, starts = word_hashes(batch.column("text"), ALPHANUMERIC)
    begins, ends, items = (batch.column(name).to_pylist() for name in ("begins", "ends", "items"))
    for search in searches:
        for end, pattern in zip(*(x.tolist() for x in search.search(words, starts))):
            row = int(np.searchsorted(starts, end, "left")) - 1
            ends[row].append(end - int(starts[row]))
            begins[row].append(end - int(starts[row]) - search.length)
            items[row].extend(ids[k][0] for k in search.owners[pattern] if ids[k])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(starts), pa.int64()), pa.array(begins, pa.list_(pa.int64())),
         pa.array(ends, pa.list_(pa.int64())), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
        names=["doc_id", "text", "n_words", "begins", "ends", "items"])


def _covered(begins: list[int], ends: list[int]) -> int:
    """Number of words in the union of the spans."""
    total = upto = 0
    for begin, end in sorted(zip(begins, ends)):
        total += max(0, end - max(begin, upto))
        upto = max(upto, end)
    return total


def _report(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Turn spans and items into counts and the digest of the items."""
    hits = [_covered(b, e) for b, e in zip(batch.column("begins").to_pylist(), batch.column("ends").to_pylist())]
    items = batch.column("items").to_pylist()
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()), pa.array(map(len, items), pa.int64()),
         pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
         pa.array([h > 0 for h in hits], pa.bool_()), batch.column("items")],
        names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])


def _pass_over(items, finish: bool):
    """Search for one broadcast part; the last part's pass reports and drops the texts."""
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found = _search(batch, *items.value)
                yield _report(found) if finish else found

    return run


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of bounded text; almost always one."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + chars // (2 * WORDS_PER_SEARCH)
    return [benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k) for k in range(n)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Search every document for runs of ``window`` words of the benchmark's items.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z as a-z.  An item of fewer words is one run; one without words is
    never found.  ``docs`` has ``doc_id`` and ``text``, ``benchmark``
    ``item_id`` and ``text``; other columns are ignored.  Returns one row
    for each document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    occurrences), ``n_items``, ``items_sha256`` (digest of the comma-joined
    ids), ``contaminated`` and ``items`` (distinct ids as text, sorted).
    Null texts have no words.  Items that repeat an id count once; an item
    without an id marks words but isn't listed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast("array<long>")
    found = docs.select("doc_id", "text", nothing.alias("begins"), nothing.alias("ends"), F.array().cast("array<string>").alias("items"))
    parts = _parts(benchmark.select(F.col("item_id").cast("string"), "text"))
    for k, part in enumerate(parts):
        rows = part.filter("text is not null").collect()  # bounded by WORDS_PER_SEARCH
        ids = [[r.item_id] if r.item_id is not None else [] for r in rows]
        items = docs.sparkSession.sparkContext.broadcast((compile_patterns([r.text for r in rows], window), ids))
        finish = k == len(parts) - 1
        found = found.mapInArrow(_pass_over(items, finish), (
            f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>"
            if finish else
            f"doc_id {id_type}, text string, n_words long, begins array<long>, ends array<long>, items array<string>"))
    return found


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = find_contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.drop("items")

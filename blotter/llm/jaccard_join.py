"""Self-join of documents by the Jaccard similarity of their word n-grams.

Candidates come from a pigeonhole argument over a partition of the universe
of shingle hashes.  Two sets of at most ``h`` shingles with similarity of at
least ``p`` percent differ in at most ``d = 2h(100-p) // (100+p)`` shingles.
Cut the hash range into segments and give each segment a budget of zero
differences (index the subset of the set that falls into it) or one (index
the subset and every subset with one shingle left out).  When the budgets,
plus one for each segment, add up to ``d + 1``, a similar pair agrees on an
index entry in at least one segment.  Bands of sizes fix ``h``; a pair's
sizes lie in one band or two neighbouring ones, so each set is indexed under
its own band and the next.  Every candidate that matters is then verified on
the full sets.

Sets are named by a 64-bit hash of their content, so exact copies are one
set from the start and large groups of copies cost one row each.  Index
entries are many and few are shared, so they cross the network once, packed
by ranges of hashes, and only shared ones are stored.  Small sketches rule
out most candidates.  They say little about long texts, whose shingles are
counted by ranges next; only pairs with similar counts meet as whole sets.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import SPACED, mix, shingle_hashes, slices, word_hashes
from blotter.operators.components import connected_components
from blotter.session import store_rows
from blotter.sources.tables import read_input

#: Chance, for the cost estimate, that a shingle of one set is also in an unrelated set.
SHARED_SHINGLE_RATE = 0.05
#: Cost of comparing the sketches of two sets, as a part of that of shuffling an index entry.
PAIR_COST = 0.02
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 8
#: Their column names.
PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]
#: Ranges of hashes in which the shingles of a candidate are counted.
COUNTED_RANGES = 1024
#: Index entries that a task collects before it packs them.
ENTRIES_HELD = 1 << 21
#: Most bits (as a power of two) of the filter that picks the sets to verify; more only save time.
FILTER_BITS = 26
#: Of a set's shared entries, how many of the least tell where it has met another set before; more only save time.
ENTRIES_KNOWN = 8


def bands(percent: int):
    """Endless size bands (number, smallest size, largest size); similar sets are in one or in neighbours."""
    number, low = 0, 1
    while True:
        high = max(low, low * 100 // percent)
        yield number, low, high
        number, low = number + 1, high + 1


def allocation(high: int, percent: int, sets: int) -> tuple[int, int, int]:
    """Numbers of exact and of one-deletion segments with the least cost for sets of up to ``high`` shingles, and the spare budget.

    The cost is the number of index entries of ``sets`` sets plus the number
    of unrelated pairs expected to meet in one.  The spare budget is about
    what a set's empty segments take up, see ``Index.entries``.
    """
    needed = 2 * high * (100 - percent) // (100 + percent) + 1

    def plan(deleting: int) -> tuple[float, int, int, int]:
        exact = needed - 2 * deleting
        least = high * percent**2 / 10_000 / (exact + deleting)  # shingles of a segment in the smallest sets
        empty = (exact + 2 * deleting * (1 + least)) * math.exp(-least)
        spare = math.ceil(empty + 2 * math.sqrt(empty)) if needed > 1 else 0
        exact += spare
        size = high / (exact + deleting)

        def equal(mean: float) -> float:
            """Chance that unrelated sets have the same shingles, and some, in a segment of ``mean`` shingles."""
            inside = math.exp(-mean * (1 - SHARED_SHINGLE_RATE))
            return inside * (inside - math.exp(-mean))

        entries = sets * (exact + deleting * (1 + size))
        met = sets * sets * (exact * equal(size) + deleting * (1 + size) * equal(max(size - 1, 0)))
        return entries + PAIR_COST * met, exact, deleting, spare

    return min(plan(deleting) for deleting in range(needed // 2 + 1))[1:]


class Index:
    """Index entries of shingle sets for one similarity and corpus size."""

    def __init__(self, percent: int, sets: int):
        self.percent, self.sets = percent, sets
        self._bands = bands(percent)
        self._plans: list[tuple[int, int, int, int]] = []
        self._highs: list[int] = []

    def _reach(self, size: int) -> int:
        """Number of the band of ``size``; plans for it and the next are ready afterwards."""
        while len(self._highs) < 2 or self._highs[-2] < size:
            number, _, high = next(self._bands)
            self._highs.append(high)
            self._plans.append((number, *allocation(high, self.percent, self.sets)))
        return int(np.searchsorted(self._highs, size))

    def entries(self, shingles: np.ndarray) -> np.ndarray:
        """Entries of one set, given as ascending distinct hashes.

        Segments without shingles are alike in many unrelated sets.  The
        segments in which two similar sets agree have a joint budget above
        the spare one, so a set whose empty segments (or, with a deletion,
        those of one shingle) take up no more than that also agrees in
        another segment, and needs no entry for an empty subset.
        """
        if not len(shingles):
            return shingles
        own, out = self._reach(len(shingles)), []
        marks = mix(shingles + np.uint64(0x632BE59BD9B4E019))
        sums = np.zeros(len(marks) + 1, dtype=np.uint64)
        np.cumsum(marks, out=sums[1:])
        for number, exact, deleting, spare in self._plans[own : own + 2]:
            segments = exact + deleting
            if (exact, deleting) == (1, 0):
                continue  # only equal sets are similar, and those are one set already
            cuts = np.arange(segments + 1, dtype=np.float64) * (2.0**64 / segments)
            edges = np.searchsorted(shingles, cuts[1:-1].astype(np.uint64))
            edges = np.concatenate(([0], edges, [len(shingles)]))
            subsets = sums[edges[1:]] - sums[edges[:-1]]
            salts = mix(np.arange(segments, dtype=np.uint64) + np.uint64((number + 1) << 32))
            sizes = np.diff(edges)
            all_kept = np.count_nonzero(sizes[deleting:] == 0) + 2 * np.count_nonzero(sizes[:deleting] <= 1) > spare
            out.append(mix(subsets ^ salts)[all_kept | (sizes > 0)])
            if deleting:
                upto = edges[deleting]
                owner = np.repeat(np.arange(deleting), sizes[:deleting])
                out.append(mix((subsets[owner] - marks[:upto]) ^ salts[owner])[all_kept | (sizes[owner] > 1)])
        return np.unique(np.concatenate(out)) if out else shingles[:0]


def _set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    with np.errstate(over="ignore"):
        total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


@lru_cache(maxsize=2)
def _index(percent: int, sets: int) -> Index:
    return Index(percent, sets)


def _shingle_sets(batch: pa.RecordBatch, text: str, size: int):
    """The distinct shingles of each row's text."""
    words, starts = word_hashes(batch.column(text), SPACED)
    for k in range(batch.num_rows):
        yield shingle_hashes(words[starts[k] : starts[k + 1]], size)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a fixed number of hash values, whether the set has an odd number of shingles with it.

    Two sets' sketches differ in no more bits than the sets in shingles.
    """
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def range_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of a fixed number of ranges, 255 standing for more.

    Two sets' counts differ by no more in all than the sets in shingles, and
    unrelated sets' by more than similar ones may, up to some 25 shingles a range.
    """
    ranges = (shingles >> np.uint64(64 - COUNTED_RANGES.bit_length() + 1)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=COUNTED_RANGES), 255).astype(np.uint8).tobytes()


def _set_rows(size: int):
    """The number of shingles, the key and the parity sketch of each row's set."""
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                counts, keys, sketches = [], [], []
                for shingles in _shingle_sets(batch, "text", size):
                    counts.append(len(shingles))
                    keys.append(_set_key(shingles) if len(shingles) else None)
                    sketches.append(parity_sketch(shingles))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64())]
                    + [pa.array(column, pa.int64()) for column in np.array(sketches).T],
                    names=["doc_id", "n_shingles", "set_key", *PARITY])

    return run


def _packed(entries: list[np.ndarray], keys: list[int], bits: int) -> pa.RecordBatch:
    """One row for each of 2**bits ranges of entries: the upper halves of its entries, with their sets."""
    owners = np.repeat(np.array(keys, dtype=np.int64), [len(e) for e in entries])
    entries = np.concatenate(entries)
    ranges = (entries & np.uint64((1 << bits) - 1)).astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    numbers, starts = np.unique(ranges[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    halves = (entries[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers), pa.ListArray.from_arrays(offsets, pa.array(halves)), pa.ListArray.from_arrays(offsets, pa.array(owners[order]))],
        names=["range", "entries", "set_keys"])


def _entry_rows(size: int, percent: int, sets: int, bits: int):
    """Index entries of all sets; a set is indexed once in each task, however many copies it has."""
    def run(batches):
        index, seen, entries, keys, held = _index(percent, sets), set(), [], [], 0
        for whole in batches:
            for batch in slices(whole, "text"):
                for shingles in _shingle_sets(batch, "text", size):
                    key = _set_key(shingles) if len(shingles) else None
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    keys.append(key)
                    entries.append(index.entries(shingles))
                    held += len(entries[-1])
                    if held >= ENTRIES_HELD:
                        yield _packed(entries, keys, bits)
                        entries, keys, held = [], [], 0
        if held:
            yield _packed(entries, keys, bits)

    return run


def _wanted_sets(size: int, bits: int, wanted, counted: bool):
    """Shingles, or their counts by range, of the sets whose key passes the filter, once in each task."""
    def run(batches):
        passes, seen = wanted.value, set()
        for whole in batches:
            for batch in slices(whole, "text"):
                keys, sets = [], []
                for shingles in _shingle_sets(batch, "text", size):
                    key = _set_key(shingles) if len(shingles) else None
                    if key is None or key in seen:
                        continue
                    bit = key % (1 << bits)
                    if passes[bit >> 3] >> (bit & 7) & 1:
                        seen.add(key)
                        keys.append(key)
                        sets.append(range_counts(shingles) if counted else shingles.view(np.int64))
                if keys:
                    kind = pa.binary() if counted else pa.list_(pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, kind)], names=["set_key", "content"])

    return run


def _filter_of(keys: DataFrame, bits: int) -> bytes:
    """A bitmap of 2**bits bits, whatever the number of keys, with the bit of each key set."""
    at = F.pmod("set_key", F.lit(1 << bits)) + 1  # Spark numbers bits from one
    rows = (keys.select(at.alias("at"))
            .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")).collect())
    out = bytearray((1 << bits) // 8)
    for row in rows:
        out[(row.bucket - 1) * 4096 : row.bucket * 4096] = row.bitmap
    return bytes(out)


def _with_sets(pairs: DataFrame, docs: DataFrame, size: int, counted: bool = False) -> DataFrame:
    """The pairs (a, b) with their sets' shingles, or counts by range, as ``x`` and ``y``, computed anew from the texts."""
    keys = store_rows(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    bits = min(FILTER_BITS, max(16, (keys.count() * 16).bit_length()))
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_of(keys, bits))
    found = docs.select("text").mapInArrow(_wanted_sets(size, bits, wanted, counted), f"set_key long, content {'binary' if counted else 'array<long>'}")
    sets = store_rows(found.join(keys, "set_key", "left_semi").dropDuplicates(["set_key"]))
    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("content").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("content").alias("y")), "b"))


def _possible(x: str, y: str, percent: int):
    """Whether the sizes and sketches of the sets aliased ``x`` and ``y`` allow them to be similar."""
    differing = sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITY), F.lit(0))
    apart = F.greatest(differing, F.abs(F.col(f"{x}.n_shingles") - F.col(f"{y}.n_shingles")))
    return apart * (100 + percent) <= (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")) * (100 - percent)


def _counted_alike(percent: int):
    """Those pairs whose range counts ``x`` and ``y`` allow them to be similar, given their joint number of shingles."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in "xy")
                apart = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)
                alike = apart * (100 + percent) <= batch.column("both").to_numpy() * (100 - percent)
                yield batch.select(["a", "b"]).filter(pa.array(alike))

    return run


def _similar(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys whose whole sets are similar."""
    x, y = sketches.alias("x"), sketches.alias("y")
    likely = store_rows(pairs.join(x, F.col("a") == F.col("x.set_key")).join(y, F.col("b") == F.col("y.set_key"))
                        .filter(_possible("x", "y", percent)).select("a", "b", (F.col("x.n_shingles") + F.col("y.n_shingles")).alias("both")))
    if likely.isEmpty():
        return likely.select("a", "b")
    counted = _with_sets(likely, docs, size, counted=True).select("a", "b", "both", "x", "y")
    likely = store_rows(counted.mapInArrow(_counted_alike(percent), "a long, b long"))
    both = _with_sets(likely, docs, size).withColumn("common", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("common")
    return store_rows(both.filter(F.col("common") * 100 >= union * percent).select("a", "b"))


def _apart(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Those rows whose set isn't connected to their entry's pivot, with both components so far."""
    for column, name in (("set_key", "own"), ("pivot", "pivots")):
        part = parts.select(F.col("node").alias(column), F.col("component").alias(name))
        rows = rows.join(part, column, "left").withColumn(name, F.coalesce(name, column))
    return rows.filter("own != pivots")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("set_key").alias("a"), F.col("pivot").alias("b")).distinct()


def _neighbours(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of sets that follow each other in an entry, in an order of its own, and aren't connected yet."""
    rows = (shared.join(parts.select(F.col("node").alias("set_key"), F.col("component").alias("own")), "set_key", "left")
            .withColumn("own", F.coalesce("own", "set_key")))
    order = Window.partitionBy("entry").orderBy(F.xxhash64("entry", "set_key"), "set_key")
    rows = rows.select("set_key", "own", F.lag("set_key").over(order).alias("other"), F.lag("own").over(order).alias("others"))
    return rows.filter("own != others").select(F.greatest("set_key", "other").alias("a"), F.least("set_key", "other").alias("b")).distinct()


def pairs_left(shared: DataFrame, parts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share an entry, may be similar, aren't connected and weren't compared as set and pivot.

    Near copies share many entries.  A pair counts only in the least entry
    that both sets have among their first few, so it rarely appears twice.
    """
    apart = store_rows(_apart(shared, parts).select("entry", "set_key", F.lit(True).alias("apart")))
    known = shared.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("entry")), 1, ENTRIES_KNOWN).alias("known"))
    others = (shared.filter("set_key != pivot").select("entry", "set_key").join(apart.select("entry").distinct(), "entry", "left_semi")
              .join(apart, ["entry", "set_key"], "left").join(sketches, "set_key").join(known, "set_key")
              .join(parts.select(F.col("node").alias("set_key"), F.col("component").alias("own")), "set_key", "left")
              .withColumn("own", F.coalesce("own", "set_key")))
    x, y = others.filter("apart").alias("x"), others.alias("y")
    met = F.array_min(F.array_intersect("x.known", "y.known"))
    return (x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.own") != F.col("y.own")) & _possible("x", "y", percent)
                   & (F.col("y.apart").isNull() | (F.col("x.set_key") < F.col("y.set_key")))
                   & (F.coalesce(met, "x.entry") >= F.col("x.entry")))
            .select(F.greatest("x.set_key", "y.set_key").alias("a"), F.least("x.set_key", "y.set_key").alias("b")))


def shared_entries(docs: DataFrame, sets: int, size: int, percent: int) -> DataFrame:
    """Index entries that several sets have: ``entry``, ``set_key`` and ``pivot``, the entry's least set.

    Entries are told apart by 32 bits and their range, so now and then two
    count as one, which only adds candidates.  Near copies share most of their
    entries; those that the very same sets have are one entry from here on.
    """
    bits = max(10, (sets // 100_000).bit_length())
    packed = docs.select("text").mapInArrow(_entry_rows(size, percent, sets, bits), "range long, entries array<int>, set_keys array<long>")
    rows = (packed.repartition("range").select("range", F.explode(F.arrays_zip("entries", "set_keys")).alias("e"))
            .select("range", F.col("e.entries").alias("half"), F.col("e.set_keys").alias("set_key")))
    entry = Window.partitionBy("range", "half")
    shared = (rows.withColumn("pivot", F.min("set_key").over(entry)).withColumn("last", F.max("set_key").over(entry))
              .filter("pivot != last").dropDuplicates(["range", "half", "set_key"]))
    owners = F.bit_xor(F.xxhash64("set_key")).over(entry)
    return store_rows(shared.select(owners.alias("entry"), "set_key", "pivot").dropDuplicates(["entry", "set_key"]))


def link_similar_sets(docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect exactly the sets which similarity connects.

    ``sketches`` has ``set_key``, ``n_shingles`` and the parity sketch of
    each set.  The least set of an index entry is its pivot.  Each set is
    first compared with one pivot, which settles groups of near copies by
    one comparison per member; then with the pivots of all its entries that
    it isn't connected to yet, and with one neighbour in each, which joins
    most near copies that have no similar pivot.  What is apart from a pivot
    after that is compared with all others of the entry that aren't connected
    to it and whose sizes and sketches don't rule similarity out.
    """
    shared = shared_entries(docs, sketches.count(), size, percent)
    first = shared.filter("set_key != pivot").groupBy(F.col("set_key").alias("a")).agg(F.min("pivot").alias("b"))
    links = _similar(first, docs, sketches, size, percent)

    parts = store_rows(connected_components(links))
    compared = _pairs(_apart(shared, parts)).union(_neighbours(shared, parts)).distinct()
    links = store_rows(links.unionByName(_similar(compared, docs, sketches, size, percent)))

    parts = store_rows(connected_components(links))
    rest = pairs_left(shared, parts, sketches, percent).distinct()
    return links.unionByName(_similar(rest, docs, sketches, size, percent))


def group_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents connected by shingle-set similarity of at least ``percent`` percent.

    Words are what stands between spaces and tabs to carriage returns, A-Z
    as a-z; a set holds the distinct runs of ``size`` words, or the whole
    text where it is shorter.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, one row for each input row.  A null, empty or blank
    text has no shingles and is linked with nothing.  Rows that repeat an id
    each get the component of their own text; a null id has a null component
    only if no other row is connected to it.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    parities = ", ".join(f"{p} long" for p in PARITY)
    sets = store_rows(docs.mapInArrow(_set_rows(size), f"doc_id {kind}, n_shingles long, set_key long, {parities}"))
    sketches = store_rows(sets.filter("set_key is not null").select("set_key", "n_shingles", *PARITY).dropDuplicates(["set_key"]))
    parts = connected_components(link_similar_sets(docs, sketches, size, percent)).withColumnRenamed("node", "set_key")
    classes = (sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
               .join(parts, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")))
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(least, "component").select("set_key", "component_id")
    return (sets.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by 3-word shingle similarity of at least 0.9."""
    return group_similar(read_input(spark, data_dir, "documents"))

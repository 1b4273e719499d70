"""Remove passages that an earlier document holds already, byte by byte.

All suffixes of all texts are sorted as the difference-cover algorithm does:
sampled ones first, the others by means of them.

* The sample is a difference cover chosen by content: a position belongs to it
  if the least of the short hashes in the PREFIX bytes from there is the first
  or the last.  So equal strings of SPAN bytes hold sampled positions, and the
  first of them lies equally far from their starts.
* A sampled suffix whose first PREFIX bytes occur in one document only can't
  take part in a repeat, so only the others go on.
* They are sorted by prefix, and the remaining suffixes are merged in under the
  sampled one that follows each.  So suffixes that agree in their first SPAN
  bytes meet, and all but those of the least document are repeats.  The bytes
  sorted reach SPAN at once, so names need no recursion.

Of all positions, about one in fifty is sorted.  Copies of whole texts take no
part: they are known by their digests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import mix, slices, utf8
from blotter.session import store_rows
from blotter.sources.tables import read_input

#: Length of the repeated strings that are looked for.
SPAN = 50
#: Bytes that decide whether a position is sampled, and of the short hashes in them.
PREFIX, SHORT = 28, 6
_REACH = PREFIX - SHORT
#: Text whose sampled prefixes are compared in one task.
GROUP_BYTES = 1 << 24
#: Passages that a task remembers, to decide repeats of them before the sort.
KNOWN_PASSAGES = 1 << 19
#: Text that is worked on at once.
SLICE_BYTES = 1 << 21
#: Different surroundings of one prefix that a task compares in memory.
SURROUNDINGS = 1 << 14

_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    count = len(data) - size + 1
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + data[k : k + count]
    return mix(out)


def sampled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of texts laid end to end, the text each lies in, and hashes of their prefixes."""
    if len(data) < PREFIX:
        nothing = np.empty(0, dtype=np.int64)
        return nothing, nothing, np.empty(0, dtype=np.uint64)
    short = _rolling(data, SHORT)
    least = short
    width = 1
    while width < _REACH + 1:
        step = min(width, _REACH + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((short[: len(least)] == least) | (short[_REACH : _REACH + len(least)] == least))
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + PREFIX <= bounds[text + 1]
    at, text = at[inside], text[inside]
    prefixes = np.zeros(len(at), dtype=np.uint64)
    for k in range(PREFIX):
        prefixes = prefixes * np.uint64(0x9E3779B97F4A7C15) + data[at + k]
    return at, text, mix(prefixes)


def _group_of(prefixes: np.ndarray, groups: int) -> np.ndarray:
    return ((prefixes >> _HIGH) % np.uint64(groups)).astype(np.int64)


def _keys(prefixes: np.ndarray, groups: int) -> np.ndarray:
    """What is left of prefix hashes when they are compared: their group and 32 bits."""
    return (_group_of(prefixes, groups) << 32) | (prefixes & _LOW).astype(np.int64)


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _prefixes(groups: int):
    """Prefixes of each document, by the group that compares them.

    One that several documents of a slice hold is known to repeat: it goes to
    its group once, without a document, however many hold it.
    """

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                _, text, prefixes = sampled(*utf8(batch.column("text")))
                if not len(text):
                    continue
                order = np.lexsort((text, prefixes))
                text, prefixes = text[order], prefixes[order]
                fresh = np.r_[True, (prefixes[1:] != prefixes[:-1]) | (text[1:] != text[:-1])]
                text, prefixes = text[fresh], prefixes[fresh]
                first = np.r_[True, prefixes[1:] != prefixes[:-1]]
                known = ~(first & np.r_[first[1:], True])
                asked = np.flatnonzero(first)
                ids = batch.column("doc_id")
                for which, answered in ((asked, False), (np.flatnonzero(known), True)):
                    keys = _keys(prefixes[which], groups)
                    owners = np.where(known[which] & (not answered), -1, text[which])
                    order = np.lexsort((owners, keys >> 32))
                    keys, owners = keys[order], owners[order]
                    home = keys >> 32
                    starts = np.flatnonzero(np.r_[True, home[1:] != home[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
                    bounds = np.r_[starts, len(keys)]
                    docs = ids.take(pa.array(owners, mask=owners < 0))
                    homes = home[starts]
                    # Answers only pass through, so they are dealt over all groups.
                    task = (homes + len(text)) % groups if answered else homes
                    low = pa.array((keys & 0xFFFFFFFF).astype(np.uint32).view(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(task, pa.int64()), pa.array(homes, pa.int64()), pa.array(np.full(len(starts), answered)),
                         _lists(docs, bounds), _lists(low, bounds)],
                        names=["task", "home", "answered", "docs", "prefixes"])

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Prefixes of one group that several documents hold, for each of these documents."""
    table = table.combine_chunks()
    counts = table.column("prefixes").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    docs = table.column("docs").combine_chunks().flatten().dictionary_encode()
    codes = docs.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    low = table.column("prefixes").combine_chunks().flatten().to_numpy().view(np.uint32).astype(np.int64)
    keys = (np.repeat(table.column("home").to_numpy(), counts) << 32) | low
    answered = np.repeat(table.column("answered").to_numpy(zero_copy_only=False), counts)
    order = np.lexsort((codes, keys, answered))
    codes, keys, answered = codes[order], keys[order], answered[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (answered[1:] != answered[:-1])])
    lengths = np.diff(np.r_[starts, len(keys)])
    several = (codes[starts] < 0) | (codes[starts] != codes[starts + lengths - 1])
    kept = (np.repeat(several, lengths) | answered) & (codes >= 0)
    return pa.table({"doc_id": docs.dictionary.take(pa.array(codes[kept])), "repeated": pa.array(keys[kept])})


def _packed(batches):
    """Texts compressed, for the way to where they are joined."""
    for batch in batches:
        texts = [x.as_py() or b"" for x in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(map(len, texts), pa.int32()),
             pa.array([pa.compress(x, codec="zstd", asbytes=True) if x else x for x in texts], pa.binary())],
            names=["doc_id", "version", "size", "packed"])


def _unpacked(batches):
    """Batches of about SLICE_BYTES of text, with the bytes of their texts end to end and the texts' bounds."""
    for batch in batches:
        bounds = np.r_[0, np.cumsum(batch.column("size").to_numpy(), dtype=np.int64)]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            part = batch.slice(at, stop - at)
            texts = [pa.decompress(x.as_py(), n, codec="zstd", asbytes=True) if n else b""
                     for x, n in zip(part.column("packed"), part.column("size").to_pylist())]
            yield part, b"".join(texts), bounds[at : stop + 1] - bounds[at]
            at = stop


def _surrounded(groups: int):
    """Sampled suffixes with repeated prefixes, each with the bytes around its prefix that the suffixes up to it need.

    Where a smaller document of the same task has the same bytes, all these
    suffixes are repeats: the mask says so at once and the bytes are left out.
    """

    def run(batches):
        seen = {}
        for batch, raw, bounds in _unpacked(batches):
            data = np.frombuffer(raw, dtype=np.uint8)
            at, text, prefixes = sampled(data, bounds)
            if not len(at):
                continue
            before = np.r_[-1, at[:-1]]
            before = np.where(np.r_[True, text[1:] != text[:-1]], bounds[text] - 1, before)
            start = np.maximum(before, at - _REACH - 1) + 1
            last = np.minimum(at, bounds[text + 1] - SPAN)
            repeated = np.isin(_keys(prefixes, groups), batch.column("repeated").flatten().to_numpy())
            kept = np.flatnonzero(repeated & (last >= start))
            at, text, start, last, prefixes = at[kept], text[kept], start[kept], last[kept], prefixes[kept]
            ids, around, masks = batch.column("doc_id").to_pylist(), [], []
            for p, t, a, b in zip(at.tolist(), text.tolist(), start.tolist(), (last + SPAN).tolist()):
                passage = raw[a:b]
                if seen.setdefault(passage, ids[t]) < ids[t]:
                    around.append(None)
                    masks.append((1 << (b - SPAN - a + 1)) - 1)
                else:
                    seen[passage] = ids[t]
                    around.append(raw[a:p] + raw[p + PREFIX : b])
                    masks.append(0)
            if len(seen) > KNOWN_PASSAGES:
                seen.clear()
            masks = np.array(masks, dtype=np.int32)
            # Decided ones only pass through the sort, so they are dealt over all tasks.
            prefixes = np.where(masks > 0, mix(prefixes + np.arange(len(at), dtype=np.uint64)), prefixes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefixes.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 batch.column("twin").take(pa.array(text)), pa.array(start - bounds[text], pa.int32()), pa.array(masks),
                 pa.array(at - start, pa.int32()), pa.array(around, pa.binary())],
                names=["prefix", "doc_id", "twin", "start", "mask", "before", "around"])

    return run


def _merged(surroundings: int):
    """Compare the suffixes merged in under each sampled prefix, in order of their documents.

    A prefix in more different surroundings than a task should hold is left
    open: its rows keep their bytes, and so do those it was compared with.
    """

    def run(batches):
        prefix, known, first, is_open = None, {}, {}, False
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                at, doc, twin, start, mask, before, around = row
                if around is None:
                    out.append(row)
                    continue
                if at != prefix:
                    prefix, known, first, is_open = at, {}, {}, False
                suffixes = len(around) - (SPAN - PREFIX) + 1
                name = (before, around)
                if name in known:
                    least, mask = known[name]
                    mask = mask if least == doc else (1 << suffixes) - 1
                elif is_open:
                    out.append((at, doc, twin, start, 0, before, around))
                    continue
                else:
                    for k in range(suffixes):
                        if first.setdefault((before - k, around[k : k + SPAN - PREFIX]), doc) < doc:
                            mask |= 1 << k
                    known[name] = doc, mask
                    if len(known) == surroundings:
                        is_open = True
                        out += [(at, least, None, None, 0, *name) for name, (least, _) in known.items()]
                if mask:
                    out.append((at, doc, twin, start, mask, None, None))
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, batch.schema)], schema=batch.schema)

    return run


def _cut(batches):
    """Remove the marked bytes of each text."""
    for batch, raw, bounds in _unpacked(batches):
        data = np.frombuffer(raw, dtype=np.uint8)
        marks = np.zeros(len(data) + 1, dtype=np.int32)
        runs = batch.column("runs")
        owner = np.repeat(np.arange(batch.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start, mask = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs.flatten().flatten())
        for bit in range(_REACH + 1):
            at = (bounds[owner] + start + bit)[(mask >> bit) & 1 == 1]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + SPAN, -1)
        sizes = np.diff(bounds)
        copied = batch.column("is_copy").fill_null(False).to_numpy(zero_copy_only=False) & (sizes >= SPAN)
        gone = (np.cumsum(marks[:-1]) > 0) | np.repeat(copied, sizes)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        opens[inner] = gone[inner]
        removed, spans = (np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (gone, opens))
        digests = [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _settled(rows: DataFrame) -> DataFrame:
    """Masks of the rows that the merge left open, by grouping each of their suffixes."""
    width = SPAN - PREFIX
    suffix = F.expr(f"transform(sequence(0, length(around) - {width}), k -> struct(before - k, substring(around, k + 1, {width})))")
    suffixes = rows.where("around IS NOT NULL").select("prefix", "doc_id", "twin", "start", F.posexplode(suffix).alias("k", "suffix"))
    first = suffixes.groupBy("prefix", "suffix").agg(F.min("doc_id").alias("first"))
    return (suffixes.where("start IS NOT NULL").join(first, ["prefix", "suffix"]).where("first < doc_id")
            .groupBy("doc_id", "twin", "start").agg(F.expr("bit_or(shiftleft(1, k))").alias("mask")))


def packed_texts(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, and each text's ``size`` and compressed bytes."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "version", "text").mapInArrow(_packed, f"doc_id {kind}, version string, size int, packed binary")


def repeated_runs(texts: DataFrame, versions: DataFrame, surroundings: int = SURROUNDINGS) -> DataFrame:
    """Where each text repeats a part of an earlier document.

    ``texts`` has ``doc_id``, ``version`` and ``text``; ``versions`` is what
    :func:`text_versions` makes of it.  One row per text that does:
    ``doc_id``, ``twin`` and ``runs``, each a ``start`` and a ``mask`` whose
    bit k says that the SPAN bytes from start + k on also start in a document
    with a smaller id.
    """
    texts = texts.where(F.octet_length("text") >= SPAN)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(8, -(-size // GROUP_BYTES))
    kind = texts.schema["doc_id"].dataType.simpleString()

    prefixes = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _prefixes(groups), f"task long, home long, answered boolean, docs array<{kind}>, prefixes array<int>")
    shared = prefixes.groupBy("task").applyInArrow(_repeated, f"doc_id {kind}, repeated long")
    by_doc = shared.groupBy("doc_id").agg(F.collect_list("repeated").alias("repeated"))
    own = versions.where("doc_id = least").select("doc_id", "version", "twin").join(by_doc, "doc_id")
    columns = f"prefix long, doc_id {kind}, twin int, start int, mask int, before int, around binary"
    sampled_suffixes = packed_texts(texts).join(own, ["doc_id", "version"]).select("doc_id", "twin", "size", "packed", "repeated").mapInArrow(
        _surrounded(groups), columns)
    merged = store_rows(sampled_suffixes.repartition("prefix").sortWithinPartitions("prefix", "doc_id").mapInArrow(
        _merged(surroundings), columns))
    repeats = merged.where("around IS NULL").select("doc_id", "twin", "start", "mask").unionByName(_settled(merged))
    return repeats.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "mask")).alias("runs"))


def text_versions(texts: DataFrame) -> DataFrame:
    """Each document's different texts: ``doc_id``, ``version``, ``twin`` (its number) and ``least``, the first id with that text."""
    versions = texts.where("doc_id IS NOT NULL").select("doc_id", "version").distinct()
    least = versions.groupBy("version").agg(F.min("doc_id").alias("least"))
    return store_rows(versions.join(least, "version").withColumn(
        "twin", F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))))


def remove_repeats(docs: DataFrame, surroundings: int = SURROUNDINGS) -> DataFrame:
    """Remove every byte covered by a string of SPAN bytes that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``doc_id``, ``n_bytes`` of the text in UTF-8,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of
    the bytes left.  A null text counts as empty.  Rows without an id neither
    lose anything nor count as earlier, and rows that repeat an id don't
    count as earlier than each other.  ``surroundings`` bounds what a task
    compares in memory for one sampled prefix; the rest is grouped by Spark.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.sha2("text", 256).alias("version"), "text")
    versions = text_versions(texts)
    found = versions.join(repeated_runs(texts, versions, surroundings), ["doc_id", "twin"], "left").select(
        "doc_id", "version", F.expr("doc_id > least").alias("is_copy"), "runs")
    return packed_texts(texts).join(found, ["doc_id", "version"], "left").select("doc_id", "size", "packed", "is_copy", "runs").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    return remove_repeats(read_input(spark, data_dir, "documents"))

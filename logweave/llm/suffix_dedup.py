"""Removing passages that an earlier document has.

Equal substrings are found with suffix arrays, in shards.  Every substring of
the needed length is sent to the shard that the smallest hash among its 16-byte
grams names, so all its occurrences meet in one shard.  Neighbouring substrings
mostly share that gram and travel as one segment.  A shard drops segments whose
gram only one document has, sorts the suffixes of the distinct segments left,
and reports which positions repeat a document with a smaller id.

A passage that very many documents share would fill its shard.  So crowded grams
are looked for first, and each substring that one of them names is a key of its
own: Spark finds the smallest id for every such key, combining before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.suffix_array import repeat_groups
from logweave.llm.tables import broadcast_up_to, stored

GRAM = 16
#: Bytes of text that a shard gets on average, and that a task works on at once.
SHARD_BYTES = 8 << 20
PIECE_BYTES = 2 << 20
MAX_BROADCAST_ROWS = 500_000
_NO_ID = np.iinfo(np.int64).max
#: Bytes of segments whose suffixes are sorted together.
SORTED_BYTES = 1 << 20
#: Shards that texts are sent to at once; where more are needed, each is split again.
MAX_FANOUT = 2000
#: Bytes of segments that are split again at once.
SPLIT_BYTES = 64 << 20
#: Segments of one gram above which it is crowded, and one in how many texts is looked at to find out.
#: Neither changes what is found, only how.
CROWDED, LOOKED_AT = 400_000, 64
#: Grams are marked as crowded by their last bits; others that end alike are treated as they are.
_MARKS = np.uint64(1 << 24)
#: What segments keep of their gram's hash.
_KEPT_BITS = np.uint64(2 ** 40 - 1)
_SEGMENT = np.dtype([("gram", "<u8"), ("id", "<i8"), ("row", "<i8"), ("start", "<i8"), ("size", "<i8")])


def _pack(table: np.ndarray) -> bytes:
    """Lay out segments so that they compress well: by column and byte, as differences.

    Five bytes of a gram are enough within a shard.  More segments may then
    share one by chance, which costs time but changes no result.
    """
    columns = [table["gram"], *(np.diff(table[c], prepend=0) for c in ("id", "row", "start")), table["size"]]
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T[:width].tobytes()
                    for c, width in zip(columns, (5, 8, 8, 8, 8), strict=True))


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(37, -1)
    table = np.zeros(planes.shape[1], _SEGMENT)
    at = 0
    for name, width in zip(_SEGMENT.names, (5, 8, 8, 8, 8), strict=True):
        whole = np.zeros((planes.shape[1], 8), np.uint8)
        whole[:, :width] = planes[at:at + width].T
        table[name] = whole.view("<i8")[:, 0]
        at += width
    for name in ("id", "row", "start"):
        table[name] = np.cumsum(table[name])
    return table


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all elements of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _cut(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut one text into segments: first position, number of substrings, and gram."""
    least = _gram_hashes(data)
    window, covered = length - GRAM + 1, 1
    while 2 * covered <= window:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < window:
        least = np.minimum(least[:covered - window], least[window - covered:])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, np.diff(np.append(starts, len(least))), least[starts]


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, int, np.ndarray]]]:
    """Texts as lists of ``(id, row, offset, bytes)`` of about PIECE_BYTES; long ones in overlapping parts."""
    held, size = [], 0
    for batch in batches:
        for key, row, text in zip(*batch.columns, strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for at in range(0, len(data) - length + 1, PIECE_BYTES):
                part = data[at:at + PIECE_BYTES + length - 1]
                held.append((key.as_py() if key.is_valid else _NO_ID, row.as_py(), at, part))
                size += len(part)
                if size >= PIECE_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _crowded_grams(texts: DataFrame, length: int) -> np.ndarray | None:
    """A bit for each ending of a gram, set if it is crowded; None if none is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches, length):
            marks, n = np.unique(np.concatenate([_cut(part, length)[2] for *_, part in pieces]) % _MARKS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int32)), pa.array(n.astype(np.int64))], ["mark", "n"])

    some = texts.where(F.pmod("row", F.lit(LOOKED_AT)) == 0).select("id", "row", "text")
    counts = some.mapInArrow(count, "mark int, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    marks = [r.mark for r in counts.where(F.col("n") * LOOKED_AT > CROWDED).select("mark").collect()]
    if not marks:
        return None
    bits = np.zeros(int(_MARKS), bool)
    bits[marks] = True
    return np.packbits(bits)


def _is_crowded(grams: np.ndarray, crowded: np.ndarray | None) -> np.ndarray:
    if crowded is None:
        return np.zeros(len(grams), bool)
    mark = (grams % _MARKS).astype(np.int64)
    return (crowded[mark >> 3] >> (7 - (mark & 7)).astype(np.uint8)) & 1 == 1


def _digests(data: np.ndarray, at: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit number for each of the substrings that start at ``at``."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = np.zeros(len(at), np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        mixed = (mixed ^ words[at + step]) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _crowded_strings(batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The place of every substring that a crowded gram names, with 128 bits to know it by."""
    for pieces in _pieces(batches, length):
        for key, row, at, part in pieces:
            starts, counts, grams = _cut(part, length)
            there = _is_crowded(grams, crowded)
            places = _ragged(starts[there], counts[there])
            if len(places):
                yield pa.RecordBatch.from_arrays([
                    pa.array(_digests(part, places, length, 0x9E3779B97F4A7C15)), pa.array(_digests(part, places, length, 0xD6E8FEB86659FD93)),
                    pa.array(np.full(len(places), key)), pa.array(np.full(len(places), row)), pa.array(places + at)],
                    ["a", "b", "id", "row", "start"])


def _crowded_runs(texts: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """The same as :func:`repeated_runs` for what crowded grams name, a run for each substring."""
    places = stored(texts.select("id", "row", "text").mapInArrow(
        lambda batches: _crowded_strings(batches, length, crowded), "a long, b long, id long, row long, start long"), "repeats-crowded")
    first = places.groupBy("a", "b").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    return places.join(first.drop("last_id"), ["a", "b"]).where("first_id < id").select("id", "row", "start", (F.col("start") + length).alias("end"))


def _segments(batches: Iterator[pa.RecordBatch], length: int, shards: int,
              crowded: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Pack the segments of texts for each shard, without those of crowded grams."""
    packer = zstandard.ZstdCompressor(level=3)
    for pieces in _pieces(batches, length):
        data = np.concatenate([p[3] for p in pieces])
        base, tables, places = 0, [], []
        for key, row, at, part in pieces:
            starts, counts, grams = _cut(part, length)
            if crowded is not None:
                stay = ~_is_crowded(grams, crowded)
                starts, counts, grams = starts[stay], counts[stay], grams[stay]
            table = np.empty(len(starts), _SEGMENT)
            table["gram"], table["id"], table["row"] = grams, key, row
            table["start"], table["size"] = starts + at, counts + length - 1
            tables.append(table)
            places.append(starts + base)
            base += len(part)
        yield _by_shard(np.concatenate(tables), np.concatenate(places), data, shards, packer)


def _by_shard(table: np.ndarray, place: np.ndarray, data: np.ndarray, shards: int,
              packer: zstandard.ZstdCompressor) -> pa.RecordBatch:
    """Pack segments, which lie at ``place`` in ``data``, into one row for each shard."""
    # The smallest hashes win, so only their lower bits are spread evenly.
    shard = ((table["gram"] & _KEPT_BITS) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    table, place = table[order], place[order]
    used, first = np.unique(shard[order], return_index=True)
    packed = []
    for a, b in zip(first, np.append(first[1:], len(table)), strict=True):
        packed.append((packer.compress(_pack(table[a:b])),
                       packer.compress(data[_ragged(place[a:b], table["size"][a:b])].tobytes())))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([t for t, _ in packed], pa.binary()),
                                       pa.array([b for _, b in packed], pa.binary())], ["shard", "segments", "bytes"])


def _split(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Pack the segments of larger shards anew for ``shards`` smaller ones."""
    packer, opener = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()
    tables, texts, size = [], [], 0

    def split() -> pa.RecordBatch:
        table = np.concatenate(tables)
        return _by_shard(table, np.cumsum(table["size"]) - table["size"], np.frombuffer(b"".join(texts), np.uint8),
                         shards, packer)

    for batch in batches:
        for segments, text in zip(batch["segments"], batch["bytes"], strict=True):
            tables.append(_unpack(opener.decompress(segments.as_py())))
            texts.append(opener.decompress(text.as_py()))
            size += len(texts[-1])
            if size >= SPLIT_BYTES:
                yield split()
                tables, texts, size = [], [], 0
    if tables:
        yield split()


def _repeated(tables: list[np.ndarray], texts: Iterable[bytes], length: int) -> np.ndarray:
    """Runs ``(id, row, start, end)`` of bytes in a shard that a smaller id has as well.

    ``texts`` is read once, and of each text only segments that may repeat are held.
    """
    table = np.concatenate(tables)
    order = np.lexsort((table["id"], table["gram"]))
    grams, ids = table["gram"][order], table["id"][order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    last = np.append(first[1:], len(order)) - 1
    several = np.repeat(ids[first] != ids[last], last - first + 1)
    keep = order[several]  # by gram, the smallest id first
    if not len(keep):
        return np.zeros((0, 4), np.int64)
    is_kept = np.zeros(len(table), bool)
    is_kept[keep] = True
    held, at = [], 0
    for own, text in zip(tables, texts, strict=True):
        here = is_kept[at:at + len(own)]
        held.append(np.frombuffer(text, np.uint8)[_ragged((np.cumsum(own["size"]) - own["size"])[here], own["size"][here])])
        at += len(own)
    data = np.concatenate(held)
    del held
    sizes = np.where(is_kept, table["size"], 0)
    table, place = table[keep], (np.cumsum(sizes) - sizes)[keep]
    # Segments with one gram stay together.
    turn = (np.cumsum(table["size"]) - table["size"]) // SORTED_BYTES
    new_gram = np.append(True, table["gram"][1:] != table["gram"][:-1])
    parts = np.flatnonzero(new_gram)
    cuts = parts[np.append(True, turn[parts][1:] != turn[parts][:-1])]
    return np.concatenate([_sorted_repeats(table[a:b], place[a:b], data, length)
                           for a, b in zip(cuts, np.append(cuts[1:], len(table)), strict=True)])


def _sorted_repeats(table: np.ndarray, place: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """The runs within segments that lie at ``place`` in ``data``, found by sorting their suffixes."""
    known = {}
    which = np.array([known.setdefault(data[p:p + n].tobytes(), len(known)) for p, n in zip(
        place.tolist(), table["size"].tolist(), strict=True)])
    least = np.full(len(known), _NO_ID)
    np.minimum.at(least, which, table["id"])
    sizes = np.array([len(k) for k in known])
    begin = np.cumsum(sizes) - sizes
    groups = repeat_groups(np.frombuffer(b"".join(known), np.uint8), length)

    # For each position of a distinct segment, the smallest id that has its substring.
    counts = sizes - length + 1
    valid = _ragged(begin, counts)
    by_group = np.full(groups.max() + 1, _NO_ID)
    np.minimum.at(by_group, groups[valid], np.repeat(least, counts))
    first_id = by_group[groups[valid]]
    at = np.cumsum(counts) - counts

    own = counts[which]
    seg = np.repeat(np.arange(len(which)), own)
    step = _ragged(np.zeros(len(own), np.int64), own)
    gone = np.flatnonzero(first_id[at[which][seg] + step] < table["id"][seg])
    seg, step = seg[gone], step[gone]
    new = np.append(True, (seg[1:] != seg[:-1]) | (step[1:] != step[:-1] + 1))[:len(seg)]
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(seg))[:len(head)] - 1
    rows = table[seg[head]]
    return np.stack([rows["id"], rows["row"], rows["start"] + step[head], rows["start"] + step[tail] + length], axis=1)


def repeated_runs(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """For rows ``(id, row, text)``: ``(id, row, start, end)`` of bytes that repeat a smaller id's text."""
    def shard_runs(packed: pa.Table) -> pa.Table:
        opener = zstandard.ZstdDecompressor()
        tables = [_unpack(opener.decompress(s.as_py())) for s in packed["segments"]]
        runs = _repeated(tables, (opener.decompress(s.as_py()) for s in packed["bytes"]), length)
        return pa.table({"id": runs[:, 0], "row": runs[:, 1], "start": runs[:, 2], "end": runs[:, 3]})

    schema = "shard int, segments binary, bytes binary"
    parts = -(-shards // MAX_FANOUT)
    fanout = -(-shards // parts)
    crowded = _crowded_grams(texts, length)
    packed = texts.select("id", "row", "text").mapInArrow(lambda batches: _segments(batches, length, fanout, crowded), schema)
    if parts > 1:
        # A multiple of the first number, so that every shard comes from one of the larger ones.
        packed = packed.repartition(fanout, "shard").mapInArrow(lambda batches: _split(batches, parts * fanout), schema)
    runs = packed.groupBy("shard").applyInArrow(shard_runs, "id long, row long, start long, end long")
    return runs if crowded is None else runs.unionByName(_crowded_runs(texts, length, crowded))


def _cut_out(text: Column, runs: Column) -> Column:
    """Remove byte ranges: a struct of what is ``kept`` and the maximal ``removed`` runs."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("kept binary, removed array<struct<start long, end long>>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, found in zip(texts, ranges, strict=True):
            data, merged = text.as_py(), []
            runs = found.values
            for r in sorted(zip(runs.field("start").to_pylist(), runs.field("end").to_pylist(), strict=True)):
                if merged and r[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r[1])
                else:
                    merged.append([*r])
            edges = [0, *(e for r in merged for e in r), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in merged])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, spans)], ["kept", "removed"])

    return cut(text, runs)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``kept`` (the bytes
    that stay, which can end inside a character) and ``removed`` (maximal runs,
    as ``start`` and ``end``).  Overlaps count, and strings are judged on the
    input, not on what is left of it.

    A null text counts as empty, and texts shorter than ``length`` stay whole.
    A null id counts as larger than any other, and rows with equal ids leave
    each other alone.  Ids are whole numbers below 2^63 - 1.
    """
    if length < GRAM + 1:
        raise ValueError(f"length must be over {GRAM}")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    none = F.array().cast("array<struct<start: long, end: long>>")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    rows = rows.select("*", F.octet_length("text").cast("long").alias("n_bytes"),
                       F.hash("id", F.sha2("text", 256)).cast("long").alias("row"), F.sha2("text", 256).alias("digest"))
    # A whole copy repeats its smallest id from end to end: it needs no search.
    lengths = stored(rows.select("id", "digest", "n_bytes"), "repeats-digests")
    total = lengths.agg(F.sum("n_bytes")).first()[0] or 0
    copied = stored(lengths.where(F.col("n_bytes") >= length).groupBy(F.col("digest").alias("copied"))
                    .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"),
                    "repeats-copies")
    rows = rows.join(broadcast_up_to(copied, MAX_BROADCAST_ROWS), F.col("digest") == F.col("copied"), "left")
    is_copy = F.coalesce(F.coalesce("id", F.lit(_NO_ID)) > F.col("first_id"), F.lit(False))

    runs = stored(repeated_runs(rows.where(~is_copy), length, int(total // SHARD_BYTES + 1)), "repeats-runs")
    by_row = stored(runs.distinct().groupBy(F.col("id").alias("cut_id"), F.col("row").alias("cut_row"))
                    .agg(F.collect_list(F.struct("start", "end")).alias("runs")), "repeats-by-row")
    touched = broadcast_up_to(by_row.select("cut_id", "cut_row"), MAX_BROADCAST_ROWS)
    # Rows that share an id are told apart by a hash of their texts.
    same = (F.coalesce("id", F.lit(_NO_ID)) == F.col("cut_id")) & (F.col("row") == F.col("cut_row"))
    whole = rows.join(touched, same, "left_anti").select(
        "id", "n_bytes", F.when(is_copy, F.lit(b"")).otherwise(F.col("text")).alias("kept"),
        F.when(is_copy, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))))
        .otherwise(none).alias("removed"))
    cut = (rows.join(touched, same, "left_semi").join(by_row, same)
           .select("id", "n_bytes", _cut_out(F.col("text"), F.col("runs")).alias("new")).select("id", "n_bytes", "new.*"))
    return whole.unionByName(cut).withColumnRenamed("id", id_col)

"""Removal of long byte strings that occur more than once, by a distributed merge sort of suffixes.

Every window of ``size`` bytes has an anchor: the place in it where a
shorter string has the least hash. Equal windows have equal anchors, so only
anchors whose string occurs twice matter. Neighbouring windows with the same anchor
travel together, as the suffix from the anchor on and the bytes before it.

Each task sorts its suffixes into runs and cuts these at common splitters. A
run travels front-coded: of each suffix only what the one before it does not share. The task of a range
merges its runs in a loser tree that keeps, for each waiting suffix, how much
it shares with the last one that left, and never compares these bytes again. Suffixes
with the same anchor string come out side by side, and their windows are compared right there.

A splitter may divide such a group, and a group may be too large to hold.
Windows of these groups are compared over all tasks by 128-bit hashes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marquee.llm.words import mix, slices, text_bytes
from marquee.session import materialize

_STEP = 1 << 20
_PLACE = np.uint64(2 * _STEP - 1)
_RUN_BYTES = 48 << 20
_HELD_BYTES = 2 << 20
_PER_RANGE = 20

_RANDOM = np.random.Generator(np.random.PCG64(77_001))
_VALUES = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(which: int) -> tuple[np.ndarray, np.ndarray]:
    if which not in _POWERS:
        pair = []
        for base in (_BASES[which], pow(_BASES[which], -1, 2**64)):
            powers = np.full(_STEP + 4096, base, dtype=np.uint64)
            powers[0] = 1
            pair.append(np.multiply.accumulate(powers))
        _POWERS[which] = tuple(pair)
    return _POWERS[which]


def _rolling(data: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of every ``size`` bytes of at most about a million."""
    up, down = _powers(which)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[which][data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n])


def _suffix_ranges(texts: pa.Array, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: the text, first and last window, the anchor's place and its string's hash."""
    data, offsets = text_bytes(texts)
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    long = np.flatnonzero(np.diff(offsets) >= size)
    edges[offsets[long]] += 1
    edges[offsets[long + 1] - size + 1] -= 1
    inside = np.cumsum(edges, dtype=np.int8)[:-1] > 0
    found = []
    for at in range(0, max(len(data) - size + 1, 0), _STEP):
        piece = data[at : at + _STEP + size - 1]
        hashes = _rolling(piece, anchor)
        places = _least((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), size - anchor + 1) & _PLACE
        valid = inside[at : at + len(places)]
        change = np.ones(len(places) + 1, dtype=bool)
        change[1:-1] = (places[1:] != places[:-1]) | (valid[1:] != valid[:-1])
        bounds = np.flatnonzero(change)
        first, last = bounds[:-1], bounds[1:] - 1
        first, last = first[valid[first]], last[valid[first]]
        place = places[first].astype(np.int64)
        found.append((first + at, last + at, place + at, hashes[place]))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4 + (np.empty(0, dtype=np.uint64),)
    first, last, place, keys = (np.concatenate(x) for x in zip(*found, strict=True))
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first - offsets[text], last - offsets[text], place - offsets[text], keys


def _anchors(size: int, anchor: int, shown_of: int) -> Callable:
    """The anchors of each text, and a few suffixes for the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            text, _, last, place, keys = _suffix_ranges(batch.column("text"), size, anchor)
            data, offsets = text_bytes(batch.column("text"))
            shown = np.flatnonzero(keys % np.uint64(shown_of) == 0)
            suffixes = [data[offsets[text[i]] + place[i] : offsets[text[i]] + last[i] + size].tobytes() for i in shown]
            rows = np.arange(batch.num_rows + 1)
            lists = ((text, keys.view(np.int64)), (text[shown], keys[shown].view(np.int64)), (text[shown], pa.array(suffixes, pa.binary())))
            columns = [pa.ListArray.from_arrays(pa.array(np.searchsorted(at, rows).astype(np.int32)), values) for at, values in lists]
            yield pa.RecordBatch.from_arrays([batch.column("_print"), *columns], names=["_print", "anchors", "shown", "suffixes"])

    return run


def _shared(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes two strings share, if ``known`` of them are known to be equal."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


_RUN = (
    "range int, shared array<int>, rest_ends array<int>, rest binary, before_ends array<int>, before binary, _id array<bigint>, _print array<bigint>, first array<bigint>, "
    "equal_id array<bigint>, equal_print array<bigint>, equal_first array<bigint>, equal_end array<bigint>"
)
_FOUND = "_id bigint, _print bigint, begin bigint, end bigint, high bigint, low bigint"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
             "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _pack(strings: Sequence[bytes]) -> tuple[list[int], bytes]:
    return list(accumulate(map(len, strings))), zlib.compress(b"".join(strings))


def _unpack(ends: list[int], packed: bytes) -> list[bytes]:
    data = zlib.decompress(packed)
    return [data[begin:end] for begin, end in zip([0, *ends], ends)]


def _sorted_run(suffixes: list[tuple], splitters: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Sort suffixes (suffix, bytes before it, _id, _print, first) and cut them into front-coded pieces.

    Of those that are equal here only one is merged, without an owner: all
    their windows occur twice, which the piece says in its last columns.
    """
    suffixes.sort()
    run, equal, places = [], [], []
    for suffix in suffixes:
        if run and run[-1][:2] == suffix[:2]:
            length = len(suffix[0]) + len(suffix[1])
            for owner in (run[-1][2:], suffix[2:]):
                if owner[0] is not None:
                    equal.append((*owner, owner[2] + length))
                    places.append(len(run) - 1)
            run[-1] = (*suffix[:2], None, None, None)
        else:
            run.append(suffix)
    cuts = [0, *(bisect_left(run, splitter, key=lambda suffix: suffix[0]) for splitter in splitters), len(run)]
    pieces = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low < high:
            texts, before, *owners = zip(*run[low:high], strict=True)
            known = [0, *map(_shared, texts, texts[1:])]
            same = equal[bisect_left(places, low) : bisect_left(places, high)]
            pieces.append(
                (i, known, *_pack([text[k:] for text, k in zip(texts, known, strict=True)]), *_pack(before), *owners,
                 *(zip(*same, strict=True) if same else [()] * 4))
            )
    for at in range(0, len(pieces), 64):
        yield _batch(_RUN, list(zip(*pieces[at : at + 64], strict=True)))


def _runs(splitters: list[bytes], size: int, anchor: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, held = [], 0
        for batch in (part for batch in batches for part in slices(batch)):
            text, first, last, place, keys = _suffix_ranges(batch.column("text"), size, anchor)
            data, offsets = text_bytes(batch.column("text"))
            shared = np.isin(keys.view(np.int64), batch.column("anchors").flatten().to_numpy())
            ids, prints = (batch.column(name).to_numpy() for name in ("_id", "_print"))
            text, first, last, place = (x[shared] for x in (text, first, last, place))
            begin = offsets[text]
            spots = zip(*(x.tolist() for x in (begin + place, begin + last + size, begin + first, ids[text], prints[text], first)), strict=True)
            for at, end, start, doc, text_print, window in spots:
                suffixes.append((data[at:end].tobytes(), data[start:at].tobytes(), doc, text_print, window))
                held += end - start
                if held > _RUN_BYTES:
                    yield from _sorted_run(suffixes, splitters)
                    suffixes, held = [], 0
        yield from _sorted_run(suffixes, splitters)

    return run


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded sorted runs: (run, place in it, string, bytes shared with the string before).

    The inner nodes of the tree hold losers. Each knows what it shares with
    the string that beat it, and on the path of the last winner that is the last winner itself. So of
    two strings the one that shares more with it comes first, and only equal ones are compared, from there on.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    end: tuple = (-1, None, -1, -1)

    def following(run: int, place: int, last: bytes) -> tuple:
        known, rest = runs[run]
        if place == len(known):
            return end
        return known[place], last[: known[place]] + rest[place], run, place

    def match(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """The winner and the loser of two, the loser with what it shares with the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = _shared(a[1], b[1], a[0])
        if a[1][shared:] <= b[1][shared:]:
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    losers = [end] * width
    level = [following(i, 0, b"") if i < len(runs) else end for i in range(width)]
    while len(level) > 1:
        half = len(level) // 2
        level = [match(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in level]
        level = [winner for winner, _ in level]
    winner = level[0]
    while winner[1] is not None:
        shared, text, run, place = winner
        yield run, place, text, shared
        winner = following(run, place + 1, text)
        node = (run + width) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _window_hashes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each of the windows that start at the ascending places ``at``."""
    out = np.empty((2, len(at)), dtype=np.uint64)
    for begin in range(0, len(data), _STEP):
        low, high = np.searchsorted(at, [begin, begin + _STEP])
        if high > low:
            for which in (0, 1):
                out[which, low:high] = _rolling(data[begin : begin + _STEP + size - 1], size, which)[at[low:high] - begin]
    return out[0].view(np.int64), out[1].view(np.int64)


def _compare(texts: list[bytes], owners: list[tuple], divided: list[bool], size: int) -> pa.RecordBatch:
    """Find the windows that these texts have twice; those of divided groups also go out by hash, if open or as a possible match."""
    lengths = np.array([len(text) for text in texts])
    counts = lengths - size + 1
    text = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    high, low = _window_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), (np.cumsum(lengths) - lengths)[text] + window, size)
    order = np.lexsort((low, high))
    same = (high[order[1:]] == high[order[:-1]]) & (low[order[1:]] == low[order[:-1]])
    twice, leader = np.zeros(len(text), dtype=bool), np.ones(len(text), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    leader[order[1:]] = ~same

    ids, prints, firsts = (np.array([x or 0 for x in column], dtype=np.int64) for column in zip(*owners, strict=True))
    owned = np.array([owner[0] is not None for owner in owners])[text]
    cut = owned & twice
    starts = np.flatnonzero(cut & ~np.where(window > 0, np.roll(cut, 1), False))
    ends = np.flatnonzero(cut & ~np.where(window < counts[text] - 1, np.roll(cut, -1), False))
    out = np.flatnonzero(np.array(divided)[text] & leader)
    begin = firsts[text] + window
    shown = np.concatenate([starts, out])
    is_cut = np.arange(len(shown)) < len(starts)
    settled = ~is_cut & (twice | ~owned)[shown]
    columns = [pa.array(x[text[shown]], mask=settled) for x in (ids, prints)] + [pa.array(begin[shown], mask=settled)]
    columns.append(pa.array(np.concatenate([begin[ends], begin[out]]) + size, mask=settled))
    return _batch(_FOUND, columns + [pa.array(x[shown], mask=is_cut) for x in (high, low)])


def _merge(splitters: list[bytes], size: int, anchor: int) -> Callable:
    """Merge the runs of a range and compare the windows of suffixes with the same anchor string."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        at = rows[0]["range"]
        edges = {splitter[:anchor] for splitter in splitters[max(at - 1, 0) : at + 1]}
        texts, owners, divided = [], [], []
        columns = [[x for row in rows for x in row[name]] for name in ("equal_id", "equal_print", "equal_first", "equal_end")]
        found = [_batch(_FOUND, [*columns, *[pa.nulls(len(columns[0]), pa.int64())] * 2])]
        before = [_unpack(row["before_ends"], row["before"]) for row in rows]
        held, group, is_divided = 0, 0, False
        for r, i, suffix, shared in merged([(row["shared"], _unpack(row["rest_ends"], row["rest"])) for row in rows]):
            if shared < anchor:
                if held > _HELD_BYTES:
                    found.append(_compare(texts, owners, divided, size))
                    texts, owners, divided, held = [], [], [], 0
                group, is_divided = len(texts), suffix[:anchor] in edges
            elif held > 4 * _HELD_BYTES:
                divided[group:] = [True] * (len(texts) - group)
                found.append(_compare(texts, owners, divided, size))
                texts, owners, divided, held = [], [], [], 0
                group, is_divided = 0, True
            row = rows[r]
            texts.append(before[r][i] + suffix)
            owners.append((row["_id"][i], row["_print"][i], row["first"][i]))
            divided.append(is_divided)
            held += len(texts[-1])
        found.append(_compare(texts, owners, divided, size))
        return pa.Table.from_batches(found)

    return run


_KEPT = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The bytes of each text outside its cuts, how many went, and in how many pieces."""
    data, offsets = text_bytes(texts)
    out = []
    for begin, end, spans in zip(offsets[:-1], offsets[1:], cuts, strict=True):
        text = data[begin:end]
        if not spans.is_valid:
            out.append((text.tobytes(), 0, 0))
            continue
        steps = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(steps, spans.values.field("begin").to_numpy(), 1)
        np.add.at(steps, spans.values.field("end").to_numpy(), -1)
        gone = np.cumsum(steps)[:-1] > 0
        pieces = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.append((text[~gone].tobytes(), int(gone.sum()), pieces))
    kept, removed, spans = zip(*out, strict=True) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=_KEPT.names)


def remove_repeated_strings(docs: DataFrame, size: int = 200, sample: int = 512) -> DataFrame:
    """``docs`` with the bytes left after every string of ``size`` bytes that occurs twice is gone.

    A byte of ``text`` (in UTF-8) goes if a string of ``size`` bytes covers it
    that also starts anywhere else, in the same or another document. Every
    copy goes, strings may overlap, and all are judged on the texts as given.

    Adds ``kept`` (the remaining bytes, which may end within a character),
    ``n_removed`` and ``n_spans``, the number of removed pieces; columns of
    these names are replaced. Null texts count as empty. Rows
    may repeat and doc_id may be null: each row is a document.

    The ranges of the sort are cut by a few suffixes per range, taken from one
    in ``sample`` anchors; this changes nothing in the result.
    """
    spark = docs.sparkSession
    anchor = max(size // 6, 1)
    keys = {"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), "_print": F.xxhash64("doc_id", "text")}
    texts = docs.select("text", *[column.alias(name) for name, column in keys.items()]).where(F.octet_length("text") >= size)
    schema = "_print bigint, anchors array<bigint>, shown array<bigint>, suffixes array<binary>"
    whole = texts.select("_print", "text")
    single = whole.mapInArrow(_anchors(size, anchor, sample), schema).select("_print", F.explode("anchors").alias("anchor"))
    twice = materialize(single.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    # The sample looks at one text in eight and at so many more of its anchors.
    some = min(8, sample)
    anchors = whole.where(F.pmod("_print", F.lit(some)) == 0).mapInArrow(_anchors(size, anchor, sample // some), schema)
    shown = anchors.select(F.explode(F.arrays_zip("shown", "suffixes")).alias("x")).select(F.col("x.shown").alias("anchor"), "x.suffixes")
    shown = shown.join(twice, "anchor", "left_semi").select("suffixes").distinct()
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    examples = sorted(bytes(row.suffixes) for row in shown.orderBy(F.xxhash64("suffixes")).limit(_PER_RANGE * n_ranges).collect())
    splitters = sorted({examples[len(examples) * i // n_ranges] for i in range(1, n_ranges)}) if examples else []

    shared = single.join(twice, "anchor", "left_semi").groupBy("_print").agg(F.collect_set("anchor").alias("anchors"))
    runs = texts.join(shared, "_print").mapInArrow(_runs(splitters, size, anchor), _RUN)
    found = materialize(runs.groupBy("range").applyInArrow(_merge(splitters, size, anchor), _FOUND))

    windows = found.where("high is not null")
    again = windows.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.count("_id").alias("open")).where("n > 1 and open > 0")
    late = windows.where("_id is not null").join(again, ["high", "low"], "left_semi")
    cuts = (
        found.where("high is null")
        .unionByName(late)
        .groupBy("_id", "_print")
        .agg(F.collect_set(F.struct("begin", "end")).alias("_cuts"))
    )
    names = [name for name in docs.columns if name not in _KEPT.names]
    return (
        docs.select(*names, *[column.alias(name) for name, column in keys.items()])
        .join(materialize(cuts), ["_id", "_print"], "left")
        .withColumn("_left", _without(F.col("text"), F.col("_cuts")))
        .select(*names, "_left.*")
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that occur elsewhere, and its hash."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_strings(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )

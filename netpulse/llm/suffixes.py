"""Remove text that an earlier document has already, by distributed suffix arrays over bytes.

A suffix counts by its first 50 bytes.  Its leading tokens are the 24 bytes inside
them with the smallest hash, so equal suffixes have equal leading tokens, and about
14 neighbours in a text share theirs.  Neighbours travel as one piece of text, as
sending each suffix alone would take 50 times the input.

* Shelves of documents first tell which leading tokens occur in several documents;
  only suffixes with such tokens can be repeats.
* Splitters, sampled from documents chosen by hash, cut the range of leading tokens
  into buckets.  Tokens so frequent that several splitters fall on them are dealt
  over all buckets between.
* A bucket sorts its suffixes by multikey quicksort, eight bytes at a time.  In each
  run of equal ones, all but those of the smallest document are repeats.
* Suffixes of tokens that several buckets share are then compared across these.

Texts are compared byte by byte; hashes only choose where.  A piece that many
documents of a shelf have is sent once.  The numbers of shelves and buckets follow
the amount of text, so that each fits a task's memory.

Null text is empty.  Texts shorter than a suffix never change; of equal longer texts
all but the one with the smallest key lose everything.  Keys are distinct and not
null.  Removal can cut characters in two, so the rest is returned as bytes.  An empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.textcols import mixed, packed, powers, slices, text_bytes, unpacked

LENGTH, TOKEN, LEAD = 50, 8, 24
#: Bytes of text on a shelf, and of the table for each bucket; documents that splitters are sampled from, and tokens from each.
SHELF, BUCKET, SAMPLED, FROM_EACH = 2 << 20, 4 << 20, 1000, 64
#: Suffixes in a piece at most; only texts that repeat themselves at once have longer ones.
PIECE = 64

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LEADS = "bucket int, shelf int, leads binary, repeated binary"
_PIECES = "bucket int, shelf int, shared boolean, texts binary, sizes binary, ids binary, places binary"


class Pieces(NamedTuple):
    """Runs of neighbouring suffixes: first byte, number of suffixes, hash and first byte of the leading tokens, document."""

    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    at: np.ndarray
    doc: np.ndarray


def _tokens(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each byte on as a number."""
    return np.ndarray(max(0, len(data) - TOKEN + 1), kind, np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whole numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def pieces_of(data: np.ndarray, at: np.ndarray, placed: bool = True) -> Pieces:
    """Pieces of the texts that begin at `at`, whose last value is the end; leading tokens have a place if `placed`."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return Pieces(*[np.empty(0, np.int64)] * 2, np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    token = _tokens(data)
    hashes = mixed(token[: -2 * TOKEN] * np.uint64(0x9E3779B97F4A7C15) + token[TOKEN:-TOKEN] * np.uint64(0xD6E8FEB86659FD93) + token[2 * TOKEN :])
    low, span, width = hashes, 1, LENGTH - LEAD + 1
    while span < width:
        step = min(span, width - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    edges = np.unique(np.concatenate([np.flatnonzero(low[1:] != low[:-1]) + 1, at[:-1], np.maximum(at[1:] - LENGTH + 1, at[:-1])]))
    edges = edges[edges < n]
    size = np.diff(np.append(edges, n))
    doc = np.searchsorted(at, edges, "right") - 1
    whole = edges + LENGTH <= at[doc + 1]
    start, size, doc = edges[whole], size[whole], doc[whole]
    parts = -(-size // PIECE)
    if (parts > 1).any():
        number = _ranges(np.zeros(len(parts), np.int64), parts)
        start, size, doc = np.repeat(start, parts) + PIECE * number, np.minimum(np.repeat(size, parts) - PIECE * number, PIECE), np.repeat(doc, parts)
    lead = low[start]
    first = np.zeros(len(start), np.int64)
    for a in range(0, len(start) if placed else 0, 1 << 15):
        some = start[a : a + (1 << 15), None] + np.arange(width)
        first[a : a + (1 << 15)] = some[:, 0] + (hashes[some] == lead[a : a + (1 << 15), None]).argmax(1)
    return Pieces(start, size, lead, first, doc)


def sorted_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first bytes, and whether each differs from the one before.

    Multikey quicksort: all are sorted by their first token, and those that are
    equal so far by the next one.  Runs that are equal there too stay as they are.
    """
    token = _tokens(np.append(data, np.zeros(TOKEN, np.uint8)), ">u8")
    order = np.argsort(token[starts])
    new = np.ones(len(order), bool)
    for at in range(0, LENGTH, TOKEN):
        value = token[starts[order] + at] >> np.uint64(8 * max(0, at + TOKEN - LENGTH))
        differs = value[1:] != value[:-1]
        if at:
            group = np.cumsum(new) - 1
            uneven = np.zeros(group[-1] + 1, bool)
            uneven[group[1:][differs & ~new[1:]]] = True
            some = np.flatnonzero(uneven[group])
            moved = some[np.lexsort((value[some], group[some]))]
            order[some], value[some] = order[moved], value[moved]
            new[1:] |= value[1:] != value[:-1]
        else:
            new[1:] = differs
    return order, new


def _splitters(docs: DataFrame, rows: int, buckets: int) -> np.ndarray:
    """Leading tokens that cut the sampled ones into equal shares."""

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = text_bytes(part.column("text"))
            found = pieces_of(data, at)
            some = np.concatenate([x[:: -(-len(x) // FROM_EACH)] for x in np.split(found.at, np.searchsorted(found.doc, np.arange(1, len(at) - 1))) if len(x)] or [found.at])
            yield pa.RecordBatch.from_arrays([pa.array([data[i : i + LEAD].tobytes() for i in some], pa.binary())], ["lead"])

    chosen = docs.where(F.pmod(F.xxhash64("id"), F.lit(max(1, rows // SAMPLED))) == 0)
    leads = np.sort(np.array([row.lead for row in chosen.select("text").mapInArrow(sampled, "lead binary").collect()], f"S{LEAD}"))
    return leads[np.arange(1, buckets) * len(leads) // buckets] if len(leads) else leads


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else ([] for _ in fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def _runs(flags: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of true flags; a run ends where another piece opens."""
    first = flags.copy()
    first[1:] &= ~flags[:-1] | opens[1:]
    number = np.cumsum(first) - 1
    return np.flatnonzero(first), np.bincount(number[flags], minlength=int(first.sum()))


def _sent(rows: list[tuple], data: np.ndarray, start: np.ndarray, size: np.ndarray, ids: np.ndarray, places: np.ndarray, bucket: np.ndarray, shelf: int, shared: np.ndarray) -> None:
    """Add the pieces to `rows`, one row for each bucket."""
    target = 2 * bucket + shared
    order = np.argsort(target, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(target[order])) + 1) if len(order) else []:
        texts = data[_ranges(start[some], size[some] + LENGTH - 1)]
        rows.append((int(bucket[some[0]]), shelf, bool(shared[some[0]]), texts.tobytes(), size[some].astype(np.uint8).tobytes(), packed(ids[some]), packed(places[some])))


def _compared(rows: pa.Table, buckets: int) -> pa.Table:
    """Sort the suffixes of a bucket: places that are repeats, and pieces to compare across buckets."""
    settled = rows.filter(pc.is_null(rows.column("texts")))
    pieces = rows.filter(pc.is_valid(rows.column("texts"))).to_pylist()
    if not pieces:
        return settled
    data = np.frombuffer(b"".join(x["texts"] for x in pieces), np.uint8)
    size = np.frombuffer(b"".join(x["sizes"] for x in pieces), np.uint8).astype(np.int64)
    ids, places = (np.concatenate([unpacked(x[name]) for x in pieces]) for name in ("ids", "places"))
    n_pieces = [len(x["sizes"]) for x in pieces]
    shelf, shared = (np.repeat([x[name] for x in pieces], n_pieces) for name in ("shelf", "shared"))
    length = size + LENGTH - 1
    starts = _ranges(np.cumsum(length) - length, size)
    piece = np.repeat(np.arange(len(size)), size)
    order, new = sorted_suffixes(data, starts)
    ordered = ids[piece[order]]
    first = np.flatnonzero(new)
    later = np.empty(len(order), bool)
    later[order] = ordered > np.repeat(np.minimum.reduceat(ordered, first), np.diff(np.append(first, len(order))))
    opens = np.diff(piece, prepend=-1) > 0
    place = places[piece] + _ranges(np.zeros(len(size), np.int64), size)
    out = []
    run, lengths = _runs(later, opens)
    of = shelf[piece[run]]
    by_shelf = np.argsort(of, kind="stable")
    for some in np.split(by_shelf, np.flatnonzero(np.diff(of[by_shelf])) + 1) if len(run) else []:
        out.append((int(of[some[0]]) % buckets, int(of[some[0]]), False, None, packed(lengths[some]), None, packed(place[run[some]])))
    left = np.flatnonzero(~later & shared[piece])
    if len(left):
        token = _tokens(data)
        bucket = (mixed(token[starts[left]] + mixed(token[starts[left] + 21]) + mixed(token[starts[left] + LENGTH - TOKEN] + np.uint64(1))) >> np.uint64(48)).astype(np.int64)
        for number in np.unique(shelf[piece[left]]):
            some = left[shelf[piece[left]] == number]
            _sent(out, data, starts[some], np.ones(len(some), np.int64), ids[piece[some]], place[some], bucket[shelf[piece[left]] == number] % buckets, int(number), np.zeros(len(some), bool))
    return pa.concat_tables([settled, _rows(out, _PIECES).cast(settled.schema)])


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans (removed runs) and `kept`, the bytes that are left."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shelves, buckets = max(partitions, total.bytes // SHELF), max(partitions, total.bytes // BUCKET)
    splitters = _splitters(rows, total.rows, buckets)
    shelved = rows.withColumn("shelf", F.pmod(F.xxhash64("id"), F.lit(shelves)).cast("int"))

    def opened(rows: pa.Table) -> tuple[int, pa.RecordBatch]:
        rows = rows.sort_by("id").combine_chunks()
        return rows.column("shelf")[0].as_py(), rows.to_batches()[0]

    def found_in(batch: pa.RecordBatch, placed: bool) -> Pieces:
        """Pieces of a whole shelf, found slice by slice."""
        found, doc, byte = [], 0, 0
        for part in slices([batch], limit=1 << 19):
            data, at = text_bytes(part.column("text"))
            start, size, lead, first, of = pieces_of(data, at, placed)
            found.append((start + byte, size, lead, first + byte, of + doc))
            doc, byte = doc + part.num_rows, byte + len(data)
        return Pieces(*(np.concatenate(x) for x in zip(*found, strict=True)))

    def listed(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leads of a shelf in order, whether several of its documents have each, and where each bucket's begin."""
        order = np.argsort(pieces.lead, kind="stable")
        lead, doc = pieces.lead[order] >> np.uint64(16), pieces.doc[order]
        first = np.flatnonzero(np.diff(lead, prepend=lead[:1] + np.uint64(1)))
        several = np.maximum.reduceat(doc, first) > np.minimum.reduceat(doc, first) if len(first) else np.empty(0, bool)
        bucket = ((lead[first] >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
        return lead[first], several, np.searchsorted(bucket, np.arange(buckets + 1))

    def told(rows: pa.Table) -> pa.Table:
        shelf, batch = opened(rows)
        lead, several, edges = listed(found_in(batch, placed=False))
        return _rows([(i, shelf, packed(lead[a:b].astype(np.int64)), np.packbits(several[a:b]).tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a], _LEADS)

    def met(rows: pa.Table) -> pa.Table:
        """Which of its leads each shelf shares with another."""
        rows = rows.to_pylist()
        leads = [unpacked(x["leads"]) for x in rows]
        _, number, count = np.unique(np.concatenate(leads), return_inverse=True, return_counts=True)
        marks = np.split(count[number] > 1, np.cumsum([len(x) for x in leads])[:-1])
        return _rows([(x["bucket"], x["shelf"], None, np.packbits(mark).tobytes()) for x, mark in zip(rows, marks, strict=True)], _LEADS)

    def sent(rows: pa.Table, marks: pa.Table) -> pa.Table:
        """Pieces whose leads several documents have, to the buckets of their ranges."""
        if not rows.num_rows or not marks.num_rows:
            return _rows([], _PIECES)
        shelf, batch = opened(rows)
        ids = np.asarray(batch.column("id"))
        found = found_in(batch, placed=True)
        lead, repeated, edges = listed(found)
        for bucket, bits in zip(marks.column("bucket").to_pylist(), marks.column("repeated").to_pylist(), strict=True):
            a, b = edges[bucket : bucket + 2]
            repeated[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        start, size, lead, at, doc = (x[repeated[np.searchsorted(lead, found.lead >> np.uint64(16))]] for x in found)
        if not len(start):
            return _rows([], _PIECES)
        data, _ = text_bytes(batch.column("text"))
        # Pieces of equal sums of bytes times powers are compared with the first of them.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)))])
        sums = (sums[start + size + LENGTH - 1] - sums[start]) * powers(_INVERSE, len(data))[start]
        order = np.lexsort((doc, size, sums, lead))
        opens = np.ones(len(order), bool)
        opens[1:] = np.any([x[order][1:] != x[order][:-1] for x in (lead, sums, size)], axis=0)
        first = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        later = np.zeros(len(order), bool)
        later[order] = doc[order] > doc[first]
        model = np.empty(len(order), np.int64)
        model[order] = start[first]
        copies = np.flatnonzero(later)
        length = size[copies] + LENGTH - 1
        differs = data[_ranges(start[copies], length)] != data[_ranges(model[copies], length)]
        if differs.any():
            later[copies[np.unique(np.repeat(np.arange(len(copies)), length)[differs])]] = False
        # What an earlier document of the shelf has is settled and only passes by the buckets.
        out = [(shelf % buckets, shelf, False, None, packed(size[later]), None, packed(start[later]))]
        start, size, at, doc = start[~later], size[~later], at[~later], doc[~later]
        leading = np.ascontiguousarray(data[at[:, None] + np.arange(LEAD)]).view(f"S{LEAD}")[:, 0]
        low, high = np.searchsorted(splitters, leading), np.searchsorted(splitters, leading, "right")
        _sent(out, data, start, size, ids[doc], start, high - shelf % np.maximum(1, high - low), shelf, high - low > 1)
        return _rows(out, _PIECES)

    def compared(rows: pa.Table) -> pa.Table:
        return _compared(rows, buckets)

    def cleaned(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"id": pa.array([], pa.int64())} | {x: pa.array([], pa.int64()) for x in ("n_bytes", "n_removed", "n_spans")} | {"kept": pa.array([], pa.binary())})
        _, batch = opened(rows)
        data, at = text_bytes(batch.column("text"))
        depth = np.zeros(len(data) + 1, np.int32)
        for places, lengths in zip(repeats.column("places").to_pylist(), repeats.column("sizes").to_pylist(), strict=True):
            start, length = unpacked(places), unpacked(lengths)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + length + LENGTH - 1, -1)
        gone = np.cumsum(depth[:-1]) > 0
        opens = np.zeros(len(data), bool)
        opens[at[:-1][at[:-1] < len(data)]] = True
        first = np.zeros(len(data), bool)
        first[_runs(gone, opens)[0]] = True
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (gone, first))
        left = np.concatenate([[0], np.cumsum(np.diff(at) - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(left) - 1, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
        return pa.table({"id": batch.column("id"), "n_bytes": np.diff(at), "n_removed": removed, "n_spans": spans, "kept": kept})

    marks = shelved.groupBy("shelf").applyInArrow(told, _LEADS).groupBy("bucket").applyInArrow(met, _LEADS)
    pieces = shelved.groupBy("shelf").cogroup(marks.groupBy("shelf")).applyInArrow(sent, _PIECES)
    # The second time, only suffixes that several buckets share are left to compare.
    repeats = pieces.groupBy("bucket").applyInArrow(compared, _PIECES).groupBy("bucket").applyInArrow(compared, _PIECES)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return shelved.groupBy("shelf").cogroup(repeats.groupBy("shelf")).applyInArrow(cleaned, schema).withColumnRenamed("id", key)

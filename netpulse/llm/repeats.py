"""Remove passages that an earlier document has already, by fixed-block anchors.

Documents are dealt to shelves by a hash of their id, once.  Every non-
overlapping block of 25 words is indexed by its hash, and every rolling window
of 25 words of every document probes the index.  A repeat of 50 words or more
always covers a whole block, so only documents with a hit can take part in one.
Their hits are then extended: each run of 50-word windows that also occur in a
document with a smaller id is a maximal exact repeat, and its words go.

What is compared moves as columns of hashes in buckets.  A hash is sent once
per shelf, however many documents of the shelf have it, so a passage that a
third of all documents share takes one number from each shelf.

Null text has no words and stays null.  Texts of fewer words than a window
never change; of equal texts all but the one with the smallest id lose all
words.  Ids are distinct and not null.  An empty table gives an empty result.
All columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.textcols import Words, packed, shingles, unpacked, words

BLOCK = 25
WINDOW = 2 * BLOCK
#: Shelves and buckets for each shuffle partition; more of them even out the partitions.
SHELVES, BUCKETS = 4, 1

_PROBES = "bucket int, shelf int, hashes binary, docs binary, blocks binary"
_HITS = "shelf int, docs binary"
_WINDOWS = "bucket int, shelf int, hashes binary, ids binary, places binary"
_COVERED = "shelf int, places binary"


def _batch(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else ([] for _ in fields)
    return pa.table({name: pa.array(column, {"int": pa.int32(), "binary": pa.binary()}[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal hashes together, earlier entries first, and where each run of them begins."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _docs_of(found: Words) -> np.ndarray:
    return np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by bucket, with positions ascending in each, and where each bucket begins and the last ends."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated passages, and their numbers of words and of removed words."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shelves, buckets = SHELVES * partitions, BUCKETS * partitions
    shelf_name = "_shelf" + "_" * max(map(len, docs.columns))
    names = docs.columns
    shelved = docs.withColumn(shelf_name, F.pmod(F.xxhash64(key), F.lit(shelves)).cast("int"))

    def opened(rows: pa.Table) -> tuple[int, pa.Table, pa.Array]:
        """A shelf's number, its documents by id, and their texts."""
        rows = rows.sort_by(key)
        texts = rows.column(text).combine_chunks()
        return rows.column(shelf_name)[0].as_py(), rows, texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts

    def probes(rows: pa.Table) -> pa.Table:
        """Each hash of 25 words on a shelf, with its first document and whether it is an indexed block."""
        shelf, _, texts = opened(rows)
        found = words(texts)
        hashes, whole = shingles(found, BLOCK)
        at = np.flatnonzero(whole)
        if not len(at):
            return _batch([], _PROBES)
        doc = _docs_of(found)[at]
        block = (at - found.first[doc]) % BLOCK == 0
        hashes = hashes[at]
        order, starts = _runs(hashes)
        first = order[starts]
        block[first] = np.logical_or.reduceat(block[order], starts)
        # Documents that share a window on this shelf are hits already.
        sizes = np.diff(np.append(starts, len(order)))
        several = np.repeat(doc[order[np.append(starts[1:], len(order)) - 1]] != doc[first], sizes)
        rows = [(shelf % buckets, shelf, b"", packed(np.unique(doc[order[several]])), b"")]
        first.sort()
        hashes, doc, block = hashes[first], doc[first], block[first]
        order, edges = _by_bucket(hashes, buckets)
        short = hashes.astype("<u4")
        for bucket, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            if b > a:
                part = order[a:b]
                rows.append((bucket, shelf, short[part].tobytes(), packed(doc[part]), np.packbits(block[part]).tobytes()))
        return _batch(rows, _PROBES)

    def hits(rows: pa.Table) -> pa.Table:
        """Documents with a window that is an indexed block of another shelf, or shares one on its own."""
        marked: dict[int, list[np.ndarray]] = {}
        hashes, shelf, doc, block = [np.empty(0, "<u4")], [np.empty(0, int)], [np.empty(0, int)], [np.empty(0, bool)]
        for row in rows.to_pylist():
            ordinals = unpacked(row["docs"])
            if not row["hashes"]:
                marked.setdefault(row["shelf"], []).append(ordinals)
                continue
            hashes.append(np.frombuffer(row["hashes"], "<u4"))
            shelf.append(np.full(len(ordinals), row["shelf"]))
            doc.append(ordinals)
            block.append(np.unpackbits(np.frombuffer(row["blocks"], np.uint8), count=len(ordinals)).astype(bool))
        hashes, place, block = np.concatenate(hashes), np.concatenate(shelf) << 32 | np.concatenate(doc), np.concatenate(block)
        if len(hashes):
            order, starts = _runs(hashes)
            sizes = np.diff(np.append(starts, len(order)))
            shared = np.unique(place[order[np.repeat((sizes > 1) & np.logical_or.reduceat(block[order], starts), sizes)]])
            edges = np.flatnonzero(np.diff(shared >> 32, prepend=-1))
            for part in np.split(shared, edges[1:]) if len(shared) else []:
                marked.setdefault(int(part[0] >> 32), []).append(part & 0xFFFFFFFF)
        return _batch([(shelf, packed(np.unique(np.concatenate(parts)))) for shelf, parts in marked.items()], _HITS)

    def windows(rows: pa.Table, hit: pa.Table) -> pa.Table:
        """Each hash of 50 words in the documents with hits, with its place in the document of smallest id."""
        if not rows.num_rows or not hit.num_rows:
            return _batch([], _WINDOWS)
        shelf, rows, texts = opened(rows)
        chosen = np.unique(np.concatenate([unpacked(x) for x in hit.column("docs").to_pylist()]))
        found = words(texts.take(pa.array(chosen)))
        hashes, whole = shingles(found, WINDOW)
        at = np.flatnonzero(whole)
        if not len(at):
            return _batch([], _WINDOWS)
        doc = _docs_of(found)[at]
        place = chosen[doc] << 32 | at - found.first[doc]
        ids = np.asarray(rows.column(key).cast(pa.int64()))[chosen][doc]
        hashes = hashes[at]
        order, starts = _runs(hashes)
        first = order[starts]
        # On the shelf itself, all later documents of a run are covered.
        later = ids[order] != np.repeat(ids[first], np.diff(np.append(starts, len(order))))
        out = [(shelf % buckets, shelf, b"", b"", packed(np.sort(place[order[later]])))]
        # A document may have a window twice; both places are kept.
        first = np.sort(order[~later])
        hashes, ids, place = hashes[first], ids[first], place[first]
        order, edges = _by_bucket(hashes, buckets)
        # Equal hashes are taken for equal words from here on, so they are sent whole.
        for bucket, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            if b > a:
                part = order[a:b]
                out.append((bucket, shelf, hashes[part].astype("<u8").tobytes(), packed(ids[part]), packed(place[part])))
        return _batch(out, _WINDOWS)

    def covered(rows: pa.Table) -> pa.Table:
        """Places whose window a document with a smaller id has too."""
        out, hashes, shelf, ids, places = [], [], [], [], []
        for row in rows.to_pylist():
            if not row["ids"]:
                out.append((row["shelf"], row["places"]))
                continue
            hashes.append(np.frombuffer(row["hashes"], "<u8"))
            ids.append(unpacked(row["ids"]))
            places.append(unpacked(row["places"]))
            shelf.append(np.full(len(ids[-1]), row["shelf"]))
        if hashes:
            hashes, shelf, ids, places = map(np.concatenate, (hashes, shelf, ids, places))
            order, starts = _runs(hashes)
            least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
            later = order[ids[order] > least]
            later = later[np.lexsort((places[later], shelf[later]))]
            edges = np.flatnonzero(np.diff(shelf[later], prepend=-1))
            for part in np.split(later, edges[1:]) if len(later) else []:
                out.append((int(shelf[part[0]]), packed(places[part])))
        return _batch(out, _COVERED)

    def cleaned(rows: pa.Table, cover: pa.Table) -> pa.Table:
        """Documents of a shelf without the words that covered windows hold."""
        if not rows.num_rows:
            return pa.table({name: pa.array([], rows.column(name).type) for name in names} | dict.fromkeys(("n_words", "n_removed"), pa.array([], pa.int64())))
        _, rows, texts = opened(rows)
        found = words(texts)
        n = len(found.hashes)
        depth = np.zeros(n + 1, np.int32)
        for places in cover.column("places").to_pylist():
            places = unpacked(places)
            start = found.first[places >> 32] + (places & 0xFFFFFFFF)
            depth += np.bincount(start, minlength=n + 1).astype(np.int32) - np.bincount(start + WINDOW, minlength=n + 1).astype(np.int32)
        gone = np.cumsum(depth[:-1]) > 0
        n_words = np.diff(found.first)
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
        kept = texts.to_pylist()
        for i in np.flatnonzero(n_removed):
            a, b = found.first[i], found.first[i + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]])))
            spans = zip(found.starts[a + edges[::2]], found.ends[a + edges[1::2] - 1], strict=True)
            # Removed words leave one blank between what stood around them.
            kept[i] = b" ".join(found.data[x:y].tobytes() for x, y in spans).decode()
        out = rows.set_column(rows.schema.get_field_index(text), text, pa.array(kept, pa.string())).drop_columns([shelf_name])
        return out.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))

    hit = shelved.groupBy(shelf_name).applyInArrow(probes, _PROBES).groupBy("bucket").applyInArrow(hits, _HITS)
    cover = shelved.groupBy(shelf_name).cogroup(hit.groupBy("shelf")).applyInArrow(windows, _WINDOWS).groupBy("bucket").applyInArrow(covered, _COVERED)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return shelved.groupBy(shelf_name).cogroup(cover.groupBy("shelf")).applyInArrow(cleaned, schema)

"""Short codes for vectors: product codebooks learned over tries of distinct parts.

Every component becomes a whole number and every vector is cut into equal parts.
Each position has a codebook of a few entries, and a part's code is the number of
the nearest entry.  The distinct parts of a task's rows form a trie, one component
a level.  A traversal goes down in depth-first order, a block of neighbouring
leaves at a time, and adds up the distances to all entries once for each common
beginning.  At the leaves it takes the nearest entry and adds the part to that
entry's sum as often as vectors have it.  Tasks send only these sums, so a round
moves as much for any number of vectors.  All arithmetic is in whole numbers and
gives the same codes however the rows are dealt.

Vectors that are null or hold null or non-finite components have no code.  Shorter
vectors count as ending in zeros.  Components are held within 2**26 after scaling,
so that distances of up to 512 of them fit 64 bits.  With fewer vectors than
entries, codebooks have as many entries as there are vectors.  Repeated rows count
each.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.sources.storage import computed_once

BOUND = 1 << 26
#: Components in one trie at most, and leaves that are traversed at once.
TRIE, LEAVES = 1 << 20, 1 << 14


class Codes(NamedTuple):
    """Codebooks (part, entry, component) and a table of codes: key, code, error, other columns asked for."""

    codebooks: np.ndarray
    table: DataFrame

    def sha256(self) -> str:
        """Checksum of all entries' components in order, as decimal numbers with commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled components rounded down, one row of `width` for each vector."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    inside = np.arange(width) < lengths[:, None]
    out[inside] = np.clip(np.floor(flat * scale), -BOUND, BOUND)
    return out


def trie(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts in lexicographic order, how often each occurs, and the leaf of every part."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    first = np.flatnonzero(new)
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return ordered[first], np.diff(np.append(first, len(parts))), leaf


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every leaf, the first of equally near ones, and the squared distance."""
    found, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for low in range(0, len(leaves), LEAVES):
        block = leaves[low : low + LEAVES]
        # A leaf opens a node on every level from the first component on that differs from the leaf before.
        opens = np.ones(block.shape, bool)
        opens[1:] = np.logical_or.accumulate(block[1:] != block[:-1], axis=1)
        node, summed = np.zeros(len(block), np.int64), np.zeros((1, len(entries)), np.int64)
        for level in range(block.shape[1]):
            first = np.flatnonzero(opens[:, level])
            summed = summed[node[first]] + (block[first, level, None] - entries[:, level]) ** 2
            node = np.cumsum(opens[:, level]) - 1
        best = summed.argmin(1)
        found[low : low + LEAVES] = best[node]
        distance[low : low + LEAVES] = summed[np.arange(len(best)), best][node]
    return found, distance


def _learned(tries: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts that were nearest, rounded down."""
    n_parts, n_entries, width = codebooks.shape

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for part, leaves, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                leaves, counts = np.frombuffer(leaves, "<i4").reshape(-1, width).astype(np.int64), np.frombuffer(counts, "<i4").astype(np.int64)
                entry, _ = nearest(leaves, codebooks[part])
                np.add.at(sums[part], entry, np.concatenate([leaves * counts[:, None], counts[:, None]], 1))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["place", "value"])

    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for row in tries.mapInArrow(added, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[row.place] = row.value
    sums = sums.reshape(n_parts, n_entries, width + 1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), codebooks)


def compress(
    table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()
) -> Codes:
    """Learn codebooks from all vectors and encode each: `code` (two hex digits a part) and `error` (squared distance).

    Codebooks begin as the parts of the vectors with the smallest keys.
    """
    others = {f"_{i}": name for i, name in enumerate(keep)}
    rows = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), *(F.col(name).alias(short) for short, name in others.items()))
    rows = rows.where("v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // parts)
    first = rows.select("id", "v").orderBy("id", "v").limit(entries).toArrow().column("v").combine_chunks()
    codebooks = np.ascontiguousarray(whole_numbers(first, parts * width, scale).reshape(-1, parts, width).transpose(1, 0, 2))
    step = max(1, TRIE // (parts * width))

    def planted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                numbers = whole_numbers(batch.column("v").slice(low, step), parts * width, scale)
                tries = [trie(numbers[:, part * width : (part + 1) * width]) for part in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([x[0].astype("<i4").tobytes() for x in tries]), pa.array([x[1].astype("<i4").tobytes() for x in tries])],
                    ["part", "leaves", "counts"],
                )

    if len(first):
        tries = computed_once(rows.select("v").mapInArrow(planted, "part int, leaves binary, counts binary"))
        for _ in range(rounds):
            codebooks = _learned(tries, codebooks)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                piece = batch.slice(low, step)
                numbers = whole_numbers(piece.column("v"), parts * width, scale)
                codes, error = np.empty((len(numbers), parts), np.uint8), np.zeros(len(numbers), np.int64)
                for part in range(parts):
                    leaves, _, leaf = trie(numbers[:, part * width : (part + 1) * width])
                    entry, distance = nearest(leaves, codebooks[part])
                    codes[:, part] = entry[leaf]
                    error += distance[leaf]
                columns = [piece.column("id"), pa.array([row.tobytes().hex() for row in codes]), pa.array(error), *(piece.column(x) for x in others)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "code", "error", *others])

    types = dict(rows.dtypes)
    schema = ", ".join([f"id {types['id']}", "code string", "error long", *(f"{x} {types[x]}" for x in others)])
    return Codes(codebooks, rows.mapInArrow(encoded, schema).withColumnsRenamed({"id": key, **others}))

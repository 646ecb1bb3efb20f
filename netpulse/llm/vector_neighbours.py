"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random to eight dimensions, in several tables,
and decoded to the nearest point of the E8 lattice.  Each vector is entered at
its own lattice point and at the neighbouring ones that it lies closest to.
Vectors that meet at a point in any table are compared by their cosine in
double precision.  A pair that meets more than once is counted at the first
place only, which both vectors tell from their own points, so no pair is ever
sent anywhere.  Points with very many vectors are compared block by block.

Equal vectors are compared as one and counted as many.  Vectors that are null,
zero or hold null or non-finite values are linked with nothing; vectors of each
length are compared among themselves.  An empty table gives an empty result.
Ids are distinct and not null; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import connected, roots
from netpulse.sources.storage import computed_once

#: Vectors of a lattice point that are compared at once.
BLOCK = 2000


class Lattice(NamedTuple):
    """Tables of projections; a larger scale gives smaller cells, for more vectors."""

    tables: int = 8
    neighbours: int = 1
    scale: float = 2.0
    seed: int = 7


def shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        whole[row, [i, j]] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(1) % 2 == 0]])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole or half coordinates with an even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        point = np.rint(x)
        error = x - point
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(error[odd]).argmax(1)
        point[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(unit: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Numbers of the lattice points of each vector: (vectors, tables, own and neighbouring points)."""
    rng = np.random.default_rng([lattice.seed, unit.shape[1]])
    around = shortest_points()
    out = np.empty((len(unit), lattice.tables, 1 + lattice.neighbours), np.int64)
    for table in range(lattice.tables):
        place = lattice.scale * unit @ rng.normal(size=(unit.shape[1], 8)) / np.sqrt(8)
        own = nearest_point(place)
        closest = np.argsort(-((place - own) @ around.T), axis=1, kind="stable")[:, : lattice.neighbours]
        for at, point in enumerate([own, *(own + around[closest[:, i]] for i in range(lattice.neighbours))]):
            out[:, table, at] = np.ascontiguousarray(2 * point).astype(np.int8).view(np.int64)[:, 0]
    return out


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors, all of one length, as unit rows."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Divided by the largest value first, so that no square overflows or vanishes.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(table: DataFrame, cosine: float = 0.9, lattice: Lattice = Lattice(), key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector: n_links, the others within the cosine, and component_id, the smallest id reachable by links."""
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    fit = F.expr("v is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    usable = rows.where(fit).withColumn("v", F.expr("transform(v, x -> x + 0D)"))
    classes = usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight"))

    def entered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            lengths = pc.list_value_length(mixed.column("v"))
            for length in pc.unique(lengths):
                batch = mixed.filter(pc.equal(lengths, length))
                found = cells(_unit(batch.column("v")), lattice)
                n, tables, places = found.shape
                order = np.repeat(np.arange(n), tables * places)
                taken = batch.take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), length.as_py(), np.int32)), pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), places), n)), pa.array(found.ravel()), *(taken.column(x) for x in ("id", "weight", "v"))],
                    ["length", "lattice", "cell", "id", "weight", "v"],
                )

    entries = classes.select("id", "weight", "v").mapInArrow(entered, "length int, lattice int, cell long, id long, weight long, v array<double>")
    meeting = entries.groupBy("length", "lattice", "cell").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    parts = entries.join(meeting, ["length", "lattice", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
    parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Each two blocks of a crowded point meet once; points of one block share lots.
    lots = 8 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lot = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("lattice", "cell"), F.lit(lots))).otherwise(-1 - F.pmod(F.xxhash64("lattice", "cell"), F.lit(1 << 60)))
    parts = parts.select("length", lot.alias("lot"), "lattice", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "weight", "v")

    def compared(rows: pa.Table) -> pa.Table:
        """Links counted at the lattice points of a lot, and a forest of them."""
        rows = rows.combine_chunks().sort_by([("lattice", "ascending"), ("cell", "ascending")])
        apart = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
        lattice_table, cell, part, ids, weight = (np.asarray(rows.column(x)) for x in ("lattice", "cell", "part", "id", "weight"))
        unit = _unit(rows.column("v").combine_chunks())
        edges = np.flatnonzero(np.concatenate([[True], (lattice_table[1:] != lattice_table[:-1]) | (cell[1:] != cell[:-1]), [True]]))
        pairs = [np.empty((2, 0), int)]
        for low, high in zip(edges, edges[1:], strict=False):
            for row in range(low, high, 500):
                a, b = np.nonzero(unit[row : min(row + 500, high)] @ unit[low:high].T >= cosine)
                a, b = a + row, b + low
                first = (a < b) & ((part[a] != part[b]) | (not apart))
                pairs.append(np.stack([a[first], b[first]]))
        a, b = np.concatenate(pairs, 1)
        if len(a):
            # A pair counts where it meets first: in the first table, at the smallest point.
            points = cells(unit, lattice)
            counted = []
            for low in range(0, len(a), 1 << 17):
                x, y = a[low : low + (1 << 17)], b[low : low + (1 << 17)]
                for earlier in range(lattice.tables):
                    of_x, of_y = points[x, earlier][:, :, None], points[y, earlier][:, None, :]
                    before = (lattice_table[x] > earlier)[:, None, None] | (lattice_table[x] == earlier)[:, None, None] & (of_x < cell[x][:, None, None])
                    new = ~((of_x == of_y) & before).any((1, 2))
                    x, y = x[new], y[new]
                counted.append(np.stack([x, y]))
            a, b = np.concatenate(counted, 1)
        nodes, node = np.unique(ids, return_inverse=True)
        n_links = np.bincount(node[a], weight[b], len(nodes)) + np.bincount(node[b], weight[a], len(nodes))
        root = roots(len(nodes), node[a], node[b])
        some = np.flatnonzero(n_links)
        return pa.table({"a": nodes[some], "b": nodes[root[some]], "n": n_links[some].astype(np.int64)})

    links = computed_once(parts.groupBy("length", "lot", "low", "high").applyInArrow(compared, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    groups = connected(links.select("a", "b")).withColumnRenamed("node", "class")
    classed = usable.join(classes.select("v", F.col("id").alias("class"), "weight"), "v").select("id", "class", "weight")
    found = classed.join(counts, "class", "left").join(groups, "class", "left")
    found = found.select("id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    return rows.select("id").join(found, "id", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))

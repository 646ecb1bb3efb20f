"""Groups of texts whose word shingles are nearly the same, by adaptive prefixes.

The shingles of a text are ordered from rare to frequent, by counts over all
documents.  Two texts that are similar enough must share a shingle among the
first few of both.  Every text gets a longer prefix if that is estimated to
leave fewer candidates, and two texts are then candidates only if they share as
many more prefix shingles.  Candidates must also pass bounds on size and on
parity bitmaps, whose length grows with the text.  What is left joins documents
to small families, in which pairs are verified exactly: no link is lost or
invented at any size of a family; large ones are compared block by block.

Texts with equal sets are linked where they are read, so a text that a third of
all documents have is sent on once per slice of the input.  Those of different
slices are linked by a fingerprint of the set; where texts are compared, the one
of smallest id stands for all of them, so copies add no pairs.

A text with fewer words than a shingle has one, all its words.  A null text, or
one without words, has none and is linked with nothing.  Ids are distinct and
not null.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import connected, roots
from netpulse.llm.textcols import mixed, packed, shingles, slices, unpacked, words
from netpulse.sources.storage import computed_once

#: Counters of the frequency sketch, and the pieces it is added up in.
COUNTERS, PIECES, SALTS = 1 << 20, 32, 64
#: Documents of a family that are compared at once, and up to how many with one shingle are compared pair by pair.
BLOCK, FEW = 1000, 128
#: Most shingles that two prefixes may have to share; it must fit the low bits next to a size.
LONGEST_MATCH, MATCH_BITS = 6, 3

_POSTINGS = "bucket int, shingles binary, ids binary, sizes binary, bitmaps binary, prints binary, others binary"
#: How two documents are joined: by equal sets, as neighbours under a frequent shingle, or by counted matches.
EQUAL, GROUPED, COUNTED = 0, 1, 2
_LINKS = "a long, b long, how int, shared int, needed int"


def _sets_of_slice(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin and the last end."""
    found = words(texts, lower=True)
    n_words = np.diff(found.first)
    hashes, whole = shingles(found, size)
    doc = np.repeat(np.arange(len(texts)), n_words)
    hashes, doc = [hashes[whole]], [doc[whole]]
    for length in np.unique(n_words[(n_words > 0) & (n_words < size)]):
        short = np.flatnonzero(n_words == length)
        hashes.append(mixed(shingles(found, int(length))[0][found.first[short]] + np.uint64(length)))
        doc.append(short)
    hashes, doc = np.concatenate(hashes), np.concatenate(doc)
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.uint16) if len(texts) < 1 << 16 else doc[order], kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin and the last end."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    found = [_sets_of_slice(part.column("text"), size) for part in slices([batch])]
    if not found:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    sizes = np.concatenate([np.diff(at) for _, at in found])
    return np.concatenate([hashes for hashes, _ in found]), np.concatenate([[0], np.cumsum(sizes)])


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent shingles are, in quarters of a power of two, by their lowest bits; of a fixed size."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts = np.zeros(COUNTERS, np.int64)
        for part in slices(batches):
            hashes, _ = shingle_sets(part.column("text"), size)
            counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        salt = TaskContext.get().partitionId() % SALTS
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([salt] * PIECES, pa.int32()), pa.array([packed(x) for x in counts.reshape(PIECES, -1)])], ["piece", "salt", "counts"])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(unpacked(x.as_py()) for x in rows.column("counts"))
        return pa.table({"piece": rows.column("piece")[:1], "salt": pa.array([0], pa.int32()), "counts": pa.array([packed(total)])})

    schema = "piece int, salt int, counts binary"
    sums = docs.select("text").mapInArrow(counted, schema).groupBy("piece", "salt").applyInArrow(added, schema).groupBy("piece").applyInArrow(added, schema)
    total = np.zeros((PIECES, COUNTERS // PIECES), np.int64)
    for row in sums.toLocalIterator():
        total[row.piece] = unpacked(row.counts)
    return np.round(4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of n a similar set may lack."""
    return n - -(-percent * n // 100)


def _matches(cost: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """How many prefix shingles each set asks for, given how many sets have its first shingles, added up."""
    n = np.diff(at)
    least = _prefix(n, percent)
    # A prefix longer by one shingle asks for one more match; each candidate costs a verification.
    matches, best = np.ones(len(n), int), np.full(len(n), np.inf)
    for match in range(1, LONGEST_MATCH + 1):
        read = cost[np.minimum(at[:-1] + least + match, at[1:])] - cost[at[:-1]]
        estimate = read + read / match * 20
        better = (estimate < best) & (least + match <= n)
        matches[better], best[better] = match, estimate[better]
    return matches


def _most_changes(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles only one of two similar sets can have, from the sum of their sizes."""
    return (100 - percent) * n // (100 + percent)


def _changed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


def clusters(bitmaps: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """A cluster number for each set, so that similar sets are in one cluster.

    Changed bits are a distance: two sets whose distances from a third differ by
    more than similar sets may differ are not similar.
    """
    label, number = np.zeros(len(n), int), 0
    open_groups = [np.arange(len(n))]
    while open_groups:
        group = open_groups.pop()
        if len(group) <= BLOCK:
            differ = _changed(bitmaps[group][:, None], bitmaps[group])
            root = roots(len(group), *np.nonzero(differ <= _most_changes(n[group][:, None] + n[group], percent)))
            label[group], number = number + root, number + len(group)
            continue
        far = _changed(bitmaps[group], bitmaps[group[0]])
        order = np.argsort(far, kind="stable")
        group, far = group[order], far[order]
        cuts = np.flatnonzero(np.diff(far) > _most_changes(2 * n[group].max(), percent)) + 1
        nearest, *rest = np.split(group, cuts)
        label[nearest], number = number, number + 1
        open_groups += rest
    return label


def _first_of_equals(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each set, the smallest id of those with the same fingerprint."""
    _, same = np.unique(prints, return_inverse=True)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, same, ids)
    return least[same]


def _candidates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents: equal sets, and pairs that share prefix shingles, with their number in each bucket."""
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(_frequencies(docs, size))

    def by_bucket(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Buckets that have some of the hashes, and the places of those."""
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(edges)):
            yield int(number), order[edges[number] : edges[number + 1]]

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = sent.value
        for part in slices(batches):
            part = part.take(pc.sort_indices(part.column("id")))
            ids = np.asarray(part.column("id"))
            hashes, at = shingle_sets(part.column("text"), size)
            n = np.diff(at)
            sums = np.concatenate([[0], np.cumsum(mixed(hashes))]).astype(np.uint64)
            prints = mixed(sums[at[1:]] - sums[at[:-1]] + n.astype(np.uint64))
            _, first, same = np.unique(prints, return_index=True, return_inverse=True)
            chosen = first[same]
            copies = np.flatnonzero((chosen != np.arange(len(n))) & (n > 0))
            firsts = np.flatnonzero((chosen == np.arange(len(n))) & (n > 0))
            doc = np.repeat(np.arange(len(n)), n)
            bits = np.bincount(doc * 128 + (hashes >> np.uint64(57)).astype(np.int64), minlength=128 * len(n)) & 1
            bitmaps = np.packbits(bits.reshape(-1, 128).astype(bool), axis=1)
            # Rare shingles first; only the first of equal sets goes on.
            rank = frequency[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
            order = np.argsort(doc << 8 | rank, kind="stable")
            # Whole numbers add up to the same in every slice, so equal sets have equal prefixes.
            matches = _matches(np.concatenate([[0], np.cumsum(np.rint(np.exp2(rank[order] / 4)).astype(np.int64))]), at, percent)
            early = np.arange(len(doc)) - at[doc] < (_prefix(n, percent) + matches)[doc]
            early &= chosen[doc] == doc
            hashes, doc = hashes[order][early], doc[early]
            rows = [(int(ids[0] % buckets), b"", packed(ids[copies]), b"", b"", b"", packed(ids[chosen[copies]]))] if len(copies) else []
            for number, some in by_bucket(prints[firsts]):
                of = firsts[some]
                rows.append((number, b"", packed(ids[of]), b"", b"", prints[of].tobytes(), b""))
            for number, some in by_bucket(hashes):
                of = doc[some]
                rows.append((number, hashes[some].tobytes(), packed(ids[of]), (n[of] << MATCH_BITS | matches[of]).astype("<u4").tobytes(), bitmaps[of].tobytes(), prints[of].tobytes(), b""))
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])], ["bucket", "shingles", "ids", "sizes", "bitmaps", "prints", "others"])

    def possible(rows: pa.Table) -> pa.Table:
        """Per bucket, the pairs that share prefix shingles and may be similar."""
        found, firsts, equal = [], [], [np.empty((2, 0), np.int64)]
        for row in rows.to_pylist():
            ids, prints = unpacked(row["ids"]), np.frombuffer(row["prints"], "<u8")
            if row["others"]:
                equal.append(np.stack([ids, unpacked(row["others"])]))
            elif not row["shingles"]:
                firsts.append((prints, ids))
            else:
                found.append((np.frombuffer(row["shingles"], "<u8"), ids, np.frombuffer(row["sizes"], "<u4").astype(np.int64), np.frombuffer(row["bitmaps"], "<u8").reshape(-1, 2), prints))
        if firsts:
            prints, ids = map(np.concatenate, zip(*firsts, strict=True))
            least = _first_of_equals(prints, ids)
            equal.append(np.stack([ids, least])[:, ids != least])
        a, b = np.concatenate(equal, 1)
        links = [np.stack([a, b, np.full(len(a), EQUAL), np.ones_like(a), np.ones_like(a)], 1)]
        if found:
            hashes, ids, n, bitmaps, prints = map(np.concatenate, zip(*found, strict=True))
            ids = _first_of_equals(prints, ids)
            order = np.lexsort((ids, n, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (ids[order][1:] != ids[order][:-1])
            order = order[new]
            edge = hashes[order][1:] != hashes[order][:-1]
            starts = np.flatnonzero(np.concatenate([[True], edge]))
            run_size = np.diff(np.append(starts, len(order)))
            # Most shingles are in one document only.
            order = order[np.repeat(run_size > 1, run_size)]
            run_size = run_size[run_size > 1]
            starts = np.cumsum(run_size) - run_size
            ids, n, bitmaps = ids[order], n[order] >> MATCH_BITS, bitmaps[order]
            matches = np.concatenate([x[2] for x in found])[order] & (1 << MATCH_BITS) - 1
            nodes, first, node = np.unique(ids, return_index=True, return_inverse=True)
            left = np.repeat(starts + run_size, run_size) - np.arange(len(ids)) - 1
            left[np.repeat(run_size > FEW, run_size)] = 0
            pairs = [np.empty(0, np.int64)]
            for step in range(1, FEW):
                a = np.flatnonzero(left >= step)
                b = a + step
                close = (100 * n[a] >= percent * n[b]) & (_changed(bitmaps[a], bitmaps[b]) <= _most_changes(n[a] + n[b], percent))
                a, b = node[a[close]], node[b[close]]
                pairs.append(np.minimum(a, b) * len(nodes) + np.maximum(a, b))
            pairs, shared = np.unique(np.concatenate(pairs), return_counts=True)
            if len(pairs):
                a, b = np.divmod(pairs, len(nodes))
                needed = np.minimum(matches[first[a]], matches[first[b]])
                links.append(np.stack([nodes[a], nodes[b], np.full(len(a), COUNTED), shared, needed], 1))
            grouped = [np.empty((2, 0), np.int64)]
            for start, length in zip(starts[run_size > FEW], run_size[run_size > FEW], strict=True):
                inside = slice(start, start + length)
                # Sizes ascend; a gap between them that similar sets can't have parts the run.
                parts = np.split(np.arange(start, start + length), np.flatnonzero(100 * n[inside][:-1] < percent * n[inside][1:]) + 1)
                for part in parts:
                    label = clusters(bitmaps[part], n[part], percent)
                    order = np.argsort(label, kind="stable")
                    same = np.flatnonzero(np.diff(label[order]) == 0)
                    grouped.append(np.stack([node[part[order[same]]], node[part[order[same + 1]]]]))
            root = roots(len(nodes), *np.concatenate(grouped, 1))
            joined = np.flatnonzero(root != np.arange(len(nodes)))
            links.append(np.stack([nodes[joined], nodes[root[joined]], np.full(len(joined), GROUPED), np.ones_like(joined), np.ones_like(joined)], 1))
        links = np.concatenate(links)
        return pa.table({"a": links[:, 0], "b": links[:, 1], **{c: links[:, i].astype(np.int32) for i, c in enumerate(("how", "shared", "needed"), 2)}})

    return docs.mapInArrow(postings, _POSTINGS).groupBy("bucket").applyInArrow(possible, _LINKS)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Which hash prefixes an odd number of a set's hashes have; between two and four bits for each hash."""
    width = max(6, int(2 * len(hashes)).bit_length())
    counts = np.bincount((hashes >> np.uint64(64 - width)).astype(np.int64), minlength=1 << width)
    return np.packbits((counts & 1).astype(bool))


def folded(bitmap: np.ndarray, size: int) -> np.ndarray:
    """The bitmap that the same set has with shorter prefixes, `size` bytes long."""
    bits = np.unpackbits(bitmap).reshape(size * 8, -1)
    return np.packbits(np.bitwise_xor.reduce(bits, axis=1))


def _near_pairs(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets can be similar by their bitmaps."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, at = shingle_sets(part.column("text"), size)
            maps = [parity_bitmap(hashes[low:high]).tobytes() for low, high in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(at)), pa.array(maps, pa.binary())], ["id", "n", "bits"])

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = _most_changes(np.asarray(batch.column("n_a")) + np.asarray(batch.column("n_b")), percent)
            kept = []
            for x, y, limit in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), most, strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                if len(x) != len(y):
                    x, y = (folded(z, min(len(x), len(y))) for z in (x, y))
                kept.append(bool(np.bitwise_count(x ^ y).sum(dtype=np.int64) <= limit))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    maps = computed_once(docs.join(wanted, "id", "left_semi").mapInArrow(summed, "id long, n long, bits binary"))
    for side in ("a", "b"):
        pairs = pairs.join(maps.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    return pairs.mapInArrow(near, "a long, b long")


def similar_pairs(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least `percent` of their union."""
    m, n = len(at) - 1, np.diff(at)
    doc = np.repeat(np.arange(m), n)
    _, token, count = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.lexsort((token, count[token], doc))
    token, cost = token[order], np.concatenate([[0], np.cumsum(count[token[order]])])
    matches = _matches(cost, at, percent)
    early = np.arange(len(doc)) - at[doc] < (_prefix(n, percent) + matches)[doc]
    shared = count[token] > 1

    def overlaps(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen shingles each two sets share."""
        total = np.zeros((m, m), np.float32)
        used, column = np.unique(token[chosen], return_inverse=True)
        rows = doc[chosen]
        for low in range(0, len(used), 4096):
            inside = (column >= low) & (column < low + 4096)
            dense = np.zeros((m, min(4096, len(used) - low)), np.float32)
            dense[rows[inside], column[inside] - low] = 1
            total += dense @ dense.T
        return total

    candidate = np.triu(overlaps(early & shared) >= np.minimum(matches[:, None], matches[None, :]), 1)
    if not candidate.any():
        return np.empty(0, int), np.empty(0, int)
    a, b = np.nonzero(candidate)
    common = overlaps(shared)[a, b].astype(np.int64)
    similar = 100 * common >= percent * (n[a] + n[b] - common)
    return a[similar], b[similar]


def _verified(docs: DataFrame, possible: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents of a family, as a forest for each block of them."""
    lots = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    families = connected(possible)
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # Each two blocks of a family meet once; families of one block share lots.
    tasks = members.select(
        F.col("node").alias("id"),
        F.col("component").alias("family"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        "block",
        "blocks",
    ).select(
        "id",
        "family",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(lots))).otherwise(-1 - F.col("family")).alias("lot"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("family", "ascending"), ("id", "ascending")])
        family, ids = np.asarray(rows.column("family")), np.asarray(rows.column("id"))
        edges = np.append(np.flatnonzero(np.diff(family, prepend=family[0] - 1)), len(family))
        links = [np.empty((0, 2), np.int64)]
        for low, high in zip(edges, edges[1:], strict=False):
            hashes, at = shingle_sets(rows.column("text").slice(low, high - low).combine_chunks(), size)
            root = roots(high - low, *similar_pairs(hashes, at, percent))
            joined = np.flatnonzero(root != np.arange(high - low))
            links.append(np.stack([ids[low + joined], ids[low + root[joined]]], 1))
        links = np.concatenate(links)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return docs.join(tasks, "id").groupBy("lot", "low", "high").applyInArrow(verify, "a long, b long")


def copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, component_id) of all documents that are linked with another.

    Two are linked if the intersection of their sets of `size`-word shingles is
    at least `percent` of the union; component_id is the smallest id reachable.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    links = computed_once(_candidates(rows, size, percent))
    counted = links.where(F.col("how") == COUNTED).groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))
    near = _near_pairs(rows, computed_once(counted.where("shared >= needed").select("a", "b")), size, percent)
    grouped = links.where(F.col("how") == GROUPED).select("a", "b")
    verified = _verified(rows, near.union(grouped), size, percent)
    found = connected(verified.union(links.where(F.col("how") == EQUAL).select("a", "b")))
    return found.withColumnsRenamed({"node": key, "component": "component_id"})


def shingle_counts(docs: DataFrame, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_shingles): the size of every document's set."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(shingle_sets(part.column("text"), size)[1]))], ["id", "n_shingles"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(counted, "id long, n_shingles long").withColumnRenamed("id", key)

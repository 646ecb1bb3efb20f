"""Spelling variants of words, by a dictionary of pairs of trie nodes.

All words form a trie, and all reversed words another.  A word's beginning up to a
letter is a node of the first, its end from there on a node of the second, so two
numbers stand for a word at any position, with the letter there skipped or not.
Words with equal pairs that skip a letter differ in that letter; a pair that skips
one and equals another word's whole pair tells that this word lacks the letter.
Each word has two pairs a letter, whatever its length, and a pair is shared by as
many words as there are letters at most, so no key of the dictionary is crowded.

Tries are numbered in sorted order, in parallel.  Nodes on the path to the last
word of a partition may continue in the next ones; these are numbered by partition
and depth, which later partitions tell from the last words of all.

Null words are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.sources.storage import computed_once

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def latin_words(docs: DataFrame, at_least: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of at least so many Latin letters in the texts, A-Z as a-z: rows (key, word)."""
    found = F.regexp_extract_all(F.col(text), F.lit(f"[A-Za-zÀ-ÿ]{{{at_least},}}"), F.lit(0))
    words = docs.select(F.col(key), F.explode(found).alias("word"))
    return words.withColumn("word", F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _shared(a: str, b: str) -> int:
    """How many first letters two words have in common."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def trie_nodes(words: DataFrame, order: Column) -> DataFrame:
    """Rows (word, nodes): numbers of the trie nodes from the root to the word, read as `order` gives it."""
    ordered = computed_once(words.select("word", order.alias("path")).repartitionByRange("path").sortWithinPartitions("path"))

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        last = None
        for batch in batches:
            if batch.num_rows:
                last = batch.column("path")[-1].as_py()
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([last])], ["partition", "path"])

    # One word of each partition.
    last = {row.partition: row.path for row in ordered.select("path").mapInArrow(ends, "partition int, path string").collect()}

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        here = TaskContext.get().partitionId()
        before, nodes, count = None, [0], 0
        for batch in batches:
            out = []
            for path in batch.column("path").to_pylist():
                if before is None:
                    # Nodes that this word shares with earlier partitions belong to the first that has them.
                    for partition in sorted((x for x in last if x < here), reverse=True):
                        common = _shared(path, last[partition])
                        if not common:
                            break
                        nodes[1:] = [*(2 * (partition << 32 | depth) + 1 for depth in range(1, common + 1)), *nodes[common + 1 :]]
                    common = len(nodes) - 1
                else:
                    common = _shared(path, before)
                del nodes[common + 1 :]
                lasting = _shared(path, last[here])
                for depth in range(common + 1, len(path) + 1):
                    count += 1
                    nodes.append(2 * (here << 32 | depth) + 1 if depth <= lasting else 2 * (here << 40 | count))
                before = path
                out.append(nodes.copy())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(out, pa.list_(pa.int64()))], ["word", "nodes"])

    return ordered.mapInArrow(numbered, "word string, nodes array<long>")


def near_words(counts: DataFrame) -> DataFrame:
    """Rows (word, n_near, best): words of `counts` (word, n) that differ in one letter, and the most frequent of them.

    `best` holds minus n and the word, so that the smallest one is the most frequent.
    """
    ends = trie_nodes(counts, F.reverse("word")).withColumnRenamed("nodes", "ends")
    both = trie_nodes(counts, F.col("word")).join(ends, "word").join(counts, "word")
    both = both.withColumn("letters", F.filter(F.split("word", ""), lambda x: x != "")).withColumn("size", F.size("letters"))
    # Of equal letters in a row only the last is taken out, as all give the same word.
    skipped = "transform(sequence(0, size - 1), i -> struct(nodes[i] as head, ends[size - 1 - i] as tail, true as skips, i = size - 1 or letters[i] <> get(letters, i + 1) as lacks))"
    whole = "transform(sequence(0, size), i -> struct(nodes[i] as head, ends[size - i] as tail, false as skips, false as lacks))"
    pairs = both.select("word", "n", F.expr(f"inline(concat({skipped}, {whole}))"))
    groups = pairs.groupBy("head", "tail").agg(F.sort_array(F.collect_list(F.expr("struct(-n as rank, word, skips, lacks)"))).alias("all")).where("size(all) > 1")
    near = "filter(all, y -> y.word <> x.word and (x.skips and y.skips or x.lacks and not y.skips or y.lacks and not x.skips))"
    members = groups.select(F.expr(f"explode(transform(all, x -> struct(x.word as word, {near} as near)))").alias("x"))
    found = members.select("x.word", F.size("x.near").alias("n_near"), F.expr("get(x.near, 0)").alias("best")).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.expr("struct(best.rank as rank, best.word as word)")).alias("best"))


def variant_groups(words: DataFrame, at_least: int = 5, factor: int = 5) -> DataFrame:
    """Frequent words with the spelling that each is a variant of: word, form, root, n, n_near, form_n.

    `words` has a row for each occurrence of a word.  The form of a word is the most
    frequent one that differs in a letter, if it is `factor` times as frequent or more;
    the root is where following forms ends.
    """
    counts = computed_once(words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= at_least))
    found = counts.join(near_words(counts), "word", "left")
    formed = (-F.col("best.rank") >= factor * F.col("n")) & F.col("best").isNotNull()
    found = computed_once(
        found.select(
            "word",
            F.when(formed, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(formed, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Each round doubles the steps taken; forms grow by the factor, so few are needed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = computed_once(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

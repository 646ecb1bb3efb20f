"""Spelling variants against all pairs of words, on words that the tests make up."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from netpulse.llm import spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(words):
    """word -> (form, root, n, n_near, form_n), by comparing all pairs."""
    counts = {w: n for w, n in Counter(words).items() if n >= 5}
    beside = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            beside[a].append(b)
            beside[b].append(a)
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(beside[w]), counts.get(form[w]))
    return out


def found(spark, words):
    rows = spellings.variant_groups(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len({row.word for row in rows}) == len(rows)
    return {row.word: tuple(row[1:]) for row in rows}


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abß", k=rng.choice([6, 7, 8, 30])))
        words += [word] * rng.choice([4, 5, 150])
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abß")
            other = word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :]
            words += [other] * rng.choice([5, 6, 29, 30])
    words += ["aaaaaa"] * 700 + ["aaaaaaa"] * 130 + ["aaaaaaaa"] * 25 + ["aaaaaaaaa"] * 5
    assert found(spark, words + [None, ""]) == groups(words)


def test_long_words_and_none(spark):
    long = "ab" * 20_000
    assert found(spark, [long] * 25 + [long[:-1]] * 5)[long[:-1]] == (long, long, 5, 1, 25)
    assert found(spark, ["once"]) == {} and found(spark, []) == {}


def test_trie_numbers_are_equal_for_equal_beginnings_only(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab", k=rng.randrange(1, 12))) for _ in range(500)})
    table = spark.createDataFrame([(w,) for w in words], "word string").repartition(9)
    number = {}
    for row in spellings.trie_nodes(table, F.col("word")).collect():
        for depth, node in enumerate(row.nodes):
            assert number.setdefault(row.word[:depth], node) == node
    assert len(set(number.values())) == len(number)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße ÀÉÎõü3abcdef_Ghijkl short"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, spellings.latin_words(docs).collect())) == [(1, "abcdef"), (1, "ghijkl"), (1, "straße")]
    assert (1, "ÀÉÎõü") in map(tuple, spellings.latin_words(docs, 5).collect())

"""Quality rules as a ledger: measure once, keep a bit per failed rule, decide later.

`ledger` evaluates every rule on every whole text and stores the measurements
with a bitmask of failures.  `verdicts` applies a named policy (a set of rules)
to stored masks, and `ablation` tells from the masks alone how many documents
each rule rejects and how many it rejects on its own.  All of it is DataFrame
expressions; nothing is shuffled but the few rows of an ablation.

Null text counts as a text without words.  Rows that repeat are judged alike.
An empty table gives an empty ledger and an ablation without rows.  Columns
other than the key and the text are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\u000b\f\r"

#: Rule, in the order of its bit, and when a document fails it.  The columns are those of `measured`.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "4 * n_bangs > n_words",
    "repeated_lines": "n_lines > 3 and 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: A policy is a set of rules under a version that never changes its meaning.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}


def bits(rules: tuple[str, ...]) -> int:
    """Mask of a set of rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and measurements of every document.

    n_repeat_words counts the words that lie in a window of three words found
    twice or more in the text.  Each window gets a sortable number: hash bits
    above, its position below; equal windows then stand side by side, and the
    words themselves confirm them.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = docs.select(F.col(key).alias("_key"), whole.alias("_text"), F.translate(whole, BLANKS, " " * 6).alias("_flat"))
    worded = spaced.select("_key", "_text", F.array_remove(F.split("_flat", " "), "").alias("_words"))
    counted = worded.select(
        "_key",
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", BLANKS, "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count(F.col("_text"), "!").cast("long").alias("n_bangs"),
        F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0).alias("_lines"),
        F.expr("length(bin(size(_words)))").alias("_width"),
    )
    hashed = counted.select(
        "*",
        F.expr(
            """case when n_words > 3 then transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2]))
               end"""
        ).alias("_hashes"),
    )
    # Most texts repeat no window; all that follows is null for them and costs nothing.
    numbered = hashed.select(
        "*",
        F.expr(
            """case when size(array_distinct(_hashes)) < size(_hashes) then
                 sort_array(transform(_hashes, (h, i) -> shiftleft(h, _width) | i)) end"""
        ).alias("_sorted"),
        F.expr("shiftleft(1L, _width) - 1").alias("_low"),
    )
    near = "shiftright(w, _width) = shiftright({other}, _width)"
    same = " and ".join(f"_words[cast(w & _low as int) + {k}] = _words[cast({{other}} & _low as int) + {k}]" for k in range(3))
    before, after = "_sorted[i - 1]", "_sorted[i + 1]"
    repeats = numbered.select(
        "*",
        F.expr(
            f"""filter(_sorted, (w, i) ->
                  (i > 0 and {near.format(other=before)} and {same.format(other=before)})
               or (i < size(_sorted) - 1 and {near.format(other=after)} and {same.format(other=after)}))"""
        ).alias("_repeats"),
    )
    covered = F.expr(
        """coalesce(aggregate(sort_array(transform(_repeats, w -> w & _low)),
               named_struct('upto', 0L, 'n', 0L),
               (a, p) -> named_struct('upto', p + 3, 'n', a.n + p + 3 - greatest(a.upto, p)),
               a -> a.n), 0L)"""
    )
    return repeats.select(
        F.col("_key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        "n_bangs",
        F.size("_lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements of every document and `failed`, the mask of the rules it fails.

    Write the ledger to a table before filtering by its columns; Spark would
    otherwise repeat the measuring inside the filter.
    """
    mask = " | ".join(f"(case when {test} then {1 << bit}L else 0L end)" for bit, test in enumerate(RULES.values()))
    return measured(docs, key, text).withColumn("failed", F.expr(mask))


def verdicts(kept_ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with `kept`: whether a document fails no rule of the policy."""
    return kept_ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0)


def ablation(kept_ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])))
    masks = kept_ledger.groupBy(failed.alias("mask")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(bits((rule,))).alias("bit")) for rule in POLICIES[policy]))
    hits = masks.select("mask", "n", F.explode(rules).alias("r")).where(F.col("mask").bitwiseAND(F.col("r.bit")) != 0)
    alone = F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)
    return hits.groupBy(F.col("r.rule").alias("rule")).agg(F.sum("n").alias("n_failed"), F.sum(alone).alias("n_only"))

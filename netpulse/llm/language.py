"""Language spans of mixed-language text.

Each word is scored under every language by its letter triples (naive Bayes
over hashed triples of UTF-8 bytes, learned from labelled text).  The script of
a word narrows the candidates to languages that were seen to use it.  A Viterbi
pass over the words, with a penalty for switching, then gives each word a
language; a document's language is the one that most of its letters are in.

Null text, and text without a letter, has no span and the language `und`.  A
tie goes to the language that comes first by name.  Without training rows every
text is `und`.  Repeated rows get equal results; other columns are not read.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.textcols import slices, text_bytes, words

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

#: Scripts of their own numbers are those of many texts; letters of all others share one.
CJK, OTHER_LETTERS = 13, 14
#: First code point of each script range and the script's number; 0 is no letter.
SCRIPTS = [
    (0x00, 0), (0xC0, 1), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x700, 15), (0x750, 6), (0x780, 16), (0x7C0, 14), (0x860, 15),
    (0x870, 6), (0x900, 7), (0x980, 8), (0xA00, 17), (0xA80, 18), (0xB00, 19), (0xB80, 20), (0xC00, 21), (0xC80, 22), (0xD00, 23), (0xD80, 24),
    (0xE00, 9), (0xE80, 25), (0xF00, 26), (0x1000, 27), (0x10A0, 10), (0x1100, 11), (0x1200, 28), (0x13A0, 29), (0x1400, 30), (0x1680, 14),
    (0x1780, 31), (0x1800, 32), (0x18B0, 30), (0x1900, 14), (0x1C80, 3), (0x1C90, 10), (0x1CC0, 14), (0x1D00, 1), (0x1F00, 2), (0x2000, 0),
    (0x2C00, 14), (0x2C60, 1), (0x2C80, 14), (0x2D00, 10), (0x2D30, 14), (0x2D80, 28), (0x2DE0, 3), (0x2E00, 0), (0x3040, 12), (0x3100, 13),
    (0x3130, 11), (0x3190, 0), (0x31A0, 13), (0x31C0, 0), (0x31F0, 12), (0x3200, 0), (0x3400, 13), (0xA000, 14), (0xA640, 3), (0xA6A0, 14),
    (0xA720, 1), (0xA800, 14), (0xA8E0, 7), (0xA900, 14), (0xA960, 11), (0xA980, 14), (0xA9E0, 27), (0xAA00, 14), (0xAA60, 27), (0xAA80, 14),
    (0xAB00, 28), (0xAB30, 1), (0xAB70, 29), (0xABC0, 14), (0xAC00, 11), (0xD800, 0), (0xF900, 13), (0xFB00, 1), (0xFB13, 4), (0xFB1D, 5),
    (0xFB50, 6), (0xFE00, 0), (0xFE70, 6), (0xFEFF, 0), (0xFF21, 1), (0xFF3B, 0), (0xFF41, 1), (0xFF5B, 0), (0xFF66, 12), (0xFFA0, 11), (0xFFE0, 0),
]
N_SCRIPTS = 33
#: Which code points are letters; ranges of scripts have digits and signs, too.
LETTERS = np.array([unicodedata.category(chr(code))[0] == "L" for code in range(1 << 16)])


def script_of(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Script of the characters with these UTF-8 bytes."""
    first, second, third = first.astype(np.int32), second.astype(np.int32) & 63, third.astype(np.int32) & 63
    code = np.where(first < 0xE0, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third)
    starts, numbers = np.array(SCRIPTS).T
    found = np.where(LETTERS[code], numbers[np.searchsorted(starts, code, "right") - 1], 0)
    letter = (first | 32) - 97
    # Beyond three bytes come rarer scripts, then from 0x1F000 pictures, and from 0x20000 more Chinese characters.
    far = np.where((second < 0x1F) & (first == 0xF0), OTHER_LETTERS, np.where((second < 0x20) | (first > 0xF0), 0, CJK))
    return np.where(first < 0x80, (letter >= 0) & (letter < 26), np.where(first < 0xF0, found, far)).astype(np.uint8)


class Spelled:
    """Words of a slice with the hashed letter triples and the script of each."""

    def __init__(self, texts: pa.Array):
        self.words = words(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
        data = self.words.data
        n = len(data)
        padded = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)
        self.triples = ((padded[:n] * 0x9E3779B1 ^ padded[1 : n + 1] * 0x85EBCA6B ^ padded[2 : n + 2] * 0xC2B2AE35) >> 13) & (BUCKETS - 1)
        head = np.concatenate([data, [0, 0, 0]]).astype(np.uint8)
        at = self.words.starts
        self.script = script_of(head[at], head[at + 1], head[at + 2])
        # A word such as "(hello" has its first letter later; its script is that of its largest bytes.
        plain = self.script == 0
        if plain.any():
            scripts = script_of(data, head[1 : n + 1], head[2 : n + 2])
            scripts[(data & 0xC0) == 0x80] = 0
            self.script[plain] = np.maximum.reduceat(np.append(scripts, 0), np.stack([at, self.words.ends], 1).ravel())[::2][plain] if n else 0

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per word, the sum of a table's rows over its triples."""
        out = np.empty((len(self.words.starts), table.shape[1]), np.float32)
        edges = np.stack([self.words.starts, self.words.ends], 1).ravel()
        for language in range(table.shape[1]):
            values = np.append(table[:, language][self.triples], np.float32(0))
            out[:, language] = np.add.reduceat(values, edges)[::2] if len(edges) else 0
        return out


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triple and script counts of each language in a task's share of the sample."""
    totals: dict[str, np.ndarray] = {}
    for part in slices(batches):
        for lang in pc.unique(part.column("lang")).to_pylist():
            found = Spelled(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
            inside = np.zeros(len(found.triples) + 1, np.int32)
            inside[found.words.starts] += 1
            np.subtract.at(inside, found.words.ends, 1)
            inside = np.cumsum(inside[:-1]) > 0
            counts = np.concatenate([np.bincount(found.triples[inside], minlength=BUCKETS), np.bincount(found.script, minlength=N_SCRIPTS)])
            totals[lang] = totals.get(lang, 0) + counts
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([x.astype("<i8").tobytes() for x in totals.values()])], ["lang", "counts"])


class LanguageModel:
    """Letter statistics of the languages in labelled text."""

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 1500):
        """Learns from at most `rows_per_language` documents of each language, chosen by a hash of their id."""
        known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        ids = known.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.shiftright(F.xxhash64(key), 52).alias("range"))
        # Ranges of hashes are counted first, so that only those that hold the sample are sorted.
        counts = ids.groupBy("lang", "range").agg(F.count("*").alias("n"))
        before = F.sum("n").over(Window.partitionBy("lang").orderBy("range")) - F.col("n")
        ranges = counts.withColumn("before", before).where(F.col("before") < rows_per_language).select("lang", "range")
        order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
        chosen = ids.join(ranges, ["lang", "range"]).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language).select("id", "lang")
        # The ids sent to every task are bounded by rows_per_language.
        texts = known.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("lang", "text")
        totals: dict[str, np.ndarray] = {}
        for row in texts.mapInArrow(_counted, "lang string, counts binary").toLocalIterator():
            totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, "<i8")
        self.languages = sorted(totals)
        counts = np.array([totals[x] for x in self.languages], float).reshape(-1, BUCKETS + N_SCRIPTS)
        triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
        self.table = np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32).copy() if totals else np.zeros((BUCKETS, 0), np.float32)
        #: Whether a language is a candidate for words of a script; all are where none is.
        self.uses = scripts > 0.001 * scripts.sum(1, keepdims=True)
        self.uses |= ~self.uses.any(0)

    def labelled(self, texts: pa.Array) -> tuple[Spelled, np.ndarray]:
        """Words of the texts and the language number of each."""
        found = Spelled(texts)
        scores = found.sums(self.table)
        scores -= scores.max(1, keepdims=True)
        scores[~self.uses.T[found.script]] = -1e6
        scores[found.script == 0] = 0
        return found, spans(scores, found.words.first, SWITCH_PENALTY)


def spans(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when each switch within a text costs `penalty`.

    All texts of a slice advance together, one word at a time.
    """
    n_words = np.diff(first)
    order = np.argsort(-n_words, kind="stable")
    at, left = first[:-1][order], -n_words[order]
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.uint8)
    longest = int(n_words.max(initial=0))
    active = np.searchsorted(left, -np.arange(longest), "left")
    for step in range(longest):
        n = active[step]
        rows, now = at[:n] + step, best[:n]
        top = now.argmax(1)
        floor = now[np.arange(n), top][:, None] - np.float32(penalty)
        switched[rows] = now < floor
        source[rows] = top
        best[:n] = np.maximum(now, floor) + scores[rows]
    out = np.zeros(len(scores), np.uint8)
    state = best.argmax(1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        rows = at[:n] + step
        out[rows] = state[:n]
        state[:n] = np.where(switched[rows, state[:n]], source[rows], state[:n])
    return out


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every document, the share of its letters' bytes that are in it, and its number of spans."""
    names = np.array([*model.languages, UNKNOWN], object)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part in slices(batches):
            n = part.num_rows
            if model.languages:
                found, language = model.labelled(part.column("text"))
                doc = np.repeat(np.arange(n), np.diff(found.words.first))
                weight = np.where(found.script > 0, found.words.ends - found.words.starts, 0)
                share = np.bincount(doc * len(model.languages) + language, weight, n * len(model.languages)).reshape(n, -1)
                changes = (language[1:] != language[:-1]) & (doc[1:] == doc[:-1])
                n_spans = np.bincount(doc[1:][changes], minlength=n) + (np.diff(found.words.first) > 0)
            else:
                share, n_spans = np.zeros((n, 1)), np.zeros(n, int)
            total = share.sum(1)
            best = np.where(total > 0, share.argmax(1), len(names) - 1)
            # Single signs such as "ª" are letters outside all ranges.
            for i in np.flatnonzero(total == 0):
                if model.languages and any(map(str.isalpha, part.column("text")[i].as_py() or "")):
                    best[i] = 0
            score = share.max(1) / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(names[best], pa.string()), pa.array(score), pa.array(np.where(best < len(names) - 1, n_spans, 0))], ["key", "lang_pred", "score", "n_spans"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(predicted, "key long, lang_pred string, score double, n_spans long").withColumnRenamed("key", key)

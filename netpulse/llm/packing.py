"""Pack tokenised examples into training sequences under several limits at once.

An example is a vector of demands: tokens, one segment, and loss-bearing
tokens.  Every open sequence has the same vector of room left.  The next
example placed is the one whose demand has the largest dot product with the
room left; an example that is longer than the room is cut, so that a sequence
ends full.  What is left of a chunk at its end goes to sequences whose lengths
are powers of two, which need no padding.

Chunks of examples are packed within the task that reads them, so nothing is
shuffled and memory is bounded by a chunk.  Null or empty text is an example of
one end token.  Repeated rows are packed each for itself; an empty table gives
no pieces.  Other columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.textcols import slices

END_ID = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, sequence_id long, offset long"
CACHED_WORDS = 1_200_000
MARK = "\x1c"
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Letters and then signs; an apostrophe may belong to the letters after it.
LETTERS_AND_SIGNS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
SMALL_LETTERS = re.compile("[a-z]+")
#: Text bytes that are packed together.
CHUNK_BYTES = 16 << 20


class Limits(NamedTuple):
    """What a sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class WordIds(dict):
    """Token ids of white-space separated words, as bytes of 32-bit numbers.

    The tokenizer drops white space and never joins words across it, so ids of a
    text are those of its words in a row.  If it also ignores case and parts letters
    from signs, words that differ only in these are encoded once.  The cache starts
    anew when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        # A task has one core; threads of the tokenizer would take those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.parts_words = self.tokenizer.encode("Éa).", add_special_tokens=False).ids == self.tokenizer.encode("éa ).", add_special_tokens=False).ids

    def learn(self, missing: list[str]) -> None:
        """Encode new words, or the letters and signs that they are made of."""
        found = [LETTERS_AND_SIGNS.fullmatch(word) if self.parts_words else None for word in missing]
        parts = [(match[1].lower(), match[2]) if match else (word,) for word, match in zip(missing, found, strict=True)]
        self.encode(list(set().union(*parts) - self.keys() - {""}))
        self[""] = b""
        for word, some in zip(missing, parts, strict=True):
            if len(some) == 2:
                self[word] = self[some[0]] + self[some[1]]

    def encode(self, missing: list[str]) -> None:
        """Encode words many at a time, each followed by a mark that has a token of its own."""
        if self.parts_words:
            # Small ASCII letters are what the model itself gets; the steps before it take most of the time.
            tokenize = self.tokenizer.model.tokenize
            for word in [word for word in missing if SMALL_LETTERS.fullmatch(word)]:
                self[word] = array("I", [token.id for token in tokenize(word)]).tobytes()
            missing = [word for word in missing if word not in self]
        for low in range(0, len(missing), 100):
            some = missing[low : low + 100]
            # This call leaves out the places of tokens in the text.
            (found,) = self.tokenizer.encode_batch_fast([f" {MARK} ".join([*some, ""])], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark).tolist()
            packed = ids.tobytes()
            for word, start, end in zip(some, [0, *(end + 1 for end in ends)], ends, strict=False):
                self[word] = packed[4 * start : 4 * end]

    def of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        # Separators that are white space for Python are tokens for the tokenizer; texts with one go to it whole.
        odd = [bool(SEPARATORS.search(text)) for text in texts]
        split = [[] if whole else text.split() for text, whole in zip(texts, odd, strict=True)]
        self.learn(list(set().union(*split) - self.keys()))
        return [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if whole else b"".join(map(self.__getitem__, words))
            for text, words, whole in zip(texts, split, odd, strict=True)
        ]


_tokenizers: dict[str, WordIds] = {}


def place(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (example, start, length, sequence, offset) of a chunk of examples.

    `loss` has the loss-bearing tokens of each example, which are its last ones.
    """
    scale = 1.0 / np.array(limits, float)
    start = np.zeros(len(tokens), np.int64)
    waiting = np.argsort(-tokens, kind="stable")
    waiting = waiting[tokens[waiting] > 0]
    total, sequence = int(tokens.sum()), 0
    while len(waiting):
        # The end of a chunk fills sequences of a power of two, of which each is full.
        size = limits.tokens if total >= limits.tokens else 1 << (total.bit_length() - 1)
        room, offset = np.array([size, limits.segments, limits.loss_tokens], np.int64), 0
        while room[0] and room[1] and len(waiting):
            left = tokens[waiting] - start[waiting]
            bearing = np.minimum(left, loss[waiting])
            fits = np.flatnonzero((left <= room[0]) & (bearing <= room[2]))
            demand = left * (scale[0] ** 2 * room[0]) + scale[1] ** 2 * room[1] + bearing * (scale[2] ** 2 * room[2])
            # Whole examples first; one is cut only when none fits as it is.
            pick = int(fits[np.argmax(demand[fits])]) if len(fits) else int(np.argmin(left))
            i, free = int(waiting[pick]), int(left[pick] - bearing[pick])
            length = int(min(left[pick], room[0], free + room[2]))
            if length <= 0:
                break
            yield i, int(start[i]), length, sequence, offset
            start[i] += length
            offset += length
            room -= (length, 1, max(0, length - free))
            if start[i] == tokens[i]:
                waiting = np.delete(waiting, pick)
        total -= offset
        sequence += 1


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", prompt_tokens: str | None = None) -> DataFrame:
    """Pieces of every document, with their place in the sequences.

    All tokens bear loss, or those after the first `prompt_tokens` (a column) of
    an instruction example.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordIds(tokenizer))
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([END_ID], "<u4").tobytes()
        for part in slices(batches, limit=CHUNK_BYTES):
            ids = [x + end for few in slices([part]) for x in words.of(few.column("text").fill_null("").to_pylist())]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            prompt = np.array(part.column("prompt").fill_null(0), np.int64)
            loss = tokens - np.clip(prompt, 0, tokens)
            doc, start, length, at, offset = np.array(list(place(tokens, loss, limits)), np.int64).reshape(-1, 5).T
            crc = [zlib.crc32(ids[i][4 * a : 4 * (a + n)]) for i, a, n in zip(doc, start, length, strict=True)]
            bearing = np.minimum(length, np.maximum(0, start + length - (tokens - loss)[doc]))
            columns = [part.column("key").take(pa.array(doc)), start, length, crc, tokens[doc], bearing, at + sequence, offset]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else pa.array(c, pa.int64()) if isinstance(c, list) else c for c in columns], PIECE_NAMES)
            sequence += int(at.max(initial=-1)) + 1

    prompt = F.col(prompt_tokens) if prompt_tokens else F.lit(0)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), prompt.cast("long").alias("prompt"))
    return rows.mapInArrow(packed, PIECES)


PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

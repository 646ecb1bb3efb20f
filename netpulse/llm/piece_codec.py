"""SentencePiece encoding and decoding with a streaming Viterbi pass.

For every position of a text there is one best last piece: the one that the
model's merges leave when the text ends there.  A piece may follow another only
if merging the characters of both gives just these two.  The pass keeps these
back pointers for a window of the longest piece and commits ids as soon as all
paths that reach into the window go through one boundary; a text of any length
needs no more memory than the window and its ids.  No piece continues after a
word's end, so paths always meet there, and ids of a word are remembered.

Characters without a piece become byte pieces.  Null text has no ids and decodes
to null; empty text has none and decodes to itself.  Decoding returns the text
exactly, but for U+2581, which the models take for a space.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.textcols import slices

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
CACHED_WORDS = 250_000
CACHED_PAIRS = 400_000


class PieceModel:
    """Pieces of a model whose merges make the better scored piece first."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {x: i for i, x in enumerate(self.text) if not special[i] and not model.is_byte(i)}
        self.score = {x: model.get_score(i) for x, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.plain = [b"" if special[i] else x.replace(SPACE, " ").encode() for i, x in enumerate(self.text)]
        for value, i in self.bytes.items():
            self.plain[i] = bytes([value])
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces that the merges make of a short text."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                value = score.get(parts[i] + parts[i + 1])
                if value is not None and (best is None or value > best):
                    best, at = value, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging both texts leaves these two pieces."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text, each given out once no later character can change it."""
        longest, known = self.longest, self.ids
        # Back pointers: for an end, the last piece ("" before the first and after byte pieces) and where it starts.
        last, start = {0: ""}, {0: 0}
        done = 0

        def path(end: int) -> Iterator[int]:
            places = []
            while end > done:
                places.append((start[end], end))
                end = start[end]
            for a, b in reversed(places):
                piece = text[a:b]
                if piece in known:
                    yield known[piece]
                else:
                    yield from (self.bytes[x] for x in piece.encode())

        for end in range(1, len(text) + 1):
            if text[end - 1] not in known:
                last[end], start[end] = "", end - 1
            else:
                for begin in range(max(done, end - longest), end):
                    piece = text[begin:end]
                    if piece in known and self.follows(last[begin], piece):
                        last[end], start[end] = piece, begin
                        break
            if end % (4 * longest) == 0:
                alive = set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    alive.add(start[latest := max(alive)])
                    alive.remove(latest)
                met = alive.pop()
                if met > done:
                    yield from path(met)
                    for old in range(done, met):
                        del last[old], start[old]
                    done = met
        yield from path(len(text))

    def inside(self, text: str) -> list[int]:
        """Ids of a text that fits the window of `stream`: the same pass, with nothing to commit before the end."""
        known, pairs, n = self.ids, self.pairs, len(text)
        last, start = [""] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            if text[end - 1] not in known:
                start[end] = end - 1
                continue
            for begin in range(end):
                piece = text[begin:end]
                if piece in known:
                    before = last[begin]
                    follows = pairs.get((before, piece))
                    if follows or follows is None and self.follows(before, piece):
                        last[end], start[end] = piece, begin
                        break
        out = []
        while n:
            piece = text[start[n] : n]
            if piece in known:
                out.append(known[piece])
            else:
                out += [self.bytes[x] for x in reversed(piece.encode())]
            n = start[n]
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers in a row."""
        if not text:
            return b""
        if len(self.words) > CACHED_WORDS:
            # Words seen since the last change stay at hand.
            self.older, self.words = self.words, {}
        out, words, older = [], self.words, self.older
        for word in WORD.findall(" " + text.replace(SPACE, " ")):
            ids = words.get(word)
            if ids is None:
                ids = older.get(word)
                if ids is None:
                    marked = word.replace(" ", SPACE)
                    ids = array("I", self.inside(marked) if len(word) <= 64 else self.stream(marked)).tobytes()
                if len(word) <= 64:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of ids as `encode` gives them."""
        return b"".join(map(self.plain.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")[1:]


_models: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    return _models.get(path) or _models.setdefault(path, PieceModel(path))


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and `ids` (32-bit little-endian numbers in a row) of every document."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for part in slices(batches):
            ids = [None if x is None else pieces.encode(x) for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(ids, pa.binary())], ["key", "ids"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(encoded, "key long, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Key, text, and the number and CRC-32 of the ids of every encoded document."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = part.column("ids").to_pylist()
                columns = [
                    pa.array([None if x is None else pieces.decode(x) for x in ids], pa.string()),
                    pa.array([len(x or b"") // 4 for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x or b"") for x in ids], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], ["key", "text", "n_ids", "ids_crc32"])

    return encoded.select(F.col(key).alias("key"), "ids").mapInArrow(decoded, "key long, text string, n_ids long, ids_crc32 long").withColumnRenamed("key", key)

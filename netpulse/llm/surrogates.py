"""Replace personal data by keyed surrogates of the same type and format.

Every entity is mapped by a secret permutation of all strings of its format:
letters stay letters of the same script and case, digits stay digits, phone
numbers keep their country code and card numbers their check digit, addresses
stay public or private, and given names stay names of the same gender.  Because
it is a permutation, two entities never get one surrogate, an entity gets the
same one wherever it is mentioned (in any case or spacing), and none maps to
itself; no table of entities is built or shuffled.  Within a document the
result is checked all the same, and a surrogate that some other entity of the
document bears is replaced by the next one.

People are found by a title or a common given name before the surname; other
names stay in the text.

Null text stays null and text without an entity is returned unchanged, byte for
byte.  Repeated rows get equal results.  All other columns are kept.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.given_names import GIVEN_NAMES
from netpulse.llm.textcols import slices

#: Forms of address before a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña Господин Госпожа".split()

#: Letters that stand for each other: vowels and consonants by script and case, digits.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáèéêëíîïóôöúùûü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
ALPHABETS = [*ALPHABETS, *(x.replace("ß", "").upper() for x in ALPHABETS), "0123456789"]
_PLACE = {char: (alphabet, at) for alphabet in ALPHABETS for at, char in enumerate(alphabet)}
HEX = "0123456789abcdef"


def any_of(words: Iterable[str]) -> str:
    """Pattern for any of the words that looks at each letter once, however many words there are."""
    branches = []
    for first, group in groupby(sorted(set(words)), lambda x: x[:1]):
        branches.append(first and re.escape(first) + any_of(x[1:] for x in group))
    # The end of a word comes last, so that the longest word is found.
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(sorted(branches, key=bool, reverse=True))})"


#: A digit of a phone number with what may stand before it, and a blank or sign between its groups.
_DIGIT, _GAP = r"(?:[ \xa0\u202f./()\u2011\u2013-]{0,3}\d)", r"[ \xa0\u202f.\u2011\u2013-]"
#: Phone numbers by their total of digits, in any grouping; countries of fixed length come first.
PHONES = [
    rf"(?:\+|\b00)(?:1{_DIGIT}{{10}}|7{_DIGIT}{{10}}|3[34](?:{_GAP}?\(0\))?{_DIGIT}{{9}}|(?!1|7|3[34])\d\d(?:{_GAP}?\(0\))?{_DIGIT}{{6,11}})",
    rf"0[1-9](?:{_GAP}?\d\d){{4}}",
    # A date such as 01.02.2024 isn't the beginning of a number.
    rf"(?!\d\d[./-]\d\d[./-]\d{{2,4}}\b)\(?0[1-9]{_DIGIT}{{7,10}}",
    rf"(?:1{_GAP})?(?:\([2-9]\d\d\){_GAP}?|[2-9]\d\d{_GAP})\d{{3}}{_GAP}\d{{4}}",
    rf"(?<!\d )[6-9]\d\d(?:(?:{_GAP}\d\d){{3}}|(?:[ \xa0-]\d{{3}}){{2}}(?! \d{{3}}\b))|9\d{_GAP}\d{{3}}{_GAP}\d\d{_GAP}\d\d",
]
_CAPITAL = "[A-ZÀ-ÝĆČŁŃŚŞŠŹŻŽА-ЯЁ]"
_GIVEN = any_of(x for names in GIVEN_NAMES for x in names)
_GROUP = "[0-9A-Fa-f]{1,4}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
KINDS: dict[str, str] = {
    "email": r"[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "address6": rf"(?<![\w:.])(?!::1?(?![\w:]))(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|(?!(?:{_GROUP}::?|::){{8}})(?:{_GROUP}(?::{_GROUP})*)?::(?:{_GROUP}(?::{_GROUP})*)?)(?![\w:]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\d-])",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\w+])(?<!\d[.,:/-])(?:{'|'.join(PHONES)})(?!\w|[.,:/-]\d)"
    r"|(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?|\+\d{1,3}[ .-]\d{2,4}[ .-]|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d{8,15}(?!\w)",
    "assigned": r"""(?i:pass(?:word|wd)|pwd|secret|token|api[_-]?key)["']?\s?[=:]\s?["']?(?=[\w+/.-]*\d)[\w+/.-]{6,}""",
    "secret": r"""(?<=[=:\s"'])(?:[0-9a-f]{32,128}|(?:AKIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9_-]{12,})(?![\w-])""",
    "name": (
        rf"\b(?:(?:{'|'.join(TITLES)})\.? {_CAPITAL}[^\W\d_]+(?: {_CAPITAL}[^\W\d_]+)?"
        rf"|{_GIVEN}(?:[ -]{_GIVEN})* {_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)?)\b"
    ),
}
#: Numbers, addresses and secrets have a digit; only texts with the sign of a kind are searched for it.
DIGITS = re.compile("|".join(f"(?P<{kind}>{KINDS[kind]})" for kind in ("address", "address6", "iban", "card", "national_id", "phone", "assigned", "secret")))
ANY_DIGIT = re.compile(r"\d")
EMAIL, PERSON = re.compile(KINDS["email"]), re.compile(KINDS["name"])
#: Networks that are not reachable from outside, by what their addresses begin with; and those of no single host.
LOCAL = re.compile(r"(?:10|127)\.|(?:192\.168|169\.254|172\.(?:1[6-9]|2\d|3[01]))\.")
RESERVED = re.compile(r"0\.|22[4-9]\.|2[345]\d\.")
MARKED = re.compile(r"(?:AKIA|ghp_|sk-|xox[bp]-)?")


class Permutation:
    """Secret cycle through all numbers below a size, walked by one step at a time."""

    def __init__(self, key: bytes, size: int, use: str):
        self.size, self.half = size, max(1, ((size - 1).bit_length() + 1) // 2)
        self.state = hashlib.blake2b(f"{use}/{size}".encode(), key=key, digest_size=32)

    def _round(self, number: int, value: int) -> int:
        state = self.state.copy()
        state.update(number.to_bytes(1, "big") + value.to_bytes((self.half + 7) // 8, "big"))
        wide = b"".join(hashlib.blake2b(state.digest() + bytes([i])).digest() for i in range(self.half // 512 + 1))
        return int.from_bytes(wide, "big") & ((1 << self.half) - 1)

    def _mix(self, value: int, rounds: Iterable[int], forward: bool) -> int:
        """A Feistel network on an even number of bits, repeated until the number is below the size."""
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for number in rounds:
                left, right = (right, left ^ self._round(number, right)) if forward else (right ^ self._round(number, left), left)
            value = left << self.half | right
            if value < self.size:
                return value

    def next(self, value: int) -> int:
        """The number after this one in the cycle; never itself unless it is the only one."""
        return self._mix((self._mix(value, range(8), True) + 1) % self.size, range(7, -1, -1), False)


class Surrogates:
    """Surrogates of all kinds of entities under one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        self.permutation = lru_cache(10_000)(lambda size, use: Permutation(self.key, size, use))
        self.of = lru_cache(100_000)(self._of)

    def shaped(self, text: str, use: str, fits: Callable[[str], bool] = lambda _: True, alphabet: str = "") -> str:
        """The next text of the same shape that fits: each character stays in its alphabet, others stay as they are."""
        places = [(alphabet, alphabet.index(c)) if alphabet else _PLACE.get(c, (c, 0)) for c in text]
        shape = "".join(alphabet[0] for alphabet, _ in places)
        value, size = 0, 1
        for chars, at in places:
            value, size = value * len(chars) + at, size * len(chars)
        if size == 1:
            return text
        step = self.permutation(size, f"{use}/{shape}").next
        while True:
            value = rest = step(value)
            out = []
            for chars, _ in reversed(places):
                rest, at = divmod(rest, len(chars))
                out.append(chars[at])
            found = "".join(reversed(out))
            if fits(found):
                return found

    def digits(self, text: str, use: str, keep: int = 0) -> str:
        """Other digits in the same places; the first `keep` characters stay."""
        plain = "".join(c for c in text[keep:] if c.isalnum())
        new = iter(self.shaped(plain, use, lambda x: (x[0] == "0") == (plain[0] == "0")))
        return text[:keep] + "".join(next(new) if c.isalnum() else c for c in text[keep:])

    def _of(self, kind: str, text: str) -> str:
        """Surrogate of an entity."""
        if kind == "email":
            local, _, domain = text.lower().partition("@")
            *names, top = domain.split(".")
            return f"{self.shaped(local, f'local/{domain}')}@{self.shaped('.'.join(names), f'domain/{top}')}.example.{top}"
        if kind == "address":
            local = LOCAL.match(text)
            if local:
                rest = text[local.end() :].split(".")
                value = self.permutation(256 ** len(rest), local[0]).next(int.from_bytes(map(int, rest)))
                return local[0] + ".".join(map(str, value.to_bytes(len(rest))))
            value, step = int.from_bytes(map(int, text.split("."))), self.permutation(1 << 32, "address").next
            while True:
                value = step(value)
                found = ".".join(map(str, value.to_bytes(4)))
                if not LOCAL.match(found) and bool(RESERVED.match(found)) == bool(RESERVED.match(text)):
                    return found
        if kind == "address6":
            # Local and multicast addresses keep their first group, others stay global.
            value = int(ipaddress.IPv6Address(text))
            bits = 125 if value >> 125 == 1 else 112
            return str(ipaddress.IPv6Address(value >> bits << bits | self.permutation(1 << bits, "address6").next(value & ((1 << bits) - 1))))
        if kind == "card":
            new = self.digits(text[:-1], "card", keep=1)
            return new + str((int(text[-1]) - check_digit(text[:-1]) + check_digit(new)) % 10)
        if kind == "phone":
            country = re.match(r"(?:\+|00)\d{1,3}(?=\D)|(?:\+|00)\d\d|", text)
            return self.digits(text, "phone", keep=country.end())
        if kind == "iban":
            return self.digits(text, "iban", keep=2)
        if kind == "assigned":
            named = re.match(r"""\w+(?:-\w+)?["']?\s?[=:]\s?["']?""", text)
            return named[0] + self.of("secret", text[named.end() :])
        if kind == "secret":
            mark = MARKED.match(text).end()
            return text[:mark] + self.shaped(text[mark:], "secret", alphabet=HEX if set(text) <= set(HEX) else "")
        if kind == "name":
            return re.sub(r"[^\W\d_]+\.?", lambda m: self.name(m[0]), text)
        return self.shaped(text, kind)

    def name(self, word: str) -> str:
        """Titles stay, given names stay in their gender and script, surnames get other letters."""
        if word.rstrip(".") in TITLES:
            return word
        for at, names in enumerate(GIVEN_NAMES):
            if word in names:
                return names[self.permutation(len(names), f"given/{at}").next(names.index(word))]
        return self.shaped(word, "surname")

    def replace(self, text: str) -> tuple[str, int]:
        """Text with all entities replaced, and how many mentions there were."""
        given: dict[tuple[str, str], str] = {}
        taken: dict[str, tuple[str, str]] = {}

        def new(kind: str, mention: str) -> str:
            entity = (kind, mention.lower() if kind == "email" else str(ipaddress.IPv6Address(mention)) if kind == "address6" else mention)
            if entity not in given:
                found = self.of(*entity)
                while taken.get(found, entity) != entity:
                    found = self.of(kind, found)
                given[entity], taken[found] = found, entity
            count[0] += 1
            return given[entity]

        count = [0]
        if "@" in text:
            text = EMAIL.sub(lambda m: new("email", m[0]), text)
        if ANY_DIGIT.search(text):
            text = DIGITS.sub(lambda m: new(m.lastgroup, m[0]), text)
        return PERSON.sub(lambda m: new("name", m[0]), text), count[0]


def check_digit(digits: str) -> int:
    """Last digit that makes a card number valid."""
    values = [int(c) for c in reversed(digits) if c.isdigit()]
    return -sum(v if i % 2 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """The documents with all entities in `text` replaced; `count` names a column for the number of mentions."""
    schema = T.StructType([*docs.schema.fields, *([T.StructField(count, T.LongType())] if count else [])])

    def replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for part in slices(batches, text):
            found = [(None, 0) if x is None else surrogates.replace(x) for x in part.column(text).to_pylist()]
            columns = list(part.columns)
            columns[part.schema.get_field_index(text)] = pa.array([x for x, _ in found], pa.string())
            if count:
                columns.append(pa.array([n for _, n in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(replaced, schema)


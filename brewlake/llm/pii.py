"""Find personal data in whole texts, also when it is disguised, with exact offsets.

Plain e-mail addresses, IP addresses, card and phone numbers are matched in the
text itself.  For disguised ones a chain of transducers rewrites a copy of the
text: homoglyphs and full-width characters become plain ones, invisible
characters go, spelled digits become digits and "(at)" and "dot" become signs.
Each rewrite remembers where it stood, so a match in the copy maps back to the
characters of the source.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from brewlake.llm.intervals import Intervals
from brewlake.llm.tables import spare_name

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

# An e-mail address is found from its sign: characters that may stand before it, and what follows.
BEFORE_AT = string.ascii_letters + string.digits + "._%+-"
AFTER_AT = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits if none starts before it.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters that look like Latin ones: first Cyrillic, then Greek.
HOMOGLYPHS = dict(zip("асеорхуіјѕԁһАВЕКМНОРСТХІЈЅ", "aceopxyijsdhABEKMHOPCTXIJS", strict=True)) \
    | dict(zip("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX", strict=True)) | {"․": ".", "。": ".", "﹫": "@"}
PLAIN = {ord(k): v for k, v in HOMOGLYPHS.items()} \
    | {0xFF01 + k: chr(0x21 + k) for k in range(94)} \
    | {first + k: str(k) for first in (0x660, 0x6F0, 0x966) for k in range(10)}
DISGUISED = re.compile("[" + "".join(map(chr, PLAIN)) + "­​-‍⁠﻿]")
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
NUMBER = "(?:" + "|".join(DIGITS) + ")"
HIDDEN = re.compile("[­​-‍⁠﻿]+")
# Digits of which some may be spelled, perhaps after "plus".  Rewriting more than
# personal data is harmless, as the rewritten text must still match a known form.
SPELLED = re.compile(rf"\b(?:plus[ -]+)?(?:{NUMBER}|[0-9]+)(?:[ ,-]+(?:{NUMBER}|[0-9]+))*\b", re.I | re.A)
SPELLED_HINT = re.compile(rf"[ -]{NUMBER}[ ,-]")
# Letters that stand for 0 or 1 among digits.
LOOKALIKE = re.compile(r"[0-9]([OoIl]+)(?=[ .()-]?[0-9])")
ZERO_OR_ONE = str.maketrans("OoIl", "0011")
# A sign in brackets.
SIGN = re.compile(r"(?:\(\s*(at|dot)\s*\)|\[\s*(at|dot)\s*\]|\{\s*(at|dot)\s*\}|<\s*(at|dot)\s*>)\s*", re.I | re.A)
# An address in words: "name at host dot com", where at and dot may be signs already.
WORDED = re.compile(r"(?<![\w.%+-])(?<![A-Za-z0-9_%+-] dot )[A-Za-z0-9_%+-]+(?:(?: dot |\.)[A-Za-z0-9_%+-]+)*(?: at |@)"
                    r"[A-Za-z0-9-]+(?:(?: dot |\.)[A-Za-z0-9-]+)*(?: dot )[A-Za-z]{2,}\b", re.I | re.A)
DOTTED = re.compile(r"\b[0-9]{1,3}(?:(?: dot |\.)[0-9]{1,3}){3}\b", re.I | re.A)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address, leftmost and not overlapping."""
    free = 0  # no address can start before
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(BEFORE_AT))
        after = AFTER_AT.match(text, at + 1) if start < at else None
        if after:
            yield start, after.end()
        free = after.end() if after else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data, leftmost and not overlapping within a kind."""
    found = []
    found += [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p) < 4 and int(p or "0") < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


class Rewritten:
    """A text after rewrites, able to map its offsets back to the source."""

    def __init__(self, text: str):
        self.text = text
        # Per rewrite, where each replacement starts in the new text, and its
        # end there with the stretch of the older text that it stands for.
        self.steps: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def rewrite(self, edits: Iterator[tuple[int, int, str]]) -> bool:
        """Apply (start, end, replacement) edits given in order; whether there were any."""
        parts, at, pieces, end, size = [], [], [], 0, 0
        for a, b, new in edits:
            parts += [self.text[end:a], new]
            size += a - end
            at.append(size)
            size += len(new)
            pieces.append((size, a, b))
            end = b
        if pieces:
            self.text = "".join(parts) + self.text[end:]
            self.steps.append((at, pieces))
        return bool(pieces)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the source that text[start:end] stands for."""
        for at, pieces in reversed(self.steps):
            start, end = self._back(at, pieces, start)[0], self._back(at, pieces, end - 1)[1]
        return start, end

    @staticmethod
    def _back(at: list[int], pieces: list[tuple[int, int, int]], i: int) -> tuple[int, int]:
        k = bisect_right(at, i) - 1
        if k < 0:
            return i, i + 1
        new_end, a, b = pieces[k]
        return (a, b) if i < new_end else (b + i - new_end, b + i - new_end + 1)


def _spelled(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits of digit sequences with spelled digits; one alone counts only beside " dot "."""
    for m in SPELLED.finditer(text):
        parts = re.findall("[a-z]+|[0-9]+", m[0].lower())
        beside_dot = text[m.end():m.end() + 5].lower() == " dot " or text[max(0, m.start() - 5):m.start()].lower() == " dot "
        if any(p in DIGITS for p in parts) and (len(parts) > 1 or beside_dot):
            yield m.start(), m.end(), "".join("+" if p == "plus" else DIGITS.get(p, p) for p in parts)


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits of signs in brackets, with the white space around them."""
    free = 0
    for m in SIGN.finditer(text):
        start = free + len(text[free:m.start()].rstrip())
        yield start, m.end(), "@" if (m[1] or m[2] or m[3] or m[4]).lower() == "at" else "."
        free = m.end()


def _inner(text: str, whole: re.Pattern) -> Iterator[tuple[int, int, str]]:
    """Edits of each " at " and " dot " inside the matches of ``whole``."""
    for m in whole.finditer(text):
        for s in re.finditer(" at | dot ", m[0], re.I):
            yield m.start() + s.start(), m.start() + s.end(), "@" if s[0].strip().lower() == "at" else "."


def disguised_spans(text: str) -> list[Span]:
    """Personal data that only shows once disguises are undone."""
    low = text.lower()
    hidden = not text.isascii() and DISGUISED.search(text)
    worded = " dot " in low or re.search(r"[(\[{<]\s*(?:at|dot)\b", low)
    spelled = SPELLED_HINT.search(low)
    lookalike = LOOKALIKE.search(text)
    if not (hidden or worded or spelled or lookalike):
        return []
    copy = Rewritten(text.translate(PLAIN) if hidden else text)
    copy.rewrite((m.start(), m.end(), "") for m in HIDDEN.finditer(copy.text))
    copy.rewrite((m.start(1), m.end(), m[1].translate(ZERO_OR_ONE)) for m in LOOKALIKE.finditer(copy.text))
    copy.rewrite(_spelled(copy.text))
    copy.rewrite(_signs(copy.text))
    copy.rewrite(_inner(copy.text, WORDED))
    copy.rewrite(_inner(copy.text, DOTTED))
    found = []
    for start, kind, end in plain_spans(copy.text):
        a, b = copy.source(start, end)
        if text[a:b] != copy.text[start:end]:
            found.append((a, kind, b))
    return found


def spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain, all) spans of a text, by start and then kind.

    A disguised span that overlaps a plain one of its kind is left out.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    taken = [Intervals((a, b) for a, k, b in plain if k == kind) for kind in range(len(KINDS))]
    more = [(a, k, b) for a, k, b in disguised_spans(text) if not taken[k].overlap(a, b)]
    return plain, sorted(plain + more)


def listed(found: list[Span], kinds: tuple[str, ...] = KINDS) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)


def masked(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    parts, end = [], 0
    for a, k, b in spans(text)[1]:
        if a >= end:
            parts += [text[end:a], f"<{KINDS[k].upper()}>"]
        end = max(end, b)
    return "".join(parts) + text[end:] if parts else text


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of each whole text.

    Adds ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (plain matches),
    ``base_sha256`` (digest of the list of plain matches) and ``spans`` (all
    matches as kind:start:end in code points).  Null texts count as empty.
    """
    names = [f"n_{k}" for k in KINDS]

    @arrow_udf("struct<" + ", ".join(f"{n} long" for n in names) + ", base_sha256 string, spans string>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [spans(t.as_py()) for t in texts]
        counts = [pa.array([sum(s[1] == k for s in plain) for plain, _ in found], pa.int64())
                  for k in range(len(KINDS))]
        digests = pa.array([hashlib.sha256(listed(plain).encode()).hexdigest() for plain, _ in found], pa.string())
        return pa.StructArray.from_arrays(
            [*counts, digests, pa.array([listed(every) for _, every in found], pa.string())],
            names=[*names, "base_sha256", "spans"])

    spare = spare_name(docs)
    found = docs.withColumn(spare, scan(F.col(text)))
    return found.withColumns({n: F.col(spare)[n] for n in [*names, "base_sha256", "spans"]}).drop(spare)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by placeholders."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, mask(F.col(text)))

"""Find credentials in whole texts by patterns and by how little they compress.

Assignments to password-like names, access key ids and long hexadecimal runs
are matched directly.  Other credentials have no fixed form, but they are new
to the code around them: a string near a sensitive word is compressed after its
surroundings, with a dictionary of common identifiers.  When its marginal size
comes close to that of random strings of its length and alphabet in its place,
nothing there predicts it, and it is reported.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from brewlake.llm.intervals import Intervals
from brewlake.llm.tables import spare_name

KINDS = ("assign", "access", "hex", "novel")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ASSIGNED_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that make a string nearby worth a look.
SENSITIVE_WORDS = ("passw", "pwd", "secret", "token", "apikey", "api_key", "api key", "access key", "private key",
                   "credential", "bearer", "authorization", "client_id", "signature")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.I | re.A)
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~.$%^&*!-]{{{SHORTEST},}}")
# Characters before and after a sensitive word that are looked at, and those around a candidate that may predict it.
REACH, AROUND = 80, 400
# Marginal size, as a share of a random string's, from which a string counts as new.
NOVELTY = 0.8
# Random characters that a candidate is compared with, at least: short strings need several for a steady mean.
SAMPLE = 96
HEX_ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF")
ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=~.$%^&*!-")
IDENTIFIERS = """access account action address admin algorithm amount application argument array async attribute auth
    authorization average await backend base64 batch bearer boolean branch bucket buffer build button cache callback
    category certificate channel character class client cloud cluster code collection column command commit common
    compile component config configuration connection console const constructor container content context continue
    controller cookie count create credential current customer database dataset date decode default define delete
    dependency deploy description destination development directory document domain download element email enable
    encode encrypt endpoint environment error event example exception execute export extends false field file filter
    float folder footer format frontend function gateway generate group handler hash header hostname https identifier
    image import include index info input instance integer interface internal invalid item iterator javascript json
    kernel language latest length level library license list load local localhost location logger login manager
    master member memory message metadata method module monitor network node null number object offset operator option
    order output package parameter parent password path payload permission pipeline platform plugin port prefix private
    process production profile project property protocol provider proxy public query queue random read record region
    register release remote repository request require resource response result return role route schema script
    secret security select self sequence server service session setting signature size source staging standard start
    state static status storage string struct system table target task template test thread timeout timestamp title
    token total transaction true type undefined update upload user username utils value variable vector version
    virtual void warning window worker workspace write www.example.com yaml zone 0123456789 abcdefghijklmnopqrstuvwxyz
    ABCDEFGHIJKLMNOPQRSTUVWXYZ"""
# Parts of long ordinary words, which are no secrets however long they are.
WORD_PARTS = """ational ization isation ibilities ability fulness ments ingly istically character communic compatib
    conscious constitution continent electro environment extraordin government institut intellect inter internation
    knowledge misunderstand neighbour philosoph profession protected responsab responsib respons sensitiv simplific
    straight synthe tele through trans under amente aciones idades izaciones nnellement ativement mentales
    heureusement arbeits aufenthalt begrenzung berechtigung betriebs bewusstsein bundes datenschutz freundschaft
    gebrauchs genehmigung gericht gesellschaft geschwindigkeit haftpflicht keiten kranken lichkeit rechts schaften
    sicherheits steuer verantwort vereinbarung verordnung versicherung verwaltung wirtschaft wissenschaft zugriffs"""
# Characters as frequent as in ordinary text, in random order.  Compressed along with the surroundings, they make
# common letters cheap and rare ones dear, even where the surroundings are short.
LETTERS = "".join(random.Random(1).choices(
    "etaoinsrhldcumfpgwybvkxjqz .,-_/=", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2.5, 2.2, 2, 2, 2, 2, 1.5, 1, .8, .2,
                                          .15, .1, .1, 1, 1, 1, 1, 1, 1, 1], k=200))


@cache
def _compressor() -> zstandard.ZstdCompressor:
    words = " ".join(IDENTIFIERS.split())
    camel = words.title().replace(" ", "")
    return zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        f"{words.upper()} {camel} {' '.join(WORD_PARTS.split())} {words}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@cache
def _random_characters(alphabet: str) -> bytes:
    """Translation of random bytes to characters of the alphabet."""
    return bytes(ord(alphabet[i * len(alphabet) // 256]) for i in range(256))


def random_like(candidate: str) -> list[bytes]:
    """Random strings of the candidate's length and alphabet, the same ones every time."""
    used = set(candidate)
    alphabet = next((a for a in HEX_ALPHABETS if used <= set(a) and not used <= set(string.digits)), None) \
        or "".join(a for a in ALPHABETS if used & set(a))
    source = random.Random(0)
    return [source.randbytes(len(candidate)).translate(_random_characters(alphabet))
            for _ in range(-(-SAMPLE // len(candidate)))]


def novelty(candidate: str, before: str, after: str) -> float:
    """Marginal compressed size of the candidate, given the text around it, as a share of a random string's."""
    around = f"{after}{LETTERS}\n{before}".encode("utf-8", "replace")
    size = _compressor().compress
    alone = len(size(around))
    likes = [len(size(around + like)) - alone for like in random_like(candidate)]
    return (len(size(around + candidate.encode())) - alone) * len(likes) / max(1, sum(likes))


def plain_spans(text: str) -> list[Span]:
    """Credentials of a known form, leftmost and not overlapping within a kind."""
    low = text.lower()
    found = []
    if any(name in low for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of the strings within reach of a sensitive word, those that overlap together, longest first."""
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    starts, ends = [a for a, _ in runs], [b for _, b in runs]
    whole, inside = set(), defaultdict(list)
    for word in SENSITIVE.finditer(text):
        a, b = word.span()
        for run in runs[bisect_left(ends, a - REACH):bisect_right(starts, b + REACH)]:
            if run[1] <= a or b <= run[0]:
                whole.add(run)
            else:
                inside[run].append((a, b))
    for run in sorted(whole | inside.keys()):
        found = {run} & whole
        if words := inside.get(run):
            # A name may be joined to its secret, as in name=secret, and a secret may hold such a word by chance.
            found |= {(words[0][1], run[1]), (run[0], words[-1][0])}
            found.update(zip([run[0], *(b for _, b in words)], [*(a for a, _ in words), run[1]]))
        yield sorted((s for s in found if s[1] - s[0] >= SHORTEST), key=lambda s: (s[0] - s[1], s))


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings near sensitive words that no known form covers."""
    low = text.lower()
    if not any(word in low for word in SENSITIVE_WORDS):
        return []
    found, taken = [], Intervals((a, b) for a, _, b in known)
    for overlapping in candidates(text):
        for start, end in overlapping:
            if not taken.overlap(start, end) and \
                    novelty(text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND]) >= NOVELTY:
                taken.add(start, end)
                found.append((start, 3, end))
    return found


def spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain, all) spans of a text, by start and then kind."""
    if not text:
        return [], []
    plain = plain_spans(text)
    return plain, sorted(plain + novel_spans(text, plain))


def listed(found: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the credentials of each whole text.

    Adds ``n_assign``, ``n_access`` and ``n_hex`` (matches of known forms),
    ``base_sha256`` (digest of their list), ``spans`` (all matches as
    kind:start:end in code points) and ``n_novel``.  Null texts count as empty.
    """
    counts = [f"n_{k}" for k in KINDS]

    @arrow_udf("struct<" + ", ".join(f"{n} long" for n in counts) + ", base_sha256 string, spans string>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [spans(t.as_py()) for t in texts]
        numbers = [pa.array([sum(s[1] == k for s in every) for _, every in found], pa.int64())
                   for k in range(len(KINDS))]
        digests = pa.array([hashlib.sha256(listed(plain).encode()).hexdigest() for plain, _ in found], pa.string())
        return pa.StructArray.from_arrays(
            [*numbers, digests, pa.array([listed(every) for _, every in found], pa.string())],
            names=[*counts, "base_sha256", "spans"])

    spare = spare_name(docs)
    found = docs.withColumn(spare, scan(F.col(text)))
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"]
    return found.withColumns({n: F.col(spare)[n] for n in names}).drop(spare)

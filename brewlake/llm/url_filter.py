"""Judge URLs by wildcard rules, all of them in one pass over each URL.

A rule is a host, or a host and the start of a path: ``example.net/en/`` fits
that host and its subdomains where the path starts with ``/en/``.  ``*`` stands
for any run of characters and ``?`` for one; in the host they stay within it.

All rules are packed side by side into machine words, one bit per character.
A character of the URL moves every rule on by one shift and one mask (the
Shift-And automaton); a bit before a ``*`` also stays where it is.  So the time
for a URL grows with its length and with the number of words, not of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.values import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Hosts and paths that hold no text worth learning from: gambling, adult and
# pill shops, link farms, advert servers, and pages behind a login or a basket.
JUNK = (
    "*casino*", "*poker*", "*-bets.*", "*.bets-*", "*porn*", "*.xxx", "adult-*", "*-pills.*", "*viagra*",
    "*spam*", "*link-farm*", "ads.*", "ads-*", "adserver.*", "*doubleclick*",
    "*/login", "*/signin", "*/cart", "*/checkout", "*/wp-admin", "*/*?sessionid=", "*/*?phpsessid=",
)

# Stands between host and path, where no wildcard of the host can pass.
BORDER = "\0"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host glob, with a path glob from the first slash on."""

    verdict: str
    pattern: str


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query; empty for null or without ``://``."""
    scheme_end = F.instr(url, "://")
    after = F.coalesce(F.when(scheme_end > 0, F.substr(url, scheme_end + 3)), F.lit(""))
    host, path, query = (F.regexp_extract(after, r"^([^/?#]*)([^?#]*)(\??[^#]*)", k) for k in (1, 2, 3))
    return ascii_lower(host), path, query


class Automaton:
    """The packed rules.  ``fits`` gives, per text, the final bit of every rule.

    A text is a dot, the host, ``BORDER`` and the rest of the URL.
    """

    def __init__(self, patterns: list[str]):
        cells: list[tuple[str | None, bool]] = []  # (character or None for any, in the host)
        stays, ends = [], []  # (bit, in the host), and the last bit of every rule
        for pattern in patterns:
            host, slash, path = pattern.partition("/")
            # The first cell is the state before any character: no character leads to it.
            cells.append(("", True))
            stays.append((len(cells) - 1, True))
            for k, c in enumerate("." + host + BORDER + slash + path):
                in_host = k <= len(host)
                if c == "*":
                    stays.append((len(cells) - 1, in_host))
                else:
                    cells.append((None if c == "?" else c, in_host))
            stays.append((len(cells) - 1, False))
            ends.append(len(cells) - 1)
        self.ends = np.array(ends, dtype=np.int64)
        self.starts = np.array([0, *(self.ends[:-1] + 1)], dtype=np.int64) if patterns else self.ends
        self.words = len(cells) // 64 + 1
        literals = sorted({c for c, _ in cells if c} | {BORDER})
        self.literals = np.array([ord(c) for c in literals], dtype=np.uint32)
        # Row 0 is for every character that no rule names.
        self.moves = np.stack([self._word(i for i, (cell, in_host) in enumerate(cells)
                                          if cell == c or (cell is None and not (in_host and c == BORDER)))
                               for c in [None, *literals]])
        anywhere = self._word(i for i, in_host in stays if not in_host)
        self.keeps = np.tile(anywhere | self._word(i for i, _ in stays), (len(literals) + 1, 1))
        self.keeps[literals.index(BORDER) + 1] = anywhere

    def _word(self, bits) -> np.ndarray:
        word = np.zeros(self.words, dtype=np.uint64)
        for i in bits:
            word[i // 64] |= np.uint64(1 << (i % 64))
        return word

    def fits(self, texts: pd.Series) -> np.ndarray:
        """A row of booleans per text, one for each rule."""
        lengths = texts.str.len().to_numpy(dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        nearest = np.minimum(np.searchsorted(self.literals, codes), len(self.literals) - 1)
        codes = np.where(self.literals[nearest] == codes, nearest + 1, 0)
        state = np.tile(self._word(self.starts), (len(texts), 1))
        # Texts go from the longest on, so those not yet at their end come first.
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(running):
            now, seen = state[:n], codes[starts[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.moves[seen]) | (now & self.keeps[seen])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) != 0
        return found


def judge_urls(rows: DataFrame, rules: list[Rule], junk: tuple[str, ...] = JUNK, url: str = "url") -> DataFrame:
    """``rows`` with host, path, rule, verdict and junk_pattern.

    The longest rule that fits decides, the first one of equal length; ``rule``
    is its pattern.  Where none fits, ``rule`` is null and a URL is blocked if
    it fits one of the ``junk`` patterns (``junk_pattern`` is the first), else
    allowed.  A null URL and one without ``://`` have an empty host and path,
    and are judged like any other.  Columns of these five names are replaced.
    """
    patterns = [r.pattern for r in rules] + list(junk)
    # The index of a rule that fits less well comes first, so the best one is written last.
    by_rank = sorted(range(len(rules)), key=lambda i: (len(rules[i].pattern), -i))
    automaton = Automaton(patterns)

    @F.pandas_udf("rule int, junk int")
    def deciding(texts: pd.Series) -> pd.DataFrame:
        fits = automaton.fits(texts)
        best = np.full(len(texts), -1)
        for i in by_rank:
            best[fits[:, i]] = i
        junk_fits = fits[:, len(rules):]
        first = np.where(junk_fits.any(axis=1), junk_fits.argmax(axis=1), -1) if junk else np.full(len(texts), -1)
        return pd.DataFrame({"rule": best, "junk": first})

    def named(index: Column, values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<string>"), index)

    host, path, query = url_parts(F.col(url))
    text = F.concat(F.lit("."), F.translate(host, BORDER, " "), F.lit(BORDER), F.translate(F.concat(path, query), BORDER, " "))
    found = deciding(text)
    junk_pattern = F.when(found["rule"] < 0, named(found["junk"], list(junk)))
    return rows.withColumns({
        "host": host, "path": path, "rule": named(found["rule"], [r.pattern for r in rules]),
        "verdict": F.coalesce(named(found["rule"], [r.verdict for r in rules]),
                              F.when(junk_pattern.isNotNull(), BLOCK).otherwise(ALLOW)),
        "junk_pattern": junk_pattern})

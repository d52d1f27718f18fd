"""Unicode forms of directory text: tokens, plain words and clean spellings.

Spark has no Unicode normalisation function, so these steps are Arrow-batched
pandas UDFs; everything around them stays in the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r"[^\W_]+")


def tokens_of(text: str | None) -> list[str] | None:
    """The distinct tokens of ``text``, sorted; None for None."""
    if text is None:
        return None
    return sorted(set(_WORD.findall(unicodedata.normalize("NFC", text).lower())))


@F.pandas_udf(T.ArrayType(T.StringType()))
def name_tokens(names: pd.Series) -> pd.Series:
    return names.map(tokens_of)


def plain_words_of(text: str | None) -> list[str]:
    """The words of ``text`` without case and accents, in order; none for None."""
    if text is None:
        return []
    letters = (c for c in unicodedata.normalize("NFKD", text.casefold()) if not unicodedata.combining(c))
    return _WORD.findall("".join(letters))


@F.pandas_udf(T.ArrayType(T.StringType()))
def plain_words(texts: pd.Series) -> pd.Series:
    return texts.map(plain_words_of)


@F.pandas_udf(T.StringType())
def spelling(texts: pd.Series) -> pd.Series:
    """The text in normal form NFC without outer white space; None for None or nothing left."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip() or None)

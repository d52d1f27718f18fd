"""Plain and disguised personal data.  All names and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from brewlake.llm import pii


@pytest.mark.parametrize("text, found", [
    ("mail jo.doe@example.com, now", ["jo.doe@example.com"]),
    ("a@b.c@d.e", ["a@b.c"]),
    ("jo (at) corp [dot] example (dot) org now", ["jo (at) corp [dot] example (dot) org"]),
    ("bob at example dot com today", ["bob at example dot com"]),
    ("jоhn@exаmple.com x", ["jоhn@exаmple.com"]),  # Cyrillic o and a
    ("a​@b.co", ["a​@b.co"]),
    ("hosts 10.0.0.1, 300.1.1.1 and 192 dot 168 dot 0 dot 12", ["10.0.0.1", "192 dot 168 dot 0 dot 12"]),
    ("card 4785 3805 9239 1139!", ["4785 3805 9239 1139"]), ("card 4785 3805 9239 1138!", []),
    ("call plus one four one five five five five zero one three two", [
        "plus one four one five five five five zero one three two"]),
    ("dial plus 4 one 5 five five 5 zero one 3 two", ["plus 4 one 5 five five 5 zero one 3 two"]),
    ("host one nine two dot one six eight dot one dot seven!", ["one nine two dot one six eight dot one dot seven"]),
    ("write john dot doe AT mail dot example DOT org.", ["john dot doe AT mail dot example DOT org"]),
    ("tel +49 3O 12l4 5678, size 1O x 2O", ["+49 3O 12l4 5678"]),
    ("tel ＋４４ 20 7946 0958", ["＋４４ 20 7946 0958"]), ("+1 (415) 555-0132", ["+1 (415) 555-0132"]),
    ("meet at noon. dot com, see us at example.com, one two three", []), ("", []), (None, []),
])
def test_spans_point_at_the_source(text, found):
    assert [text[a:b] for a, _, b in pii.spans(text)[1]] == found


def test_table_of_spans_and_masks(documents):
    docs = documents([(1, "é a@b.co and 10.0.0.1 " + "word " * 50000 + "+1 415 555 0132"), (1, None), (None, "")])
    full, null, empty = pii.find_personal_data(docs).collect()
    listed = "email:2:8,ip:13:21,phone:250022:250037"
    assert full.spans == listed and full.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert (full.n_email, full.n_ip, full.n_card, full.n_phone) == (1, 1, 0, 1)
    assert null.spans == empty.spans == "" and null.component == "kept"
    masked = pii.mask_personal_data(docs)
    texts = [r.text for r in masked.collect()]
    assert masked.columns == docs.columns
    assert texts[0] == "é <EMAIL> and <IP> " + "word " * 50000 + "<PHONE>" and texts[1:] == [None, ""]
    assert pii.mask_personal_data(documents([])).count() == 0


# The plain forms as patterns, to be matched from the left without overlap.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def test_plain_spans_equal_the_patterns_on_random_texts():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "@", "b_", ".", "1", "22", "255", "-", " ", "+4", "4111111111111111"], k=rng.randint(1, 16)))
        want = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or pii.luhn(digits)):
                    want.append((m.start(), kind, m.end()))
        assert pii.plain_spans(text) == sorted(want), text


@pytest.mark.parametrize("text", [
    "1" * 10**6, "a" * 10**6 + " @", "(at)" + " " * 10**6 + "x", " " * 10**6 + "(at)", "0" * 10**6 + "1.2.3.4", "a dot " * 160_000,
    "a (at) b (dot) co, x@y.zz " * 40_000], ids=["digits", "letters", "spaces", "spaces before", "zeros", "dots", "many"])
def test_time_grows_with_the_text_only(text):
    started = time.monotonic()
    pii.spans(text)
    assert time.monotonic() - started < 10


def test_a_column_named_like_our_own_survives(documents):
    row = pii.find_personal_data(documents([(1, "0" * 5000 + "1.2.3.4")])).first()
    assert row["__found"] == "kept" and row.n_ip == 1

"""Secrets in texts.  All credentials are made up for the test."""

from __future__ import annotations

import random
import string
import time

import pytest

from brewlake.llm import credentials


@pytest.mark.parametrize("text, found", [
    ('Password = "hunter2hunter2" end', ['assign:Password = "hunter2hunter2']),
    ("token: short", []), ("api_key=abcdefgh and apikey:'12345678'", ["assign:api_key=abcdefgh", "assign:apikey:'12345678"]),
    ("AKIAABCDEFGHIJKL and AKIASHORT", ["access:AKIAABCDEFGHIJKL"]),
    ("sum 0123456789abcdef0123456789abcdef", ["hex:0123456789abcdef0123456789abcdef"]),
    ("the bearer is DCDBwb2Dc4/dsdc6lC1MXlPq2Ymk/yE9", ["novel:DCDBwb2Dc4/dsdc6lC1MXlPq2Ymk/yE9"]),
    ("the colour is DCDBwb2Dc4/dsdc6lC1MXlPq2Ymk/yE9", []),
    ("signature of user_account_service_v1.2.3_example_com", []), ("", []), (None, []),
])
def test_spans(text, found):
    assert [f"{credentials.KINDS[k]}:{text[a:b]}" for a, k, b in credentials.spans(text)[1]] == found


ALPHABETS = {
    "hex": string.digits + "ABCDEF", "lower": string.ascii_lowercase + string.digits,
    "base64url": string.ascii_letters + string.digits + "-_", "letters": string.ascii_letters,
    "small letters": string.ascii_lowercase,
}


def made_up(alphabet, length, seed=0):
    return "".join(random.Random(f"{alphabet} {length} {seed}").choices(ALPHABETS[alphabet], k=length))


@pytest.mark.parametrize("length", [32, 64, 256, 562, 2000])
@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_random_strings_of_any_length_are_found(alphabet, length):
    secret = made_up(alphabet, length)
    text = f"curl -H 'Authorization: Bearer {secret}' https://www.example.com/list"
    assert [text[a:b] for a, _, b in credentials.spans(text)[1]] == [secret]


@pytest.mark.parametrize("before, after", [
    ("", " # api token"), ("", " is the secret"), ("the secret is ", ""), ("pwd=", " for all"), ("", "&signature")])
@pytest.mark.parametrize("middle", ["", "pwd"])
def test_secrets_on_either_side_of_the_word_are_found_whole(before, middle, after):
    secret = made_up("base64url", 40) + middle + made_up("base64url", 40, seed=1)
    text = before + secret + after
    (start, kind, end), = credentials.spans(text)[1]
    assert credentials.KINDS[kind] == "novel" and text[start:end].strip("=&") == secret


def test_strings_far_from_the_word_are_left():
    far = "and so on " * 9
    assert credentials.spans(f"{made_up('letters', 40)} {far} secret {far} {made_up('letters', 40)}")[1] == []


@pytest.mark.parametrize("length", [16, 20, 32])
@pytest.mark.parametrize("alphabet", ["letters", "small letters"])
def test_secrets_need_no_digits(alphabet, length):
    for seed in range(10):
        secret = made_up(alphabet, length, seed)
        text = f"the bearer {secret} in use"
        assert [text[a:b] for a, _, b in credentials.spans(text)[1]] == [secret]


@pytest.mark.parametrize("word", [
    "internationalization", "responsibilities", "Geschwindigkeitsbegrenzung", "professionnellement",
    "user_account_service", "password-protected", "-" * 40])
def test_long_ordinary_words_are_no_secrets(word):
    assert credentials.spans(f"Keep the token safe, because the {word} of every member depends on it.")[1] == []


def test_table(documents):
    docs = documents([(1, "x " * 70000 + "secret=abcdefghij"), (1, None), (None, "")])
    full, null, empty = credentials.find_secrets(docs).collect()
    assert full.spans == "assign:140000:140017" and full.n_assign == 1 and full.n_novel == 0
    assert null.spans == empty.spans == "" and null.component == "kept"
    assert credentials.find_secrets(documents([])).count() == 0


@pytest.mark.parametrize("text", [
    "token=abcdefgh12\n" * 60_000, "token" * 200_000, "token" + " " * 10**6, "secret " + made_up("letters", 10**6)],
    ids=["lines", "words", "spaces", "one long string"])
def test_time_grows_with_the_text_only(text):
    started = time.monotonic()
    credentials.spans(text)
    assert time.monotonic() - started < 10


def test_a_column_named_like_our_own_survives(documents):
    assert credentials.find_secrets(documents([(1, "secret=abcdefghij")])).first()["__found"] == "kept"

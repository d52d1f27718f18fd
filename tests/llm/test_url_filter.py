"""URL rules against regular expressions, one rule at a time.  URLs are made up."""

from __future__ import annotations

import random
import re

import pytest

from brewlake.llm.url_filter import Rule, judge_urls

SCHEMA = "page_id long, url string, found string, __rule string"


def parts(url):
    """Host with the rest of the URL, by plain string steps."""
    if url is None or "://" not in url:
        return "", ""
    after = url.split("://", 1)[1].split("#", 1)[0]
    cut = re.search("[/?]", after)
    host = after[:cut.start()] if cut else after
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), after[len(host):]


def fits(pattern, url):
    host, slash, path = pattern.partition("/")
    host_glob, path_glob = (
        "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in part) for part in (host, slash + path))
    ours, rest = parts(url)
    return bool(re.fullmatch(f"(.*\\.)?{host_glob}", ours, re.S) and re.match(path_glob, rest, re.S))


def judged(spark, urls, rules, junk=()):
    rows = spark.createDataFrame([(i, u, "kept", None) for i, u in enumerate(urls)], SCHEMA)
    found = judge_urls(rows, rules, junk)
    assert found.columns[:4] == rows.columns
    return sorted(found.collect(), key=lambda r: r.page_id)


@pytest.mark.parametrize("seed", range(3))
def test_random_rules_equal_regular_expressions(spark, seed):
    rng = random.Random(seed)

    def word(letters, most):
        return "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))

    # Together far longer than one machine word.
    rules = [Rule(rng.choice(["allow", "block"]), word("ab.*?", 5) + rng.choice(["", "/" + word("ab/*?", 4)]))
             for _ in range(60)]
    junk = tuple("b" + word("ab*", 4) for _ in range(5))
    urls = [rng.choice(["http://", "", "x://"]) + word("abB.é", 7) + rng.choice(["", "/", "?", "#"]) + word("ab/?#\n", 8)
            for _ in range(400)]
    for url, row in zip(urls, judged(spark, urls, rules, junk)):
        fitting = [r for r in rules if fits(r.pattern, url)]
        best = max(fitting, key=lambda r: len(r.pattern), default=None)
        blocked = next((j for j in junk if fits(j, url)), None) if best is None else None
        assert (row.rule, row.junk_pattern) == (best and best.pattern, blocked), url
        assert row.verdict == (best.verdict if best else "block" if blocked else "allow")


def test_longest_rule_wins_within_the_host_and_its_subdomains(spark):
    rules = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("allow", "org/fr/")]
    urls = ["http://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://example.net", "http://badexample.net/en/",
            "http://x.org/?u=.example.net/en/", "https://casino.org/fr/1", "https://casino.org/1", None, "", "no scheme",
            "http://a.org/" + "é" * 200_000]
    found = judged(spark, urls, rules, ("*casino*",))
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, "net/", None, "org/fr/", None, None, None, None, None]
    assert [i for i, r in enumerate(found) if r.verdict == "block"] == [1, 3, 6]
    assert (found[0].host, found[0].path) == ("a.example.net", "/en/1")
    assert all((r.host, r.path) == ("", "") for r in found[7:10])
    assert found[6].junk_pattern == "*casino*"


def test_no_rules_and_no_rows(spark):
    assert [r.verdict for r in judged(spark, ["http://a.org/"], [])] == ["allow"]
    assert judged(spark, [], [Rule("block", "a")]) == []

import random

import pytest

from barloom.llm import url_filter
from barloom.llm.queries import URL_RULES
from barloom.llm.url_filter import ALLOW, BLOCK, Rule, build_trie, apply_url_rules
from tests.llm.support import collect_rows


def test_known_urls_get_expected_verdicts(spark):
    expected = [
        (
            "http://a.EXAMPLE.net/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        (
            "https://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        (
            "https://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("x://É.ORG/fr/a://b", "É.org", "/fr/a://b", "org/fr/", ALLOW),
        ("http://net/" + "a/" * 50_000, "net", "/" + "a/" * 50_000, "net/", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = spark.createDataFrame(
        [(row[0], 1, 2) for row in expected], "url string, host int, extra int"
    ).coalesce(1)
    result = apply_url_rules(pages, URL_RULES)
    assert result.columns == ["url", "host", "extra", "path", "rule", "verdict"]
    assert collect_rows(result.drop("extra")) == sorted(expected, key=repr)
    assert apply_url_rules(pages.limit(0), URL_RULES).isEmpty()


def test_trie_lookup_matches_linear_scan(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def random_path():
        return ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), random_host(), random_path())
        for _ in range(120)
    ]
    urls = spark.createDataFrame(
        [(f"http://{random_host()}{random_path()}",) for _ in range(1500)], "url string"
    ).coalesce(1)
    for row in apply_url_rules(urls, rules, default=BLOCK).collect():
        matching_rules = [
            r
            for r in rules
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        best = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best.host + best.path, best.verdict) if best else (None, BLOCK)
        )


def test_rejects_invalid_rules_and_oversized_rule_lists(monkeypatch):
    for rule in (Rule("deny", "a"), Rule(BLOCK, ""), Rule(BLOCK, "a", "no-slash")):
        with pytest.raises(ValueError, match="not a rule"):
            build_trie([rule])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARS", 10)
    with pytest.raises(ValueError, match="too many"):
        build_trie(URL_RULES)

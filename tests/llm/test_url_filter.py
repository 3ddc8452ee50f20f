"""Tests for URL rule matching against a brute-force reference. All hosts are fictitious."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm import url_filter
from swipelake.llm.arrays import hash_texts
from swipelake.llm.queries import URL_RULES
from swipelake.llm.url_filter import DigestIndex, evaluate_url_rules
from tests.comparing import assert_same_rows
from tests.samples import make_df

CASES = [
    (
        "http://WWW.Example.com/en/1?/y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/#top",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("x://É.NET/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/", "block"),
    (
        "://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def apply_url_rules(spark, urls, rules, **options):
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    rules_df = make_df(spark, "verdict string, host string, path string", list(rules))
    return evaluate_url_rules(pages_df, rules_df, **options)


@pytest.fixture(params=["mapped", "joined"])
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", -1)


def test_known_urls_get_expected_verdicts(spark, either_way):
    assert_same_rows(
        apply_url_rules(spark, [case[0] for case in CASES], URL_RULES), CASES
    )


def test_verdicts_match_brute_force(spark, either_way):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=3)))[: rng.randrange(5)]

    def compute_expected_row(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return f"http://{host}{path}", host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(120)
    ]
    expected = [compute_expected_row(*generate_host_and_path()) for _ in range(2000)]
    assert_same_rows(
        apply_url_rules(spark, [row[0] for row in expected], rules, default="block"),
        expected,
    )


def test_empty_rules_return_default_verdict(spark, either_way):
    assert_same_rows(
        apply_url_rules(spark, ["x://a/b"], []), [("x://a/b", "a", "/b", None, "allow")]
    )


def test_hash_collisions_are_resolved_by_comparing_text():
    digest = hash_texts(pa.array(["good.test"]))
    entries = {
        "digest": np.repeat(digest, 3),
        "text": ["bad.test", "good.test", "worse.test"],
    }
    indices, matches = DigestIndex(pa.record_batch(entries), 10).find(
        ["other.test", "good.test"]
    )
    assert (indices.tolist(), matches["text"].to_pylist()) == ([1], ["good.test"])
    assert not len(DigestIndex(pa.record_batch(entries)[:1], 10).find(["good.test"])[0])


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "x")]
)
def test_malformed_rule_raises_error(spark, rule):
    with pytest.raises(ValueError, match="1 rules lack"):
        apply_url_rules(spark, [], [rule, ("block", "a", None)])

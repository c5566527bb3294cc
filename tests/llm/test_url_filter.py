"""Tests for URL rules on handwritten cases and for the model on held-out hosts. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from tallybrook.llm.queries import classify_page_urls
from tallybrook.llm.url_filter import fit_url_model, classify_urls
from tests.llm.support import table, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string())
    )


def labels(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def rules(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


def make_synthetic_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labeled URLs with unique hosts; about a quarter have a blocked keyword in the host or path."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        words = rng.choices(["news", "garden", "recipes", "library", "travel"], k=2)
        blocked = rng.random() < 0.25
        if blocked:
            words[rng.randrange(2)] = rng.choice(["casino", "jackpot", "pills"])
        urls.append(
            (
                f"https://{words[0]}{rng.getrandbits(24):x}.test/{words[1]}/{rng.randrange(999)}",
                blocked,
            )
        )
    return urls


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/en/" + "é" * 200_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/1?x=/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        (6, "x://É.net/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        (7, "http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            8,
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *[(9, "example.com/en/", "", "", None, "allow")] * 2,
        (10, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    classified = classify_page_urls(
        pages(spark, [case[:2] for case in cases]), labels(spark, [])
    ).collect()
    assert Counter(row[:5] for row in classified) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_tied_rules_resolve_to_block_and_invalid_rules_are_ignored(spark):
    model = fit_url_model(labels(spark, [(None, False), ("http://a.test/", None)]))
    invalid_rules = [(None, "/", "allow"), ("a.test", "/", "maybe")]
    tied_rules_df = rules(
        spark, [("A.test", None, "allow"), ("a.test", "", "block"), *invalid_rules]
    )
    assert classify_urls(
        pages(spark, [(1, "http://a.test/")]), tied_rules_df, model
    ).first()[3:5] == ("a.test", "block")
    assert classify_urls(pages(spark, []), tied_rules_df, model).collect() == []


def test_model_generalizes_to_unseen_hosts(spark):
    model = fit_url_model(labels(spark, make_synthetic_urls(1, 900)), max_rows=400)
    held_out = make_synthetic_urls(2, 300)
    classified = classify_urls(
        pages(spark, enumerate(url for url, _ in held_out)), rules(spark, []), model
    ).collect()
    assert (
        sum((row.verdict == "block") == held_out[row.page_id][1] for row in classified)
        >= 297
    )


def test_rules_match_brute_force_at_any_subdomain_depth(spark):
    rng = random.Random(3)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("ab", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy", k=rng.randrange(3)))

    deep_host = ".".join("a" * 128)
    rule_rows = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(25)
    ] + [(deep_host, "/", "block")]
    urls = [make_host_and_path() for _ in range(300)] + [(deep_host, "/")]
    expected = []
    for host, path in urls:
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rule_rows
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(max(matches, default=(0, "allow", None))[1:])
    pages_df = pages(spark, enumerate(f"http://{host}{path}" for host, path in urls))
    classified = (
        classify_urls(
            pages_df, rules(spark, rule_rows), fit_url_model(labels(spark, []))
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.rule) for row in classified] == expected and expected[-1][
        0
    ] == "block"

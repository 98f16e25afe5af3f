"""Tests that sweep-based URL rule matching agrees with brute force. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.corpus import uses_python_worker, with_conflicting_columns
from tests.support.rows import row_multiset
from tillhouse.llm.url_rules import apply_url_rules
from tillhouse.sources.values import create_local_dataframe


def run_url_rules(spark, pages, rules, default="allow"):
    pages = with_conflicting_columns(
        create_local_dataframe(spark, pages, "page_id long, url string")
    )
    rules = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules, default)


def test_deeply_nested_rules_match_brute_force_across_partitions(
    spark, many_partitions
):
    rng = random.Random(4)

    def random_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_parts))
        )
        return host, "/" + "".join(rng.choices("x/😀", k=rng.randrange(max_parts + 1)))

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [random_host_and_path(4) for _ in range(600)] + [
        ("a.ab.a", "/x/x")
    ] * 300
    expected = Counter()
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[
            page_id,
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "review"))[2:],
        ] += 1
    pages = [
        (page_id, f"https://{host}{path}?q=/#top")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    assert row_multiset(run_url_rules(spark, pages, rules, "review")) == expected


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 100_000
    pages = [
        (1, "HTTP://A.NET/En"),
        (1, "HTTP://A.NET/En"),
        (None, None),
        (2, ""),
        (3, "a.net/"),
    ]
    pages += [
        (4, "x://a.net"),
        (5, "x://É.org?u=y://b.net/"),
        (6, f"x://b.net{long_path}"),
    ]
    rules = [("NET", "/", "block"), ("org", None, "allow"), ("b.net", "/en/", "allow")]
    rules += [(None, "/", "block"), ("", "", "block"), ("a.net", "/", None)]
    verdicts_df = run_url_rules(spark, pages, rules)
    assert not uses_python_worker(verdicts_df)
    assert row_multiset(verdicts_df) == Counter(
        [(1, "a.net", "/En", "net/", "block")] * 2
        + [(page_id, "", "", None, "allow") for page_id in (None, 2, 3)]
        + [(4, "a.net", "", None, "allow"), (5, "É.org", "", "org", "allow")]
        + [(6, "b.net", long_path, "b.net/en/", "allow")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert row_multiset(run_url_rules(spark, [(1, "x://a/b")], [])) == {
        (1, "a", "/b", None, "allow"): 1
    }
    assert run_url_rules(spark, [], [("a", "/", "block")]).isEmpty()

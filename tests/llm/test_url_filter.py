"""Tests for URL rule matching and block propagation across aliases. All URLs are fictitious."""

import random
import re

import pyarrow as pa
import pytest

from tapledger.llm.queries import URL_RULES, url_verdicts
from tapledger.llm.url_filter import classify_urls
from tests.llm.corpora import collect_ids, pages, read_sample_rows, table

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/ok/", "allow"),
    ("GOOD.test", None, "allow"),
    ("a.tie.test", "/", "block"),
    ("tie.test", "/xy", "allow"),
    (None, "/", "block"),
    ("other.test", "/", None),
]


def canonical(target: str) -> str:
    return f"<head><LINK href='{target}' rel=canonical></head>"


PAGES = [
    (1, "https://WWW.Bad.test/page?q=1#top", ""),
    (2, "https://mirror.test/a/b", canonical("https://bad.test/never-crawled")),
    (3, "https://mirror.test/a/c", canonical("b")),
    (
        4,
        "https://short.test/x",
        '<meta http-equiv="Refresh" content="0; URL=//mirror.test/a/c">',
    ),
    (5, "https://good.test/p", canonical("https://bad.test/p")),
    (6, "https://bad.test/ok/1", canonical("/page")),
    (7, "https://other.test/1", f"<!-- {canonical('https://bad.test/')} -->"),
    (8, "https://notbad.test/", None),
    (9, "https://a.tie.test/xyz", ""),
    (10, "http://m.mirror.test:80/a/b/?utm_source=feed", ""),
    (11, "https://other.test/2", canonical("http://[broken")),
    (12, "https://chain.test/0", "<p>" + "long " * 200_000),
    (13, None, canonical("https://bad.test/")),
    (14, "bad.test/no-scheme", ""),
    (15, "https://bad.test?x", ""),
    (16, "https://loop.test/a", canonical("/b")),
    (17, "https://loop.test/b", canonical("/a")),
    (None, "https://bad.test/", ""),
    (18, "https://twice.test/", canonical("https://bad.test/p")),
    (18, "https://twice.test/", canonical("https://bad.test/p")),
]


def make_rules_df(spark, rules=RULES):
    return table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())


@pytest.fixture(scope="module")
def judged(spark):
    hop_ids = [0, *random.Random(1).sample(range(1, 100), 20)]
    hops = [
        *(f"https://chain.test/{hop_id}" for hop_id in hop_ids),
        "https://bad.test/end",
    ]
    redirect_rows = [
        *zip(hops, hops[1:]),
        (None, "https://bad.test/"),
        ("https://other.test/1", None),
    ]
    redirects_df = table(spark, redirect_rows, url=pa.string(), target=pa.string())
    result = classify_urls(
        pages(spark, PAGES), make_rules_df(spark), redirects_df
    ).collect()
    assert collect_ids(result) == collect_ids(PAGES)
    return {row.page_id: row for row in result}


def test_selects_longest_matching_rule_and_prefers_allow_on_tie(judged):
    assert (judged[1].host, judged[1].path) == ("www.bad.test", "/page")
    matched_rules = [judged[n].rule for n in (1, 6, 8, 9)]
    assert matched_rules == ["bad.test/", "bad.test/ok/", None, "tie.test/xy"]


def test_block_propagates_only_to_aliases(judged):
    blocked_ids = {page_id for page_id, row in judged.items() if row.verdict == "block"}
    assert blocked_ids == {1, 2, 3, 4, 10, 12, 18, None}
    assert judged[4].blocked_by == "https://bad.test/never-crawled"
    assert judged[12].blocked_by == "https://bad.test/end"
    assert judged[16].alias_group == judged[17].alias_group


def test_explicit_allow_overrides_blocked_alias(judged):
    assert judged[5].alias_group == judged[18].alias_group
    assert [(judged[n].verdict, judged[n].blocked_by) for n in (5, 6)] == [
        ("allow", None)
    ] * 2


def test_url_without_host_or_path_matches_no_rule(judged):
    actual = [(judged[n].host, judged[n].path, judged[n].rule) for n in (13, 14, 15)]
    assert actual == [("", "", None), ("", "", None), ("bad.test", "", None)]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(pages(spark), make_rules_df(spark, [])).collect() == []


def test_sample_verdicts_follow_longest_matching_rule(spark, sample_dir):
    expected = {}
    for page in read_sample_rows(sample_dir, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected[page["page_id"]] = (host, path, *longest_match)
    assert {
        row[0]: row[1:5] for row in url_verdicts(spark, sample_dir).collect()
    } == expected

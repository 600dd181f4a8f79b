"""URL verdicts: parts and rules by hand, and blocks carried over links."""

from __future__ import annotations

import pytest

from retailcycle.llm.urls import Rule, judge_urls, page_links

RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")
]


@pytest.fixture()
def verdicts(spark):
    def judge(urls, links=()):
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        found = judge_urls(pages, RULES, spark.createDataFrame(list(links), "source string, target string")).collect()
        return [tuple(row)[1:] for row in sorted(found)]

    return judge


def test_parts_and_longest_rule(verdicts):
    assert verdicts(["HTTP://A.Example.COM/en/x?u=http://q.net/es/", "http://www.example.com/en/", "https://example.com/EN/", "x://É.net/es/#a", "x://net?/es/", "nothing", None]) == [
        ("a.example.com", "/en/x", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/EN/", "com/", "allow"),
        ("É.net", "/es/", "net/es/", "block"),
        ("net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_blocks_reach_aliases_unless_one_is_allowed(verdicts):
    links = [("x://a.org/1", "x://b.org/1"), ("x://b.org/1", "x://c.net/es/1"), ("x://d.org/", "x://e.net/es/"), ("x://d.org/", "x://f.com/"), (None, "x://e.net/es/")]
    urls = ["x://a.org/1", "x://b.org/1", "x://c.net/es/1", "x://d.org/", "x://e.net/es/", "x://other.org/", "x://a.org/1", None]
    assert [row[3] for row in verdicts(urls, links)] == ["block", "block", "block", "allow", "block", "allow", "block", "allow"]


def test_links_in_pages(spark):
    html = ['<LINK rel="canonical" href="x://a.org/1">', "<meta http-equiv=refresh content='0; url=x://b.org/'>", "<p>none", None]
    pages = spark.createDataFrame([(i, f"x://{i}", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == [("x://0", "x://a.org/1"), ("x://1", "x://b.org/")]


def test_links_in_any_form(spark):
    # Made-up pages for the test.
    page = "http://a.org/x/y.html?z"
    tags = {
        '<link href="http://b.org/1" rel="canonical">': "http://b.org/1",
        "<LINK rel=canonical href=/up>": "http://a.org/up",
        '<link rel="canonical" href="next.html"/>': "http://a.org/x/next.html",
        "<link rel='canonical' href='//c.org/2'>": "http://c.org/2",
        """<meta content="0; url='http://d.org/3'" http-equiv="refresh">""": "http://d.org/3",
        '<link rel="stylesheet" href="/style.css">': None,
    }
    pages = spark.createDataFrame([(page, f"<head>{tag}</head>") for tag in tags] + [(page, None), (None, "")], "url string, html string")
    assert sorted(row.target for row in page_links(pages).collect()) == sorted(filter(None, tags.values()))

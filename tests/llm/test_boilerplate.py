"""Tests for boilerplate removal based on per-site line frequency."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pytest

from musterline.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate
from musterline.llm.columns import WHITESPACE
from musterline.llm.queries import pages_without_boilerplate
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    read_input_rows,
    table,
    with_extra_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

PAGES_SCHEMA = "page_id long, host string, text string"


def reference_remove_boilerplate(pages, max_ratio=MAX_RATIO, min_pages=MIN_PAGES):
    page_counts = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line)
        for _, host, text in pages
        for line in {line.strip(WHITESPACE) for line in (text or "").split("\n")} - {""}
    )
    distinct_pages = {
        (
            host,
            frozenset(line.strip(WHITESPACE) for line in (text or "").split("\n"))
            - {""},
        )
        for _, host, text in pages
    }
    distinct_page_counts = Counter(host for host, _ in distinct_pages)
    distinct_line_counts = Counter(
        (host, line) for host, lines in distinct_pages for line in lines
    )
    majority_lines = {
        key
        for key, n in distinct_line_counts.items()
        if n > max(1, distinct_page_counts[key[0]] / 2)
    }
    frequent_lines = {
        key: n
        for key, n in line_counts.items()
        if n >= min_pages or key in majority_lines
    }
    boilerplate = {
        key for key, n in frequent_lines.items() if n / page_counts[key[0]] > max_ratio
    }
    for page_id, host, text in pages:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines) - len(
            content_lines
        )


def test_line_frequency_is_computed_per_site(spark):
    pages = [
        (1, "small", "menu\none\n\nmenu"),
        (2, "small", " menu\r\ntwo\n"),
        (3, "large", "menu\nthree\nthree\nthree"),
        (4, "large", "menu"),
        (5, "large", ""),
        (6, "large", None),
        (7, "lone", "menu"),
    ]
    result = drop_boilerplate(
        table(spark, PAGES_SCHEMA, pages), max_ratio=0.5, min_pages=2
    )
    assert rows(result) == [
        (1, "small", "one\n", 2),
        (2, "small", "two\n", 1),
        *[(*page, 0) for page in pages[2:]],
    ]


def test_drops_lines_on_majority_of_distinct_pages_for_small_sites(spark):
    with_footer = [(1, "four", "a"), (2, "four", "b"), (3, "four", "c")]
    with_footer += [(4, "two", "a"), (5, "two", "b")]
    with_footer += [(6, "copied", "a"), (7, "copied", "a"), (8, "copied", "b")]
    unchanged = [(9, "four", "a\nd"), (10, "lone", "a\nfoot")]
    unchanged += [(11, "mirror", "a\nfoot"), (12, "mirror", " a\r\n\nfoot")]
    pages = [
        (page_id, host, f"{text}\nfoot") for page_id, host, text in with_footer
    ] + unchanged
    assert rows(drop_boilerplate(table(spark, PAGES_SCHEMA, pages))) == [
        *[(*page, 1) for page in with_footer],
        *[(*page, 0) for page in unchanged],
    ]


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_handles_edge_case_rows_and_skewed_site(sessions, route):
    session = sessions[route]
    pages = [(page_id, "odd", text) for page_id, text in EDGE_CASE_ROWS] + [
        (0, "odd", f"{LONG_TEXT}\nown")
    ]
    pages += [(i, "hot", f"top\n{i}\n{i % 20}\nfoot {i % 3}") for i in range(100, 160)]
    pages += [(1, None, "x"), (2, None, "x\ny"), (3, "", "y")]
    pages_df = with_extra_columns(
        table(session, PAGES_SCHEMA, pages), "_boilerplate", "key", "lines_dropped"
    )
    result = drop_boilerplate(pages_df, max_ratio=0.1, min_pages=2).toArrow()
    actual = rows(result, "page_id", "host", "text", "lines_dropped")
    assert Counter(actual) == Counter(reference_remove_boilerplate(pages, 0.1, 2))
    assert set(rows(result, "_boilerplate", "key")) == {("extra", "extra")}


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(table(spark, PAGES_SCHEMA, [])).isEmpty()


class VisibleTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.text = ""
        self.feed(html.replace("&", "&amp;"))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.text += "" if tag in ("a", "b") else "\n"

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def test_query_matches_reference_on_recorded_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = [
        (
            page_id,
            urlsplit(url).netloc,
            "\n".join(filter(str.strip, VisibleTextParser(html).text.split("\n"))),
        )
        for page_id, url, html in read_input_rows(
            data_dir, "pages", "page_id", "url", "html"
        )
    ]
    result = rows(pages_without_boilerplate(spark, data_dir))
    assert result == sorted(reference_remove_boilerplate(pages))
    assert any(lines_dropped for *_, lines_dropped in result)

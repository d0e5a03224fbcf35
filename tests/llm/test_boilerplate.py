from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    row_counts,
)
from tillhouse.llm.boilerplate import drop_boilerplate_lines
from tillhouse.llm.markup import extract_visible_text

PAGES_SCHEMA = "page_id long, url string, text string"


def test_drops_lines_by_page_frequency_per_host(spark):
    rng = random.Random(1)
    hosts = rng.choices("abc", [8, 3, 1], k=120)
    pages = [[f"line {int(rng.paretovariate(0.5))}" for _ in range(8)] for _ in hosts]
    page_counts = Counter(
        (host, line) for host, lines in zip(hosts, pages) for line in set(lines)
    )

    def is_content(host: str, line: str) -> bool:
        return (
            page_counts[host, line] < 2
            or page_counts[host, line] / hosts.count(host) <= 0.25
        )

    rows = [
        (i, f"https://{host}.test/{i}", "\n".join(pages[i]))
        for i, host in enumerate(hosts)
    ]
    cleaned_df = drop_boilerplate_lines(
        spark.createDataFrame(rows, PAGES_SCHEMA), 0.25, min_pages=2
    )
    expected = [
        [line for line in lines if is_content(host, line)]
        for host, lines in zip(hosts, pages)
    ]
    assert row_counts(cleaned_df, "page_id", "text", "n_lines", "n_dropped") == Counter(
        (i, "\n".join(lines), 8, 8 - len(lines)) for i, lines in enumerate(expected)
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(map(str, range(50_000)))
    cases = [
        (1, "http://A.test:80/1", "menu\n\nhalf\none\nmenu", "\nhalf\none"),
        (None, "https://user@a.test/2", " menu \n\nhalf", "\nhalf"),
        (1, "http://a.test?3", "menu", ""),
        (4, "http://a.test/4", None, None),
        (5, None, "menu", "menu"),
        (6, "not a url", "menu", "menu"),
        (7, "http://b.test", "twice", "twice"),
        (7, "http://b.test", "twice", "twice"),
        (8, "http://b.test/8", "", ""),
        (9, "http://c.test/1", long_text + "\nown", "own"),
        (10, "http://c.test/2", long_text, ""),
    ]
    pages_df = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    extra_columns = {name: lit(name) for name in (*CONFLICTING_COLUMNS, "host")}
    cleaned_df = drop_boilerplate_lines(
        pages_df.withColumns(extra_columns), 0.5, min_pages=2
    )
    assert row_counts(cleaned_df, "page_id", "url", "text") == Counter(
        (*c[:2], c[3]) for c in cases
    )
    assert row_counts(cleaned_df, "host")["a.test",] == 4
    assert_extra_columns_unchanged(cleaned_df)


def test_matching_ignores_indentation_and_line_endings(spark):
    texts = ["menu\r\n\r\none\r", "\t\tmenu\n\r\ntwo", "\r\nthree\nmenu"]
    pages_df = spark.createDataFrame(
        [(1, "http://a.test", text) for text in texts], PAGES_SCHEMA
    )
    actual = row_counts(drop_boilerplate_lines(pages_df), "text")
    assert set(actual) == {("\r\none\r",), ("\r\ntwo",), ("\r\nthree",)}


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate_lines(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a <B>b</B></p>\n <P>c<br>d", "a b\nc\nd"),
        ('<script>x = "</p>"</script><!-- <p> --><style>p {}</style>seen', "seen"),
        ("1 < 2 &amp;lt; R&D &copy; &odd; &", "1 < 2 &lt; R&D © &odd; &"),
        ("<td>" * 20_000 + "deep<script>never closed", "deep"),
        (None, None),
    ],
    ids=["blocks", "hidden", "references", "unbalanced", "null"],
)
def test_extracts_visible_text(spark, html, text):
    assert (
        spark.range(1).select(extract_visible_text(lit(html).cast("string"))).first()[0]
        == text
    )

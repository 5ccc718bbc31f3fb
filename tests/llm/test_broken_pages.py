"""Pages with markup that browsers forgive; all are made up."""

import time

import pytest
from pyspark.sql import functions as F

from orderlens.llm import main_text

FIRST, LAST = "The first paragraph tells what happened. " * 4, "The last paragraph tells how it ended, and why. " * 4
MENU = "<nav><a href='/'>Home</a> <a href='/b'>About</a></nav>"


@pytest.mark.parametrize(
    "middle",
    [
        '<svg class="i"/>',
        "<svg><title>Icon</title><path d='m0'/></svg>",
        "<button>Copy",
        "<select><option>One<option>Two</select>",
        '<p id="x></p>',
        "<img alt='it''s>",
        '<img title="a<b" src=x>',
        "<script>if (a < b) document.write('<p>no')</script>",
        "<!-- <p>no</p> -->",
    ],
)
def test_article_survives(spark, middle):
    html = f"<html><body>{MENU}<article><p>{FIRST}</p>{middle}<p class='market-share'>{LAST}</p></article></body></html>"
    got = spark.createDataFrame([(html,)], "html string").select(main_text.main_text(F.col("html"))).first()[0]
    assert got == f"{FIRST.strip()}\n{LAST.strip()}"


def test_rows_that_are_odd(spark):
    html = f"<article><p>{FIRST}</p></article>"
    pages = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, html, "x"), (2, html, "x"), (3, "<", "x")], "page_id int, html string, text string")
    got = sorted(tuple(r) for r in pages.select("page_id", main_text.main_text(F.col("html")).alias("out")).collect())
    assert got[:4] == [(1, ""), (1, ""), (2, FIRST.strip()), (2, FIRST.strip())]
    assert pages.limit(0).select(main_text.main_text(F.col("html"))).count() == 0


@pytest.mark.parametrize("piece", ['<p class="x>a</p>', "<a ", "<!", "<script ", "<b title='", "<button>x", "<svg>"])
def test_a_page_of_broken_tags_takes_linear_time(piece):
    times = []
    for size in (100_000, 400_000):
        start = time.process_time()
        main_text.read_blocks(piece * (size // len(piece)))
        times.append(time.process_time() - start)
    assert times[1] < 8 * times[0] + 0.5

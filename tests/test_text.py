"""HTML to text, tokens, stop words and term weights."""

from __future__ import annotations

import math

import pytest

from forumlens.functions.html import HtmlToText, html_to_text, html_to_text_exact

CASES = [
    ("<p>a</p><p>b</p>", "ab"),
    ("<code>x &lt; y &amp;&amp; z</code>", "x < y && z"),
    ("&amp;lt;", "&lt;"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
    ('<script>t="</p>"</script><!-- c -->ok', "ok"),
    ("<STYLE>p{}</STYLE>keep\n line", "keep\n line"),
    ("a&nbsp;b &copy; &middot; &quot;q&quot; &#39;s", "a b © · \"q\" 's"),
    (None, ""),
]


def test_html_to_text_cases(spark):
    df = spark.createDataFrame([(h,) for h, _ in CASES], "h string")
    got = [r[0] for r in df.select(html_to_text("h")).collect()]
    assert got == [want for _, want in CASES]


def test_exact_mode_handles_gt_inside_attributes(spark):
    df = spark.createDataFrame([('<a title="a>b">x</a>',), ("&eacute;t&eacute;<br/>",), (None,)], "h string")
    assert [r[0] for r in df.select(html_to_text("h")).collect()][0] == 'b">x'
    assert [r[0] for r in df.select(html_to_text_exact("h")).collect()] == ["x", "été", ""]


def test_html_stage_in_both_modes(spark):
    df = spark.createDataFrame([('<a title="a>b">x</a>',)], "post string")
    fast = HtmlToText(inputCol="post", outputCol="t").transform(df).first().t
    exact = HtmlToText(inputCol="post", outputCol="t", exact=True).transform(df).first().t
    assert (fast, exact) == ('b">x', "x")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up posts: term "a1" is in five documents, "b2" in four, one document twice.
    rows = [(i, "<p>" + " ".join(w) + "</p>") for i, w in enumerate(
        [["a1", "b2"], ["a1", "a1", "b2"], ["a1", "b2"], ["a1", "b2", "c3"], ["a1", "zz"]]
    )]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "post_id bigint, post string")


def _parser_text(page):
    from html.parser import HTMLParser

    class Text(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.parts, self.skip = [], 0

        def handle_starttag(self, tag, attrs):
            self.skip += tag in ("script", "style")

        def handle_endtag(self, tag):
            if tag in ("script", "style") and self.skip:
                self.skip -= 1

        def handle_data(self, data):
            if not self.skip:
                self.parts.append(data)

    if page is None:
        return ""
    p = Text()
    p.feed(page)
    p.close()
    return "".join(p.parts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_text_equals_the_parser_run_row_by_row(spark, scale):
    import os

    import forumlens.jobs as jobs

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    posts = {r.post_id: r.post for r in spark.read.parquet(base + "/tagged_posts.parquet").collect()}
    got = jobs.post_plain_text_exact(spark, base).collect()
    assert len(got) == sum(1 for _ in spark.read.parquet(base + "/tagged_posts.parquet").collect())
    for r in got:
        assert r.plain == _parser_text(posts[r.post_id])


def test_both_modes_agree_on_simple_markup(spark):
    df = spark.createDataFrame(
        [("<p>x &amp; y</p><!-- gone --><b>bold</b> &lt;tag&gt;",), ("<script>var a = 1;</script>kept",)], "h string"
    )
    fast = [r[0] for r in df.select(html_to_text("h")).collect()]
    exact = [r[0] for r in df.select(html_to_text_exact("h")).collect()]
    assert fast == exact == ["x & ybold <tag>", "kept"]

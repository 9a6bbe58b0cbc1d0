"""Main texts of pages; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from campaign_lake.llm.html_text import Page, extract_text, main_text, page_texts, site_templates

SCHEMA = "page_id long, url string, html string, text string, host string, elements int"
LICENSE = "All texts may be shared under the same terms."


def table(spark, pages):
    return spark.createDataFrame([(*p, "old", "clash", 1) for p in pages], SCHEMA)


@pytest.mark.parametrize("html,text", [
    ("", ""), ("just text", "just text"), ("<p>a<p>b &amp; c&nbsp;d<br>e", "a\n\nb & c d e"),
    ("<nav>x</nav><article><header><h1>T</h1></header><p>a <b>b</b>\n c</p></article><footer>f</footer>", "T\n\na b c"),
    ("<script>var t='</p>';</script><style>p{}</style><!-- no --><div>yes</div>", "yes"),
    ("<body class='has-sidebar'><main><p>a</p><div class='Comments list'><p>first!</p></div></main></body>", "a"),
    ("<div class='ad'>buy</div><ul><li>one<li>two</ul>", "one\n\ntwo"),
    ("<article><p>5 < 6 and <i>open</article><p>outside", "5 < 6 and open"),
    ("<article>a<article class=comment>reader</article></article>", "a"),
    ("<table><tr><td>1<td>2<tr><td>3</table></p></div>end", "1\n\n2\n\n3\n\nend"),
    ("<div>" * 20_000 + "deep", "deep"), ("<p>" + "word " * 300_000, ("word " * 300_000).strip()),
    ("<p>\U0001f600 &#128512; &bogus; &lt;p&gt;", "\U0001f600 \U0001f600 &bogus; <p>"),
])
def test_main_text_of_one_page(html, text):
    assert main_text(Page(html)) == text


def site(n: int) -> list[tuple]:
    """Pages that share unnamed blocks around their own text, and license lines inside it."""
    return [(i, f"http://Site.example/{i}", f"<title>Page {i}</title><div><div>Home | News</div><div>Story number {i} {'x' * i}</div>"
             f"<div>{LICENSE}</div></div>") for i in range(n)]


@pytest.mark.parametrize("broadcast", [4_000_000, 0])
def test_blocks_that_a_site_repeats_are_cut_out(spark, broadcast):
    article = f"<article><p>{LICENSE}</p><div class='box'>Read on</div></article>"
    pages = site(12) + [(100 + i, f"https://other.example:80/{i}", f"<title>{i}</title>{article}") for i in range(12)]
    pages += [(200 + i, "http://mirror.example/", "<title>One</title><div>Reprinted everywhere</div>") for i in range(30)]
    pages += [(300, None, None), (300, None, None), (301, "no address", "<div>Home | News</div>"), (None, "http://site.example", "")]
    df = table(spark, pages)
    assert {(r.host, r.titles) for r in site_templates(df).collect()} == {("site.example", 12), ("other.example", 12)}
    got = extract_text(df, broadcast_elements=broadcast)
    assert set(got.columns) == set(df.columns) and got.count() == len(pages)
    texts = {r.page_id: r.text for r in got.collect()}
    assert all(texts[i] == f"Story number {i} {'x' * i}".strip() for i in range(12))
    assert all(texts[100 + i] == LICENSE and texts[200 + i] == "Reprinted everywhere" for i in range(12))
    assert texts[300] == "" and texts[301] == "Home | News" and texts[None] == ""


def test_few_pages_make_no_template(spark):
    texts = [r.text for r in extract_text(table(spark, site(9))).collect()]
    assert all(t.startswith("Home | News") and t.endswith(LICENSE) for t in texts)
    assert extract_text(table(spark, [])).count() == 0


def test_every_page_of_the_table_is_reported(spark, odd_dir):
    got = page_texts(spark, odd_dir).collect()
    assert len(got) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in got) and sum(r.text == "" for r in got) == 4

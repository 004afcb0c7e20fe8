"""Tests for exact article extraction from synthetic sites with different layouts."""

import html
import random
import re

import pytest

from tallyhall.llm import queries
from tallyhall.llm.html_extraction import extract_main_text, main_text
from tallyhall.llm.html_templates import Template, with_templates
from tests.llm.corpus import prose, read_table_rows
from tests.support import collect_sorted_rows, collect_column, make_df

PAGES_SCHEMA = "page_id long, url string, html string, template string"

LAYOUTS = {
    "semantic": """
        <header><h1><a href="/">The Site</a></h1><nav>{menu}</nav></header>{notice}
        <main><article><header><h1>{title}</h1></header>{opening}<div class="ad-slot">{advert}</div>
        {rest}<footer>Share this</footer><section id="comments">{comments}</section></article>
        <aside><p>{advert}</p></aside></main><form><label>Mail</label></form><footer>End</footer>
    """,
    "obscure": """
        <div class="qa">{menu}</div>{notice}<div class="qb"><div class="qc"><h1>{title}</h1>
        <div class="qd">{opening}<p>Sign up for our letter, it is free.</p>
        <div class="qe">{rotating}</div>{rest}<div class="qf">{menu}</div></div></div>
        <div class="qg">{comments}</div></div><div class="qh">{advert}</div>
        <div class="qi"><p>{terms}</p></div>
    """,
    "nameless": """
        <div>{menu}</div><div><div><h1>{title}</h1>{opening}{rest}</div><div><p>{advert}</p></div>
        </div><div>{terms}</div>
    """,
    "numbered": """
        <div class="c1">{menu}</div>{notice}<div class="c2" id="post-{number}"><h2>{title}</h2>
        <div class="c3">{opening}</div><div class="c4">{rest}<p class="c5">{rotating}</p></div>
        <div class="c6">{comments}</div></div><div class="c7"><p>{advert}</p></div>
    """,
    "rows": """
        <div class="row">{menu}</div><div class="row"><p>{advert}</p></div>
        <div class="row"><h1>{title}</h1>{opening}{rest}<div>{comments}</div></div>
        <div class="row"><p>{terms}</p></div>
    """,
    "divisions": """
        <div id="a">{menu}</div><div id="b"><h1>{title}</h1>{divisions}</div>
        <div id="c">{comments}</div><div id="d">{advert}</div>
    """,
    "breaks": """
        <div class="a">{menu}</div><div class="b"><h1>{title}</h1><div class="c">{breaks}</div>
        <div class="d">{advert}</div></div>
    """,
    "tables": """
        <form><table><tr><td>{menu}<td><h1>{title}</h1>{opening}{rest}
        <tr><td>{advert}</table></form>
    """,
}


def make_synthetic_page(layout, seed):
    rng = random.Random(seed)
    title, *paragraphs = (
        prose(rng.random(), rng.randint(8, 60)) for _ in range(2 + seed % 6)
    )
    comments = (
        f'<div class="qk"><h4>{prose(n, 1)}</h4><p>{prose(rng.random(), 40)}</p></div>'
        for n in range(rng.randrange(9))
    )
    markup = LAYOUTS[layout].format(
        menu="".join(
            f'<li><a href="/{word}">{word}</a>' for word in prose(seed, 5).split()
        ),
        notice=rng.choice(["", '<div class="qn">This site keeps crumbs.</div>']),
        number=1000 + seed,
        title=title,
        divisions="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        breaks="<br><br>".join(paragraphs),
        opening=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        advert=prose(rng.random(), 6),
        rotating=prose(seed % 3, 12),
        comments="".join(comments),
        terms=prose("terms", 400),
    )
    return markup, "\n".join([title, *paragraphs])


def test_extracts_articles_from_every_layout(spark, either_plan):
    pages = [
        (layout, *make_synthetic_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(15)
    ]
    rows = [
        (i, f"http://{host}.test/{i}", page, "")
        for i, (host, page, _) in enumerate(pages)
    ]
    extracted = extract_main_text(make_df(spark, PAGES_SCHEMA, rows).repartition(4))
    texts = dict(collect_sorted_rows(extracted, "page_id", "text"))
    assert [
        (host, i) for i, (host, _, article) in enumerate(pages) if texts[i] != article
    ] == []


def test_extracts_articles_from_rare_layouts_on_large_host(spark, either_plan):
    sizes = dict.fromkeys(LAYOUTS, 15) | {"semantic": 800}
    pages = [
        (layout, *make_synthetic_page(layout, n))
        for layout in sizes
        for n in range(sizes[layout])
    ]
    rows = [
        (i, f"http://large.test/{i}", page, "") for i, (_, page, _) in enumerate(pages)
    ]
    extracted = extract_main_text(make_df(spark, PAGES_SCHEMA, rows).repartition(4))
    texts = dict(collect_sorted_rows(extracted, "page_id", "text"))
    assert [
        (layout, i)
        for i, (layout, _, article) in enumerate(pages)
        if texts[i] != article
    ] == []


def test_template_contains_only_elements_of_its_layout(spark):
    rows = [
        ("large.test", f'<div class="k{n // 3}"><p>{prose(n, 9)}') for n in range(600)
    ]
    pages = with_templates(make_df(spark, "host string, html string", rows))
    assert [
        len(Template.parse(text).slots) for text in collect_column(pages, "template")
    ] == [3] * 600


def test_page_with_unique_layout_ignores_host_templates(spark):
    article = prose("alone", 80)
    markups = [f'<div class="z"><p>{article}</div><div class="z">Buy now</div>']
    markups += [make_synthetic_page("semantic", seed)[0] for seed in range(5)]
    rows = [(i, f"http://a.test/{i}", markup, "") for i, markup in enumerate(markups)]
    assert collect_sorted_rows(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )[0] == (0, article)


def test_obscure_layout_requires_template():
    markup, article = make_synthetic_page("obscure", 3)
    assert main_text(markup, Template()) != article


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text < 3", "plain text < 3"),
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;\n\t c&nbsp;</p>", "a&b <p> é😀 c"),
        ("<P>un<b>clo</b>sed<br>line<p><i>next</div></p>", "unclosed\nline\nnext"),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p>y',
            "y",
        ),
        (
            '<p title="a>b">see <a href=x>it</a><button>Buy</button><i hidden>z</i>',
            "see it",
        ),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless number"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>",
            "one\ntwo\n3\n4",
        ),
        ("<p>cut</p><a href='never closed", "cut"),
        pytest.param("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="deep"),
    ],
)
def test_parses_markup_leniently(markup, expected):
    assert main_text(markup, Template()) == expected


def test_handles_edge_case_and_duplicate_pages(spark):
    long_text = prose("long", 50_000)
    duplicate_page = (
        "<nav>menu</nav><article><h1>Title</h1><p>Same words.</p></article>"
    )
    rows = [
        (1, None, f"<p>{long_text}", ""),
        (2, "http://a.test/", None, ""),
        (None, "", "", ""),
    ]
    rows += [(3, "http://b.test/", duplicate_page, "")] * 4
    assert collect_sorted_rows(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)),
        "page_id",
        "text",
        "n_chars",
    ) == [
        (None, "", 0),
        (1, long_text, len(long_text)),
        (2, "", 0),
        *[(3, "Title\nSame words.", 17)] * 4,
    ]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_sample_page_text_matches_article_element(spark, large_data):
    expected = []
    for page_id, markup in read_table_rows(
        spark, large_data, "pages", "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append((page_id, "\n".join(filter(None, texts))))
    assert collect_sorted_rows(
        queries.page_texts(spark, large_data), "page_id", "text"
    ) == sorted(expected)

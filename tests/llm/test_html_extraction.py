"""Tests for HTML extraction. The inline pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest

from starloom.llm import queries
from starloom.llm.html_extraction import (
    extract_main_text,
    parse_page_outlines,
    build_site_style_trees,
)
from starloom.llm.html_outline import outline
from tests.llm.corpora import (
    PAGES_SCHEMA,
    to_multiset,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import make_df

TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div>
        <section id="comments"><article>{comment}</article></section></article>
        <aside><article>{advert}</article></aside></main><form><p>{notice}</form><footer>{notice}</footer>""",
    "nameless": """<div class="k1">{menu}</div><div class="k2"><p>{notice}</div><div class="k3"><div class="k4">
        <h1>{title}</h1>{body}<div class="k5">{notice}</div></div><div class="k6"><h3>Replies</h3>
        <div class="k7"><p>{comment}</p></div><div class="k7"><p>{advert}</p></div></div></div>""",
    "headless": """<div><p>{notice}<p>{notice}</div><div><h2>{title}</h2>{body}</div><div>{notice}</div>""",
    "table": """<table><tr><td colspan=2><h1>Site</h1><tr><td>{menu}<td><h2>{title}</h2>{body}
        <tr><td>{notice}</table>""",
    "wrapped": """<form><div class="with-sidebar"><div class="post post-{number}"><div class="top"><h1>{title}</h1>
        </div><div class="text">{body}</div></div><div class="sidebar">{advert}</div></div></form>""",
    "misnamed": """<div class="post has-comments"><h1>{title}</h1>{body}</div><footer>{notice}</footer>
        <div id="comments">{comment}<hr>{comment}<hr>{comment}</div>""",
    "sections": """<nav>{menu}</nav><div id="page"><h1>{title}</h1>{sections}</div><div class="z">{notice}</div>""",
    "teasers": """<div class="a"><h1>{title}</h1><div class="b">{body}</div></div>
        <div class="c"><article><p>{advert}</p></article><article><p>{comment}</p></article></div>""",
}


def page(site, page_id):
    """Return a page row and its article text. The notice is identical on all pages and longer than the article."""
    title = generate_prose(f"title {page_id}", 5)
    paragraphs = [generate_prose((page_id, i), 25) for i in range(2 + page_id % 3)]
    markup = TEMPLATES[site].format(
        number=page_id,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        sections="".join(f"<section><p>{text}</p></section>" for text in paragraphs),
        menu="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_prose(f"menu {page_id}", 8).split()
        ),
        notice=generate_prose("notice", 150),
        advert=generate_prose(f"advert {page_id}", 12),
        comment=generate_prose(f"comment {page_id}", 40),
    )
    return (page_id, f"https://{site}.example/{page_id}", markup), " ".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("folder", ["data_dir", "empty_corpus"])
def test_query_returns_each_article(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for page_id, url, markup in read_stored_rows(folder, "pages"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.html_extraction(spark, folder)) == to_multiset(expected)


@pytest.mark.parametrize("count", [2, 12])
def test_removes_boilerplate_regardless_of_markup(spark, as_if_large, count):
    pages = [page(site, page_id) for site in TEMPLATES for page_id in range(count)]
    result_df = extract_main_text(
        make_df(spark, [row for row, _ in pages], PAGES_SCHEMA)
    )
    assert dict(result_df.select("url", "text").collect()) == {
        row[1]: text for row, text in pages
    }


def test_style_tree_selects_content_outside_article_element(spark):
    templates = [
        "<main><h1>{0}</h1><article>{1}</article><article>{2}</article></main>",
        "<main><h1>{0}</h1><p>{same}</p><div><article>{1}</article>{same}</div><div><article>{2}</article></div>",
        "<div>{same}</div><article><h1>{0}</h1><p>{1}</article><section><p>{2}</section><div class=ad>{0}</div>",
        "<article><h1>{0}</h1><p>{1}</article>{2}<p><a href=next>{0}</a>",
    ]
    rows, expected = [], {}
    for site, template in enumerate(templates):
        for page_id in range(3 if site else 1):
            url = f"//site{site}/{page_id}"
            parts = [generate_prose((page_id, size), size) for size in (5, 40, 20)]
            rows.append(
                (
                    page_id,
                    url,
                    template.format(*parts, same=generate_prose("notice", 30)),
                )
            )
            expected[url] = " ".join(parts)
    assert (
        dict(
            extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
            .select("url", "text")
            .collect()
        )
        == expected
    )


def test_boilerplate_is_detected_per_host(spark):
    (_, _, markup), article = page("nameless", 1)
    rows = [
        (1, "http://A.example:80/", markup),
        (2, "//me@a.example?q", page("nameless", 2)[0][2]),
    ]
    rows += [
        (3, "http://b.example/", markup),
        (3, "http://b.example/", markup),
        (4, None, markup),
        (5, None, rows[1][2]),
    ]
    texts = dict(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert (
        texts[1] == article
        and texts[3] == texts[4] == f"{article} {generate_prose('notice', 150)}"
    )


def test_node_importance_is_based_on_entropy(spark):
    template = "<div id=same>x</div><div id=half>{}</div><div id=own>{}</div>"
    markups = [template.format(i % 2, f"<p>{i}" * (i + 1)) for i in range(4)]
    tree_df = build_site_style_trees(
        parse_page_outlines(
            make_df(spark, [(1, "//a", markup) for markup in markups], PAGES_SCHEMA)
        )
    )
    stats = {node: tuple(values) for node, *values in tree_df.collect()}
    root, constant_div, alternating_div, unique_div, paragraph = dict.fromkeys(
        entry.node for entry in outline(markups[0], "a")
    )
    assert stats == {
        root: (4, 0, 1),
        constant_div: (4, 0, 0),
        alternating_div: (4, 0, 0.5),
        unique_div: (4, 1, 1),
        paragraph: (4, 0, 1),
    }


def test_handles_edge_case_pages(spark):
    long_text = generate_prose("long", 100_000)
    expected = {
        None: "",
        "": "",
        "bare text": "bare text",
        "<nav>only a menu</nav>": "",
        "<p>a<b>b</b>&amp;lt; &#233;&eacute;<br>c&nbsp;\n d<!-- <p>no --><script>'</p>'</script>": "ab&lt; éé c d",
        "</div></p><article><p>one<p>two</i><![if x]><span hidden>no</span><ul><li>3<li>4</article>x": "one two 3 4",
        "<article><p><a href=x>a link</a><pre><span class=comment># code</span></pre>1 < 2": "a link # code 1 < 2",
        "<div>" * 3_000 + "deep": "deep",
        f"<article>{'<p>' + long_text.replace(' e', '<p>e')}": long_text,
    }
    rows = [(None, None, markup) for markup in expected] * 2
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, None, text, len(text)) for text in expected.values()] * 2
    )


def test_keeps_article_repeated_on_every_page_of_a_site(spark):
    rows = [
        (
            i,
            f"//a/{i}",
            f"<div class=ad>{i}</div><article><h1>Same</h1><p>old story</article>",
        )
        for i in range(9)
    ]
    assert {
        row.text
        for row in extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).collect()
    } == {"Same old story"}

"""Test main-text extraction on synthetic HTML pages with a variety of layouts."""

import html
import random
import re

import pytest

from quotemill.llm.html_extraction import (
    extract_main_text,
    extract_main_text_column,
    page_texts,
)
from tests.builders import make_dataframe
from tests.compare import as_tuples
from tests.llm.corpus import generate_text, load_sample_rows

BLOCKS = [
    generate_text("title", 5),
    generate_text(1, 70),
    "Short.",
    generate_text(2, 45),
    generate_text("sub", 3),
    generate_text(3, 90),
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*BLOCKS)
MENU = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in generate_text("menu", 8).split()
)
NOTE = generate_text("note", 12)
COMMENT = f"<p>{generate_text('comment', 150)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <main><article>{ARTICLE}</article><section>{COMMENT}</section></main>
        <aside>{COMMENT}</aside><form><p>{NOTE}</p></form><footer>{NOTE}</footer>""",
    "named": f"""<div class="cookieNotice">{NOTE}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}<div class="ad-slot">{NOTE}</div><ul>{MENU}</ul></div>
        <div id="comments">{COMMENT * 3}</div><div id="sidebar">{COMMENT}</div></div>""",
    "unnamed": f"""<div><ul>{MENU}</ul></div><div>{NOTE}</div><div><div>{ARTICLE}</div>
        <div><h3>More</h3><ul>{MENU}</ul><p>{NOTE}</p></div></div><div><p>{NOTE}</p></div>""",
    "unnamed comments": f"""<div><div>{ARTICLE}</div>
        <div><h3>Replies</h3>{f"<div><b>Someone</b>{COMMENT}</div>" * 9}</div></div>""",
    "misleading wrapper": f'<div class="sidebar-left"><ul>{MENU}</ul><div>{ARTICLE}</div></div>',
    "teaser": f"<div>{ARTICLE}</div><div><article><h2>Next</h2><p>{NOTE}</p></article></div>",
    "flat": f"<ul>{MENU}</ul>{ARTICLE}<hr><ul>{MENU}</ul><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td>{NOTE}</table>",
    "wrapped in a form": f"<form><ul>{MENU}</ul><article>{ARTICLE}</article>{COMMENT}</form>",
    "sections": """<ul>{menu}</ul><div><h1>{}</h1><div class="part"><p>{}<p>{}</div>
        <div class="part"><p>{}<h2>{}</h2><p>{}</div></div>""".format(
        *BLOCKS, menu=MENU
    ),
    "line breaks": f"<div><ul>{MENU}</ul></div><div>{'<br><br>'.join(BLOCKS)}</div><p>{NOTE}</p>",
    "own header": """<article><header><h1>{}</h1><p>By someone</p></header><div>{}</div>
        <div>{}</div><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><article>{comment}</article>
        <footer>Filed under news</footer></article>""".format(
        *BLOCKS, comment=COMMENT
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>T</title><style>p{}</style><script>var end = '</p>';</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- {NOTE} -->{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page) == " ".join(BLOCKS)
    assert extract_main_text(page.replace("><", ">\n  <")) == " ".join(BLOCKS)


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n &#233;&lt;i&gt; <b>wo</b>rd <a href=x>link</a><i hidden>no</i><br>next"
    assert extract_main_text(page) == "a&b é<i> word link next"


def test_malformed_html_does_not_raise():
    rng = random.Random(0)
    fuzz_fragments = [
        "<",
        "</",
        "<![x[",
        "<!--",
        "&#",
        "&#99999999999;",
        "</div>",
        "<p",
        '"',
        "\0",
        "<?",
    ]
    for _ in range(1_500):
        page = rng.choice(list(LAYOUTS.values()))
        for _ in range(5):
            start = rng.randrange(len(page) + 1)
            page = (
                page[:start]
                + rng.choice(fuzz_fragments)
                + page[start + rng.choice([0, 9, 400]) :]
            )
        assert isinstance(extract_main_text(page), str)


def test_extracts_articles_from_sample_pages(spark, datasets):
    expected = []
    for row in load_sample_rows(datasets, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert as_tuples(page_texts(spark, datasets["sample"])) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text("long", 100_000)
    nested_html = "<div>" * 20_000 + "deep"
    pages = [
        None,
        "",
        f"<nav>{NOTE}</nav>",
        "bare",
        "bare",
        nested_html,
        "<p>".join(long_text.split()),
    ]
    pages_df = make_dataframe(
        spark, "html string, text string", [(page, "extra") for page in pages]
    )
    expected = sorted(
        [("",), ("",), ("",), ("bare",), ("bare",), ("deep",), (long_text,)]
    )
    assert as_tuples(pages_df.select(extract_main_text_column())) == expected
    assert pages_df.limit(0).select(extract_main_text_column()).isEmpty()

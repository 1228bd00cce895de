"""Test main-text extraction on synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import generate_words, table, text
from tests.support import plan_of, collect_sorted_rows

BLOCKS = [
    "The title",
    text(generate_words(1, 60)),
    "Short.",
    text(generate_words(2, 45)),
    text(generate_words(3, 30)),
]
TITLE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]
PARTS = {
    "title": TITLE,
    "article": TITLE + "".join(PARAGRAPHS),
    "opening": "".join(PARAGRAPHS[:2]),
    "ending": "".join(PARAGRAPHS[2:]),
    "menu": "<ul>"
    + "".join(f"<li><a href='/{word}'>{word}</a>" for word in generate_words(4, 8))
    + "</ul>",
    "notice": text(generate_words(5, 25)),
    "comments": "".join(
        f"<div><p>Reader {n}<p>{text(generate_words(n, 150))}</div>"
        for n in range(6, 12)
    ),
}
TAG_FORMS = ["<{}>", "</{}>", "<{}/>", "<!{}", "{} &#"]
TAG_NAMES = "a b p li td tr h1 svg form article [".split()
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{menu}</nav><article>{article}</article><footer>{notice}</footer>",
    "<article><header>{title}</header>{opening}<aside>{notice}</aside><div class=top-ad>Buy</div>{ending}"
    "<form><label>Mail</label><input></form><section id=readerComments>{comments}</section></article>",
    "<div>{menu}</div><div><div>{article}</div><div><h3>More</h3>{menu}</div></div><div>{notice}</div>",
    "<div class=x1>{menu}</div><div class=x2>{article}</div><div class=x3>{comments}</div>",
    "<div id=topnav>{notice}</div><article>{article}<article>{comments}</article></article>",
    "<article><header>{title}</header>{opening}{ending}</article><div>{comments}</div>",
    "<main><header>{title}</header>{opening}{ending}</main><div>{comments}</div>",
    "<div>{article}<div class=cookiebar>{notice}</div></div>",
    "<table><tr><td>{menu}<td>{article}<tr><td>{notice}</table>",
    "<form><div class='page has-sidebar'>{menu}<div>{article}</div></div></form>",
    "{menu}<div>{title}<section>{opening}</section><blockquote>{ending}</blockquote>{menu}</div>",
    "{menu}<div class=column>{title}{opening}</div><div>{menu}</div><div class=column>{ending}</div>",
    "<div role=main>{article}</div><div hidden>{comments}</div><div>{notice}</div>",
    "<title>Site</title><script>var end = '</p>';</script><style>p {{}}</style><!-- <p>old</p> -->{article}",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(layout.format(**PARTS)).split("\n\n") == BLOCKS


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_denser_content_over_teaser_in_semantic_tag(tag):
    page = f"{PARTS['menu']}<div>{PARTS['article']}</div><{tag}><p>{PARTS['notice']}</p></{tag}>"
    assert extract_page_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p> a \n\t<b>b</b>c<br>d<p><b>open<p>end", "a bc d\n\nopen\n\nend"),
        ("a&nbsp;&amp;amp; &#233;&#x1F600; 1 < 2", "a &amp; é😀 1 < 2"),
        ("before<p>in</p>after", "before\n\nin\n\nafter"),
        (
            "<p>See <a href=x>this</a> and <a href=y>that</a> as well</p>",
            "See this and that as well",
        ),
        ("<article></article><div class=ad>Buy</div>", ""),
        (PARTS["menu"], ""),
        ("<![if x]><p>&#" + "9" * 5000 + ";</div></p>", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_blocks_entities_and_malformed_html(html, expected):
    assert extract_page_text(html) == expected


@given(st.lists(st.tuples(st.sampled_from(TAG_FORMS), st.sampled_from(TAG_NAMES))))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(tags):
    blocks = extract_page_text(
        "".join(template.format(name) for template, name in tags)
    ).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_edge_case_pages_yield_one_row_each_without_shuffle(spark):
    long_page_blocks = [f"Block {i}." for i in range(30_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>same"),
        (None, "<p>same"),
        (3, "<p>".join(long_page_blocks)),
    ]
    pages = table(spark, rows, "page_id bigint, html string").withColumnRenamed(
        "words", "text"
    )
    extracted = extract_main_text(pages)
    assert (
        "Exchange" not in plan_of(extracted)
        and extract_main_text(pages.limit(0)).isEmpty()
    )
    expected = [
        *[(None, "same")] * 2,
        (1, ""),
        (2, ""),
        (3, "\n\n".join(long_page_blocks)),
    ]
    assert collect_sorted_rows(extracted, "page_id", "text") == expected

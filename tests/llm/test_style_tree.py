"""Test main text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import style_tree
from macroloom.llm.page_outline import parse_outline
from macroloom.llm.queries import html_extraction
from macroloom.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    generate_text,
    read_records,
    collect_records,
    add_conflicting_columns,
)

MENU = "".join(
    f'<li><a href="/{n}">Section {generate_text(n, 1)}</a>' for n in range(8)
)
TERMS = generate_text(7, 400, "bb")
TAG_SOUP_PATTERN = r"</?(p|li|td|b|a|svg|div|h1|!|!\[|!--)( hidden)?/?>?|x"

# Page templates by host. Only the first marks its sections with semantic tags, and the second with class names.
SITE_TEMPLATES = {
    "tags.example": """<header><h1>The Site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside><footer>Tags</footer>
        </article><section id="comments"><article><p>{comment}</p></article></section></main>
        <form><label>Search</label><input></form><footer>{terms}</footer>""",
    "names.example": """<form id="page"><div class="wrap has-sidebar"><div class="topNav">{menu}
        </div><div class="post"><div class="post-header"><h1>{title}</h1></div><div class="text">
        {body}<div class="ad-slot">{advert}</div></div><div class="comment-list">{comment}</div>
        </div><div role="dialog">{terms}</div></div></form>""",
    "nameless.example": """<div><ul>{menu}</ul></div><div><div>{advert}</div><div><h1>{title}</h1>
        <div>{body}</div><div>Send this page to a friend</div></div></div>
        <div><p>{terms}</p><p>Visitor {number}</p></div>""",
    "coded.example": """<div class="x1">{terms}</div><div class="y"><h1>{title}</h1>{body}
        <p class="z">All rights reserved {number}</p></div><div class="q"><p>{comment}</p></div>""",
    "tables.example": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{advert}
        <tr><td colspan=3>{terms}</table>""",
}


def extract_texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = extract_main_text(add_conflicting_columns(pages))
    return [row["text"] for row in collect_records(result, "page_id")]


def make_site_pages(n_per_site, n_different):
    """Return page rows and their expected article texts, which all share one paragraph."""
    rows, articles = [], []
    for host, template in SITE_TEMPLATES.items():
        for page_index in range(n_per_site):
            seed = 100 * (page_index % n_different)
            title, *paragraphs = (
                generate_text(seed + n, 6 + 30 * n) for n in range(3 + seed % 3)
            )
            paragraphs.append("As in every article.")
            page = template.format(
                menu=MENU,
                terms=TERMS,
                number=page_index,
                title=title,
                body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
                advert=generate_text(page_index, 8, "cc"),
                comment=generate_text(page_index, 25, "bb"),
            )
            rows.append((len(rows), f"https://{host}/{page_index}", page))
            articles.append("\n".join([title, *paragraphs]))
    return rows, articles


def test_html_extraction_returns_full_articles(spark, sample_dir):
    expected = []
    for page in sorted(
        read_records(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (html.unescape(part).split() for part in re.split("<[^>]*>", article))
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert collect_records(html_extraction(spark, sample_dir), "page_id") == expected


def test_entropy_identifies_articles_without_semantic_markup(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    generic_tags_expr = (
        r"regexp_replace(html, '<(/?)(nav|article|footer|div)[^>]*>', '<$1div>')"
    )
    plain_html_expr = rf"regexp_replace(replace({generic_tags_expr}, 'h1>', 'p>'), '</?a( [^>]*)?>', '')"
    plain_pages = pages.selectExpr(
        "page_id", "'//one.example' AS url", f"{plain_html_expr} AS html"
    )
    actual, expected = (
        collect_records(extract_main_text(df), "page_id") for df in (plain_pages, pages)
    )
    assert [row["text"] for row in actual] == [row["text"] for row in expected]


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 0], ids=["broadcast", "salted"])
def test_learns_template_per_site(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(style_tree, "_BROADCAST_BYTES", broadcast_bytes)
    rows, articles = make_site_pages(n_per_site=12, n_different=9)
    assert extract_texts(spark, rows) == articles


@pytest.mark.parametrize("n_per_site", [1, 30], ids=["single", "copies"])
def test_preserves_content_when_site_has_one_distinct_article(spark, n_per_site):
    rows, articles = make_site_pages(n_per_site, n_different=1)
    texts = extract_texts(spark, rows)
    assert texts[: 2 * n_per_site] == articles[: 2 * n_per_site]
    assert all(article in text for article, text in zip(articles, texts, strict=True))


def test_duplicate_pages_keep_article_blocks_with_css_classes(spark):
    template = """<div>{advert}</div><article><h1>{title}</h1><p>{body}</p>{classed}
        <div class="z">Send this page to a friend</div></article>"""
    styled_blocks = """<p class="lead">In short</p><table class="data"><tr><td>A cell</table>
        <pre class="code">x = y</pre>"""
    rows, articles = [], []
    for site_index, (n_copies, n_adverts) in enumerate([(3, 1), (40, 1), (40, 40)]):
        for page_index, seed in enumerate([*range(1, 9), *[0] * n_copies]):
            title = generate_text(seed, 6)
            body = generate_text(100 + seed, 80)
            advert = generate_text(page_index % n_adverts, 8, "cc")
            page = template.format(
                advert=advert,
                title=title,
                body=body,
                classed="" if seed else styled_blocks,
            )
            rows.append(
                (len(rows), f"https://site{site_index}.example/{page_index}", page)
            )
            articles.append(
                f"{title}\n{body}" + ("" if seed else "\nIn short\nA cell\nx = y")
            )
    texts = extract_texts(spark, rows)
    assert (
        sum(text != article for text, article in zip(texts, articles, strict=True)) == 0
    )


def test_handles_edge_case_long_and_duplicate_pages(spark):
    paragraphs = [generate_text(seed, 40) for seed in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav><script>var a = '<p>no</p>'</script>", ""),
        ("just  text", "just text"),
        (
            "<p>a &amp;lt; <b>b</b>c&#x21;\n\t&eacute;<br>next<p>1 < 2",
            "a &lt; bc! é\nnext\n1 < 2",
        ),
        ("<nav><a>Home</a><article><h1>T</h1><p>cut off <a href='", "T\ncut off"),
        (
            "<article><!-- c --><p hidden>no<p>yes<![if x]><ul><li>a<li>b</ul>",
            "yes\na\nb",
        ),
        (
            "<article><table><tr><th>a<td>b</table><pre>c\n d</pre></div></article>",
            "a\nb\nc d",
        ),
        (
            "<h2 id=related-work>A</h2><pre><i class=comment>b</i></pre><i class=ad>no",
            "A\nb",
        ),
        (
            "<main><section><h1>A</h1><p>first part</section><section>b</main>",
            "A\nfirst part\nb",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(n, f"http://site{n}.example/", page) for n, (page, _) in enumerate(cases)]
    rows += [(50, None, "<p>twice")] * 2 + [(None, "::", "<p>no id")]
    assert extract_texts(spark, rows) == [
        *(text for _, text in cases),
        "twice",
        "twice",
        "no id",
    ]


@settings(max_examples=500)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_malformed_html_parses_to_valid_outline(fragments):
    elements, blocks = parse_outline("".join(fragments))
    assert all(element.parent < index for index, element in enumerate(elements))
    assert all(block.text and block.element < len(elements) for block in blocks)


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []

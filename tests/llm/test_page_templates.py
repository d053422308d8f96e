"""Tests for main text extraction. All pages, including comments and notices, are synthetic."""

import html
import re
from random import Random

import pytest

from stakescope.llm import queries
from stakescope.llm.markup import Page
from stakescope.llm.page_templates import (
    infer_templates,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import (
    assert_rows_equal,
    generate_random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import frame

LEGAL_BOILERPLATE = generate_random_text(Random(0), 150)


def pages(spark, rows):
    return add_conflicting_columns(
        frame(spark, rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return HTML with no semantic markup and its article text. Page 0's article is very short."""
    rng = Random(page_id + 1)
    title = generate_random_text(rng, 4)
    paragraphs = [
        generate_random_text(rng, 40 if page_id else 3) for _ in range(1 + page_id % 5)
    ]
    comments_html = "".join(
        f'<div class="q7"><div class="q8">Reader wrote</div><p>{generate_random_text(rng, 25)}</p></div>'
        for _ in range(3 - page_id % 4)
    )
    source = f"""<html><body class="p{page_id}"><div class="q1"><h1>The Daily Example</h1>
        <a href="/">Home</a> | <a href="/{page_id}">{generate_random_text(rng, 2)}</a></div>
        <div class="q2"><p>{LEGAL_BOILERPLATE}</p></div>
        <div class="q3" id="post-{page_id}"><h1>{title}</h1><div class="q4">Print this page</div>
        {"".join(f"<p>{paragraph}" for paragraph in paragraphs)}<p>Thank you for reading.</p>
        <div class="q9"><div class="r1">From our partners</div><p>{generate_random_text(rng, 8)}</div></div>
        <div class="q5">{generate_random_text(rng, 12)}</div><div class="q6">{comments_html}</div>"""
    return source, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain &amp;lt; text", "plain &lt; text"),
        ("<P>a<b>b</b>c<BR/>d&nbsp;\n &#x1F600;<p>1 < 2 &copy", "abc d 😀 1 < 2 ©"),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">kept',
            "kept",
        ),
        (
            "<nav>menu</nav><article><h1>A</h1><aside>x</aside><p>b</article><footer>f",
            "A b",
        ),
        (
            "<article><header><h1>A</h1>by me</header><p>b<div class='Ad-box'>buy</div><p>c",
            "A b c",
        ),
        (
            "<main><p>a <a href=x>to</a><ul><li>b<li><a href=y>more</a></ul><p hidden>x",
            "a to b",
        ),
        (
            "<form><div class=has-sidebar><h1>A</h1><p>long enough</div><button>go",
            "A long enough",
        ),
        (
            "<div><p>a</p><table><tr><td>b<td>c</table></div><div id=comments><p>a long one",
            "a b c",
        ),
        (
            "<h1>A</h1><div><div class=s><p>b</div><h2>c</h2><div class=s><p>dd</div>",
            "A b c dd",
        ),
        ("<p>a <span class=share>x <span>y</span> z</span> b", "a b"),
        (
            "<div class=c4ad7><p>a generated name</div><div class=ad2><p>buy it",
            "a generated name",
        ),
        (
            "<div><h1>A</h1><p>short story</div><div><p>a longer teaser</div>",
            "A short story",
        ),
        (
            "<div><h1>A</h1><div><p>b</div><div><p>wrapped paragraph</div>",
            "A b wrapped paragraph",
        ),
        (
            "<div id=post><p class=byline>me<div id=a>lead</div><div id=b>the rest",
            "lead the rest",
        ),
        ("<p>cut<a href='off", "cut"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<nav>nothing else</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_page_text_without_template(source, text):
    assert extract_page_text(Page(source), set(), {}) == text


def test_template_extracts_article_from_non_semantic_markup(spark):
    examples = [make_non_semantic_page(page_id) for page_id in range(14)]
    rows = [
        (n, f"https://News.example.com:80/{n}", source)
        for n, (source, _) in enumerate(examples)
    ]
    assert not any(
        extract_page_text(Page(source), set(), {}) == text for source, text in examples
    )

    templates = infer_templates(pages(spark, rows[:12]))
    extracted_df = templates.extract(pages(spark, rows)).select("page_id", "text")
    assert_rows_equal(
        extracted_df.collect(), [(n, text) for n, (_, text) in enumerate(examples)]
    )

    classes = templates.classes.collect()
    (root_class,) = [row for row in classes if row.parent_class_id is None]
    (comment_class,) = [
        row for row in classes if row.parent_class_id == root_class.class_id
    ]
    assert (root_class.host, root_class.pages) == ("news.example.com", 12)
    assert (
        comment_class.pages,
        len(comment_class.roles),
        len(comment_class.constants),
    ) == (9, 3, 1)


def test_duplicate_articles_are_not_treated_as_template(spark):
    source = f"<div><h2>Title</h2><p>{LEGAL_BOILERPLATE}</p></div><div class=x>visitor %d</div>"
    rows = [(n, f"http://mirror.example.com/{n}", source % n) for n in range(20)]
    extracted = extract_main_text(pages(spark, rows)).collect()
    assert {row.text for row in extracted} == {f"Title {LEGAL_BOILERPLATE}"}


def test_inconsistent_token_order_yields_no_valid_class(spark):
    headings = ["<h2>First</h2>", "<h3>Second</h3>"]
    rows = [
        (
            n,
            "http://example.com",
            f"{headings[n % 2]}{headings[1 - n % 2]}<p>{generate_random_text(Random(n), 9)}",
        )
        for n in range(6)
    ]
    assert infer_templates(pages(spark, rows)).classes.collect() == []


def test_returns_one_result_per_edge_case_row(spark):
    paragraphs = [generate_random_text(Random(n), 10) for n in range(5_000)]
    rows = [
        (1, "http://a.example.com", None, ""),
        (2, "http://a.example.com", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "no host", "<p>no id", "no id"),
        *[(4, "http://a.example.com", "<p>twice", "twice")] * 2,
        (5, "http://a.example.com", "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    extracted = extract_main_text(pages(spark, rows)).collect()
    assert_rows_equal(
        extracted, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_article_for_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, source in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir).collect(), expected)

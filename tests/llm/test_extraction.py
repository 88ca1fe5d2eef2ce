import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barloom.llm.extraction import (
    MIN_TEXT_PAGES,
    extract_main_text,
    infer_site_templates,
)
from barloom.llm.html_tokens import tokenize_page
from barloom.llm.page_slots import TemplateToken, fit_template, extract_article_text
from tests.llm.support import prose, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SENTENCE = "A sentence that is long enough to be the article."
MARKUP_TOKENS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <nav> <h1> < > <!-- <b x=' text".split()


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just  text &amp; more", "just text & more"),
        (
            "<p>a<b>b</b> 1 < 2\n c<br>d<p>e&nbsp;&#233;&lt;p&gt;",
            "ab 1 < 2 c\nd\ne é<p>",
        ),
        (
            "<title>t</title><script>x='</p>'</SCRIPT><!-- <p>c --><style>p{}</style><p title='a>b'>kept",
            "kept",
        ),
        ("<nav>Menu</nav><footer>All rights reserved, and then some</footer>", ""),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>Text<aside>Ad</aside><ul><li>a<li>b",
            "Title\nText\na\nb",
        ),
        (
            f"<article><p>Short.</article><div id=comments><article><p>{SENTENCE}</article></div>",
            "Short.",
        ),
        (
            f"<article><p>A<span class=ad>Buy</span><div class='share-bar'>{SENTENCE}</div><form>Mail</form>",
            "A",
        ),
        (
            "<article><p hidden>no<p style='display: none'>no<p title='a hidden b'><a href=x>yes</a> sir",
            "yes sir",
        ),
        (
            f"<form><div class='page sidebar-left'><h1>Title</h1><p>{SENTENCE}</div></form>",
            f"Title\n{SENTENCE}",
        ),
        (
            f"<div class=a>Hello</div><h1>Title</h1><div class=b><p>{SENTENCE}</div>",
            f"Title\n{SENTENCE}",
        ),
        (
            f"<div><ul><li><a>Home</a><li><a>News</a></ul><p>{SENTENCE}<p><a>A link</a></div>",
            f"{SENTENCE}\nA link",
        ),
        (
            f"<div class=x><section><h2>One</h2></section><section><p>{SENTENCE}</section></div>",
            f"One\n{SENTENCE}",
        ),
        (
            f"<table><tr><td><a>Home</a><td><p>{SENTENCE}<p>More.</table>",
            f"{SENTENCE}\nMore.",
        ),
        (
            "<p>closed at <span class='share-price'>41.20</span> today",
            "closed at 41.20 today",
        ),
        (
            "<article><h2 id='social-impact'>A</h2><section id='related-work'><p>B</section></article>",
            "A\nB",
        ),
        (
            f"<h1>Title</h1><article class='post tag-cookies'><p>{SENTENCE}</article>",
            f"Title\n{SENTENCE}",
        ),
        (
            f"<main><h1>T</h1><div class=lead>Lead</div><div class=body><p>{SENTENCE}</div>",
            f"T\nLead\n{SENTENCE}",
        ),
        (
            f"<main><div class=b><p>{SENTENCE}</div>{'<div class=e><h4>Kim</h4><p>Hi</div>' * 2}</main>",
            SENTENCE,
        ),
        (
            f"<article><p>{SENTENCE}<ul><li><a>One</a><li><a>Two</a></ul></article>",
            f"{SENTENCE}\nOne\nTwo",
        ),
        (
            f"<div><p>{SENTENCE}<ul><li><a>A source</a></ul><ul class=related-links><li>No",
            f"{SENTENCE}\nA source",
        ),
        pytest.param(
            f"a&#{'7' * 5000};b&#{'0' * 5000}65;&#x{'f' * 5000};",
            "a\ufffdbA\ufffd",
            id="references",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_article_text_without_template(html, text):
    assert extract_article_text(tokenize_page(html)) == text


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_TOKENS)))
def test_arbitrary_markup_yields_well_nested_tokens(fragments):
    tokens = tokenize_page("".join(fragments))
    assert all(
        token.element.first <= index <= token.element.last
        for index, token in enumerate(tokens)
    )
    assert "\n\n" not in extract_article_text(tokens)


def test_fit_template_requires_ordered_and_nested_classes():
    tokens = tokenize_page("<h1></h1><h2></h2><h3></h3><h4></h4><h5></h5>")
    h1, h2, h3, h4, h5 = (
        TemplateToken(tokens[index].role, 0, False) for index in (1, 3, 5, 7, 9)
    )
    assert sorted(fit_template(tokens, [[h1, h5], [h2, h4], [h3]])) == [1, 3, 5, 7, 9]
    assert sorted(fit_template(tokens, [[h1, h3], [h2, h4]])) == [1, 5]
    assert sorted(fit_template(tokens, [[h5, h1, h2, h3]])) == [1, 3, 5]


def make_non_semantic_page(rng, blocks):
    """Build a page whose tags and class names do not identify the article container."""
    title, *paragraphs = blocks or [""]
    comment_indices = range(rng.randrange(5))
    comments_html = "".join(
        f"<div class=e><h4>{prose(rng, 2)}</h4><p>{prose(rng, 30)}</div>"
        for _ in comment_indices
    )
    return (
        f"<div class=a><a href=/>Home</a></div><div class=b><h1>{title}</h1>{''.join(f'<p>{p}' for p in paragraphs)}"
        f"<h6>Tell your friends about this story!</h6></div><div class=c><p>{prose(rng, 25)}</div>"
        f"<div class=d>{comments_html}</div><div class=f><p>{'The same long legal text on every page. ' * 40}</div>"
    )


def test_site_template_extracts_articles_missed_by_single_page_heuristics(spark):
    rng = random.Random(1)
    articles = [
        [prose(rng, 5), *(prose(rng, 40) for _ in range(rng.randint(1, 6)))]
        for _ in range(30)
    ]
    articles = [
        [*blocks, "A line that many articles share."] if n % 2 else blocks
        for n, blocks in enumerate(articles)
    ]
    articles += [
        ["Brief", "Very."],
        [],
        *[articles[0]] * 15,
        ["Long", *(prose(rng, 60) for _ in range(2000))],
    ]
    rows = [
        (n, f"https://news.example.org/{n}", make_non_semantic_page(rng, blocks))
        for n, blocks in enumerate(articles)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    expected = dict(enumerate(map("\n".join, articles)))

    assert (
        dict(collect_rows(extract_main_text(pages_df), "page_id", "text")) == expected
    )
    assert not any(
        extract_article_text(tokenize_page(html)) == expected[n] for n, _, html in rows
    )
    layout_class, paragraph_class, comment_class = (
        infer_site_templates(pages_df).first().classes
    )
    assert (
        (len(paragraph_class), len(comment_class)) == (2, 6)
        and comment_class[0].repeats
        and not layout_class[0].repeats
    )


def test_small_site_sections_get_separate_templates(spark):
    rng = random.Random(2)

    def make_section_page(name, blocks):
        return (
            f"<div class=s><div class={name}a><h1>{blocks[0]}</h1><p>{blocks[1]}<h6>More from desk {name}</h6></div>"
            f"<div class={name}b><p>{f'The terms of the {name} desk apply. ' * 40}</div></div>"
        )

    articles = [[prose(rng, 5), prose(rng, 40)] for _ in range(1000)]
    # The last layout covers less than 10% of pages, even among those that share its outer container.
    htmls = [make_non_semantic_page(rng, blocks) for blocks in articles[:910]]
    htmls += [
        make_section_page("x" if n < 83 else "y", blocks)
        for n, blocks in enumerate(articles[910:])
    ]
    # Duplicates of an article must keep their text, even if they share an element that no other page has.
    articles += [articles[0]] * 8
    htmls += [
        f"{make_non_semantic_page(rng, articles[0])}<div class=v></div>"
        for _ in range(8)
    ]
    pages_df = spark.createDataFrame(
        [(n, f"https://news.example.org/{n}", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    assert dict(collect_rows(extract_main_text(pages_df), "page_id", "text")) == dict(
        enumerate(map("\n".join, articles))
    )


def test_equivalence_classes_match_grouping_by_explicit_occurrence_vectors(spark):
    rng = random.Random(3)
    htmls = [
        make_non_semantic_page(rng, [prose(rng, 9) for _ in range(rng.randint(1, 5))])
        for _ in range(20)
    ]
    htmls = [
        html + "<dl><dt>Box<dd>on some pages</dl>" * (n % 3)
        for n, html in enumerate(htmls)
    ]
    token_counts = [
        Counter((token.role, bool(token.text)) for token in tokenize_page(html))
        for html in htmls
    ]
    roles_by_vector = defaultdict(dict)
    for role, is_text in set().union(*token_counts):
        vector = tuple(page_counts[role, is_text] for page_counts in token_counts)
        if sum(map(bool, vector)) >= (MIN_TEXT_PAGES if is_text else 2):
            roles_by_vector[vector][role] = is_text
    pages_df = spark.createDataFrame(
        [(n, "https://example.org/", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    classes = {
        frozenset(token.role for token in tokens)
        for tokens in infer_site_templates(pages_df).first().classes
    }
    assert (
        classes
        == {
            frozenset(roles)
            for roles in roles_by_vector.values()
            if not all(roles.values())
        }
        and len(classes) == 4
    )


def test_near_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(4)
    story, rows = prose(rng, 100), []
    layouts = {
        "marked": (
            "<article><p>{0}<p>{1}</article><div class=c><p>{2}</div>",
            "{0}\n{1}",
        ),
        "unmarked": ("<div class=b><p>{0}<p>{1}</div>", "{0}\n{1}"),
        "dated-apart": ("<div class=a><p>{1}</div><div class=b><p>{0}</div>", "{0}"),
        "among-others": (
            "<div class=b><blockquote>{0}</blockquote><p>{1}<h6>Tell all!</h6></div>",
            "{0}\n{1}",
        ),
    }
    for host, templates in layouts.items():
        for version in range(7):
            parts = story, f"Updated {version} May.", prose(rng, 20)
            rows.append(
                (
                    f"https://{host}/",
                    *(template.format(*parts) for template in templates),
                )
            )
    for text in (prose(rng, 400) for _ in range(20)):
        rows.append(
            (
                "https://among-others/",
                f"<div class=b><p>{text}<h6>Tell all!</h6></div>",
                text,
            )
        )
    pages_df = spark.createDataFrame(rows, "url string, html string, article string")
    assert (
        collect_rows(
            extract_main_text(pages_df).where("text != article"), "url", "text"
        )
        == []
    )


def test_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    html = f"<nav>Menu</nav><div><p>{SENTENCE}</div>"
    rows = [(1, "http://copies.example.org/", html)] * 8 + [
        (None, None, html),
        (2, "no host", html),
    ]
    rows += [
        (3, "http://copies.example.org/", None),
        (4, "http://other.example.org/", ""),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": lit(0), "host": lit(1), "page": lit(2)}
    )
    expected = [(*row, SENTENCE if row[2] else "", 1, 2) for row in rows]
    assert collect_rows(extract_main_text(pages_df)) == sorted(expected, key=repr)
    assert extract_main_text(pages_df.limit(0)).isEmpty()

"""Tests for main text extraction. All sites, reader comments and intentionally malformed HTML are synthetic."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import make_df, collect_rows
from tests.llm.corpora import SCHEMAS, generate_prose
from tracklight.llm.pages import infer_wrappers, with_main_text
from tracklight.llm.pages.content import main_text
from tracklight.llm.pages.tokens import parse_page
from tracklight.llm.pages.wrappers import Term, generalised, wrapper_of


def _induce_wrapper(*pages):
    return reduce(generalised, (wrapper_of(parse_page(page)) for page in pages))


def _generate_links(rng):
    return (
        "<ul>"
        + "".join(
            f'<li><a href="/{n}">{generate_prose(rng, 4)}</a>'
            for n in range(rng.randint(3, 9))
        )
        + "</ul>"
    )


def _semantic_site(rng, title, body):
    comments = "".join(
        f"<article><p>{generate_prose(rng, 90)}</p></article>"
        for _ in range(rng.randrange(4))
    )
    return (
        f"<header><h1>Site</h1><nav>{_generate_links(rng)}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
        f'<div class="inline-ad">{generate_prose(rng, 9)}</div><form><p>{generate_prose(rng, 5)}</form></article>'
        f'<section id="comments">{comments}</section></main><aside>{generate_prose(rng, 200)}</aside><footer>bye</footer>'
    )


def _site_with_opaque_classes(rng, title, body):
    cookie_notice = (
        '<div class="k">We store small files on your device to serve you better.</div>'
        * rng.randrange(2)
    )
    comments = "".join(
        f'<div class="u"><div class="v">{generate_prose(rng, 2)}</div><p>{generate_prose(rng, 30)}</p></div>'
        for _ in range(rng.randrange(12))
    )
    return (
        f'{cookie_notice}<div class="m">{_generate_links(rng)}</div><div class="q">{generate_prose(rng, 12)}</div><div class="w">'
        f'<h1>{title}</h1><div class="z">{body}<div class="s">Tell your friends</div></div>'
        f'<div class="t">{comments}</div></div>'
        f'<div class="y">{"All rights are kept by the owner of this site. " * 30}</div>'
    )


def _site_without_classes(rng, title, body):
    banner = "<div>Closed on Sundays</div>" * rng.randrange(2)
    return f"<div>{_generate_links(rng)}</div>{banner}<div><h1>{title}</h1>{body}</div><div>{generate_prose(rng, 25)}</div>"


def _table_site(rng, title, body):
    return f"<table><tr><td>Site<tr><td>{_generate_links(rng)}<td><h1>{title}</h1>{body}<td>{generate_prose(rng, 8)}<tr><td>bye</table>"


SITES = [_semantic_site, _site_with_opaque_classes, _site_without_classes, _table_site]


def _generate_pages(site, count):
    """Yield (html, article text) pairs. Some articles are shorter than the surrounding boilerplate."""
    rng = random.Random(1)
    for _ in range(count):
        title, *paragraphs = [
            generate_prose(rng, 4),
            *(
                generate_prose(rng, rng.choice([3, 80]))
                for _ in range(rng.randint(1, 5))
            ),
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        yield site(rng, title, body), "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "pages, expression",
    [
        (
            ["<h1>a</h1><div>same</div>", "<h1>b</h1><div>same</div>"],
            "h1[#slot] div[#const]",
        ),
        (
            ["<h1>a</h1><h2>a</h2><h3>a</h3>", "<h1>a</h1><h3>a</h3>"],
            "h1[#const] h2[#const]? h3[#const]",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"], "div[#slot]+"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "div[#const] div[#slot]",
        ),
        (
            ["<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d", "<dt>a<dd>e" * 3],
            "(dt[#const]? dd[#slot]?)*",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(pages, expression):
    assert (
        str(Term.from_json(_induce_wrapper(*pages).to_json())) == f"page[{expression}]"
    )


@pytest.mark.parametrize("site", SITES)
def test_wrapper_extracts_articles_from_training_and_unseen_pages(site):
    pages = list(_generate_pages(site, 80))
    wrapper = _induce_wrapper(*(html for html, _ in pages[:40]))
    assert [main_text(parse_page(html), wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_extraction_with_opaque_classes_requires_wrapper():
    assert any(
        main_text(parse_page(html), None) != text
        for html, text in _generate_pages(_site_with_opaque_classes, 10)
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("only  text &amp; 1 < 2", "only text & 1 < 2"),
        ("<p>a<b>b</b>\n c&nbsp;d&#233;&#x41;&lt;p&gt;<br>e<p>f", "ab c déA<p>\ne\nf"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">text',
            "text",
        ),
        ("<nav><p>menu</nav><footer>bye</footer>", ""),
        (
            '<p>shown <span class="ad">bought <span>too</span></span>again<p hidden>not',
            "shown again",
        ),
        (
            "<article><h1>T</h1><p>a <a href=x>link</a> in it<ul><li>1<li>2</ul></b></div>",
            "T\na link in it\n1\n2",
        ),
        ("<h1>Song</h1>" + "<p>la la" * 3, "Song" + "\nla la" * 3),
        ("<div><a href=x>never closed</div><div><p>plain words</div>", "plain words"),
        (
            '<div class="page has-sidebar"><p>the story itself</div>tail',
            "the story itself",
        ),
        (
            '<article class="post tag-social-media comments-open"><p>a story</article>',
            "a story",
        ),
        (
            '<article><div class="entry-header"><h1>T</h1>Posted today</div><p>a story</article>',
            "T\na story",
        ),
        (
            '<article><h2 class="section-header">Part</h2><p>a story</article>',
            "Part\na story",
        ),
        (
            '<article><h2><a href="#part">Part</a></h2><p>a story</article>',
            "Part\na story",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>a<script>never closed", "a"),
        ("<p>&#" + "0" * 5000 + "65;", "A"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<h2>h</h2><p>p" * 5000, "\n".join("hp" * 5000)),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_wrapper(html, text):
    assert main_text(parse_page(html), None) == text


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> <h2> </h2> <li> <nav> <td> <br> a b".split()
            )
        ),
        min_size=1,
    )
)
def test_alignment_preserves_text_for_arbitrary_markup(pages):
    def count_characters(term):
        return term.characters + sum(map(count_characters, term.children))

    pages = ["".join(tokens) for tokens in pages]
    wrapper = _induce_wrapper(*pages)
    assert count_characters(wrapper) == sum(
        count_characters(_induce_wrapper(page)) for page in pages
    )
    assert all(
        set(main_text(parse_page(page), wrapper)) <= set("ab\n") for page in pages
    )


def test_infers_one_wrapper_per_host_from_all_pages(either_session):
    site_page_counts = zip(SITES, (30, 400, 30, 30))
    pages = [
        (f"https://{site.__name__}.invalid/", *page)
        for site, count in site_page_counts
        for page in _generate_pages(site, count)
    ]
    pages += [
        (None, "<p>no host", "no host"),
        ("http://one.invalid", None, ""),
        ("::", "", ""),
    ]
    pages += [
        ("http://copies.invalid", f"<h1>Same</h1><p>again<footer>{n}", "Same\nagain")
        for n in range(5)
    ]
    pages_df = make_df(
        either_session,
        [(n, url, html) for n, (url, html, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    assert collect_rows(with_main_text(pages_df), "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(pages)
    ]
    wrappers = collect_rows(infer_wrappers(pages_df.repartition(5)))
    assert sorted(Term.from_json(wrapper).count for _, wrapper in wrappers) == [
        5,
        30,
        30,
        30,
        400,
    ]


def _random_id(rng):
    return "".join(rng.choices("bcdfghjklm", k=12))


def _pages_with_heading_ids(count):
    rng = random.Random(3)
    for _ in range(count):
        title, sections = generate_prose(rng, 4), [
            (generate_prose(rng, 3), generate_prose(rng, 12))
            for _ in range(rng.randint(3, 6))
        ]
        body = "".join(
            f'<h2 id="{_random_id(rng)}">{heading}</h2><p>{text}</p>'
            for heading, text in sections
        )
        yield _site_with_opaque_classes(rng, title, body), "\n".join(
            [title, *map("\n".join, sections)]
        )


def _site_with_article_ids(rng, title, body):
    return _site_with_opaque_classes(rng, title, body).replace(
        'class="w"', f'id="{_random_id(rng)}"'
    )


def _site_with_unlike_boxes(rng, title, body):
    def generate_nested_html(depth):
        tags = rng.sample(
            "address blockquote center details div dl figure ol pre section summary ul".split(),
            2,
        )
        return (
            "".join(f"<{tag}>{generate_nested_html(depth - 1)}</{tag}>" for tag in tags)
            if depth
            else generate_prose(rng, 2)
        )

    return f"{_site_with_opaque_classes(rng, title, body)}<aside>{generate_nested_html(5)}</aside>"


def _evaluate_extraction(spark, pages):
    pages_df = make_df(
        spark,
        [(n, "https://a.invalid/", html) for n, (html, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    wrappers = collect_rows(infer_wrappers(pages_df))
    texts = collect_rows(
        with_main_text(
            pages_df, make_df(spark, wrappers, "host string, wrapper string")
        ),
        "page_id",
        "text",
    )
    assert len(texts) == len(pages)
    return wrappers and Term.from_json(wrappers[0][1]), sum(
        text != pages[n][1] for n, text in texts
    )


def test_infers_template_with_unique_heading_ids_per_page(spark):
    wrapper, mismatch_count = _evaluate_extraction(
        spark, list(_pages_with_heading_ids(1000))
    )
    assert mismatch_count == 0
    assert wrapper.count == 1000 and wrapper.size() < 100


def test_infers_template_inside_element_with_unique_id_per_page(spark):
    wrapper, mismatch_count = _evaluate_extraction(
        spark, list(_generate_pages(_site_with_article_ids, 500))
    )
    assert mismatch_count == 0
    assert wrapper.count == 500 and wrapper.size() < 100


def test_only_oversized_wrapper_subtree_collapses_to_slot(spark):
    wrapper, mismatch_count = _evaluate_extraction(
        spark, list(_generate_pages(_site_with_unlike_boxes, 250))
    )
    assert mismatch_count == 0
    assert wrapper.count == 250 and wrapper.size() <= 5000


@pytest.mark.parametrize("place", [0, 1, 20, 39])
@pytest.mark.parametrize("comment", ["<div>{}</div>", "<div><p>{}</p></div>"])
@pytest.mark.parametrize(
    "footer", ["", f"<div>{'All rights are kept by the owner. ' * 300}</div>"], ids=len
)
def test_wrapper_is_robust_to_outlier_page_with_many_sibling_elements(
    place, comment, footer
):
    rng = random.Random(4)
    comments = "".join(comment.format(generate_prose(rng, 20)) for _ in range(60))
    pages, texts = zip(*_generate_pages(_site_without_classes, 40))
    pages = [html + comments * (n == place) + footer for n, html in enumerate(pages)]
    wrapper = _induce_wrapper(*pages)
    mismatch_count = sum(
        main_text(parse_page(html), wrapper) != text for html, text in zip(pages, texts)
    )
    assert mismatch_count == 0
    assert str(wrapper).count("div[#const]") == 1 + bool(footer)


@pytest.mark.parametrize(
    "piece", ["<div>{}</div>", "<h2>{}</h2><p>{}</p>", "<section><p>{}</p></section>"]
)
def test_extracts_long_and_short_articles_in_full(piece):
    rng, pages = random.Random(5), []
    for length in (2, 3, 150, 1, 4, 70, 2):
        blocks = [
            generate_prose(rng, 30) for _ in range(1 + length * piece.count("{}"))
        ]
        pages.append(
            (
                _site_without_classes(
                    rng, blocks[0], (piece * length).format(*blocks[1:])
                ),
                "\n".join(blocks),
            )
        )
    wrapper = _induce_wrapper(*(html for html, _ in pages))
    assert [main_text(parse_page(html), wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]

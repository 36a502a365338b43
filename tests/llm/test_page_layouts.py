"""Test main text extraction on every combination of body and page template. All pages and comments are synthetic."""

from __future__ import annotations

import random
import re
from functools import reduce

import pytest

from tests.llm.corpora import generate_prose
from tracklight.llm.pages.content import main_text
from tracklight.llm.pages.tokens import parse_page
from tracklight.llm.pages.wrappers import generalised, wrapper_of

# HTML fragments sampled to build an article body. Each {} is a placeholder for one text block.
BODY_TEMPLATES = {
    "paragraphs": ["<p>{}</p>"],
    "rich": [
        "<p>{}</p>",
        "<h2>{}</h2><p>{}</p>",
        "<ul><li>{}<li>{}</ul>",
        "<p>{}</p><table><tr><td>{}<td>{}</table>",
    ],
    "divisions": ["<div>{}</div>"],
    "named_divisions": ["<div class=para>{}</div>"],
    "line_breaks": ["{}<br><br>"],
    "sections": ["<section><h2>{}</h2><p>{}</p></section>"],
    "paragraphs_and_sections": ["<p>{}</p>", "<section><h2>{}</h2><p>{}</p></section>"],
    "shells": ["<div class=b><div class=c><p>{}</p></div></div>"],
    "linked_adverts": [
        "<p>{}</p><div class=x9><a href=//ads.invalid>Buy now</a></div>"
    ],
}
PAGE_TEMPLATES = {
    "article": "<nav>LINKS</nav><article>TITLE BODY</article><div class=k>COMMENTS</div><footer>bye</footer>",
    "main": "<div>LINKS</div><main>TITLE BODY</main><div class=k>COMMENTS</div><div>BLURB</div>",
    "title_in_header": "<header><h1>Site</h1></header><main><header>TITLE</header><div class=text>BODY</div></main>",
    "title_in_named_header": "<div class=post><div class=post-header>TITLE</div><div class=post-body>BODY</div></div>",
    "title_in_shell": "<div class=n><div class=t>TITLE</div><div class=v>BODY</div></div><div class=o>COMMENTS</div>",
    "numbered_classes": "<div class=a1>LINKS</div><div class=a2>TITLE BODY</div><div class=a3><p>BLURB</p>LINKS</div>",
    "no_classes": "<div>LINKS</div><div><div>TITLE BODY</div><div><h3>Replies</h3>COMMENTS</div></div><div>BLURB</div>",
    "listed_comments": "<div class=n>TITLE BODY</div><div class=o><ol>"
    + "<li><p>BLURB</p></li>" * 12
    + "</ol></div>",
    "table": "<table><tr><td>LINKS<td>TITLE BODY</td><td>BLURB<tr><td>BLURB</table>",
    "no_container": "<div>LINKS</div><div class=zz>BLURB</div>TITLE BODY<div class=footer>BLURB</div>",
    "roles": "<div role=navigation>LINKS</div><div role=main>TITLE BODY</div><div>"
    + "<p>BLURB" * 15
    + "</div>",
}


def _generate_page(rng, page_template, body_fragments):
    markup = "".join(rng.choices(body_fragments, k=rng.randint(1, 8)))
    title, *blocks = [
        generate_prose(rng, 4),
        *(
            generate_prose(rng, rng.choice([4, 30, 90]))
            for _ in range(markup.count("{}"))
        ),
    ]
    renderers = {
        "TITLE": lambda: f"<h1>{title}</h1>",
        "BODY": lambda: markup.format(*blocks),
        "BLURB": lambda: generate_prose(rng, 20),
        "LINKS": lambda: "".join(
            f"<li><a href=/{n}>{generate_prose(rng, 3)}</a></li>"
            for n in range(rng.randint(2, 5))
        ),
        "COMMENTS": lambda: "".join(
            f"<div><b>{n}</b><p>{generate_prose(rng, 60)}</p></div>"
            for n in range(rng.randrange(6))
        ),
    }
    return re.sub(
        "|".join(renderers), lambda match: renderers[match[0]](), page_template
    ), "\n".join([title, *blocks])


@pytest.mark.parametrize("body", BODY_TEMPLATES)
@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(frame, body):
    rng = random.Random(2)
    pages = [
        _generate_page(rng, PAGE_TEMPLATES[frame], BODY_TEMPLATES[body])
        for _ in range(40)
    ]
    wrapper = reduce(
        generalised, (wrapper_of(parse_page(html)) for html, _ in pages[:30])
    )
    assert [main_text(parse_page(html), wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]

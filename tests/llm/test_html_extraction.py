"""Extraction returns the full article text across page layouts. All pages are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from crowdsift.llm.html_extraction import extract_main_text
from tests.llm.support import generate_prose
from tests.support import collect_records

A, B, C, NOISE = (generate_prose(seed, 40) for seed in "abcn")
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p>"
LINKS = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(8))
COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{generate_prose(i, 30)}</p></div>" for i in range(6)
)
REPLIES = "".join(
    f'<div class="c"><a href="/u">R{i}</a><p>{generate_prose(i)}</p></div>'
    for i in range(50)
)

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "plain text": ("just  words", ["just words"]),
    "furniture only": (
        f'<nav>{LINKS}</nav><div class="ad">{NOISE}</div><footer>x</footer>',
        [],
    ),
    "links only": (f"<div><ul>{LINKS}</ul></div>", []),
    "semantic tags": (
        f"<!DOCTYPE html><head><title>T</title><style>p{{}}</style><script>'</p>'</script></head>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header><h1>Title</h1></header>"
        f"{ARTICLE_HTML}<aside>{NOISE}</aside><form><label>Mail</label></form><p>Ok.</p></article>"
        f"<footer>{NOISE}</footer>",
        ["Title", A, B, "Ok."],
    ),
    "class names": (
        f'<div id="page" class="has-sidebar"><div class="cookieNotice"><p>{NOISE}</p></div>'
        f'<div class="post-content">{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div></div>'
        f'<div class="sidebar"><p>{NOISE}</p></div><div id="comments">{COMMENTS}</div></div>',
        [A, B],
    ),
    "no hints at all": (
        f'<div class="q1"><ul>{LINKS}</ul></div><div class="q2"><div class="q3">{ARTICLE_HTML}<p>{C}</p>'
        f'<ul>{LINKS}</ul></div><div class="q4"><p>We use biscuits.</p></div></div>',
        [A, B, C],
    ),
    "more comments than article": (
        f"<div><div><h1>Title</h1>{ARTICLE_HTML}</div></div><div><div>{COMMENTS}</div></div>",
        ["Title", A, B],
    ),
    "comments that are articles": (
        f'<article><p>{A}</p></article><div class="comments"><article>{COMMENTS}</article></div>',
        [A],
    ),
    "comments within the article": (
        f"<article><h1>Title</h1>{ARTICLE_HTML}{f'<article><p>{NOISE}</p></article>' * 4}</article>",
        ["Title", A, B],
    ),
    "a long thread without names": (
        f"<div><h1>Title</h1><p>{A}</p></div><div><h3>Replies</h3>{REPLIES}</div>",
        ["Title", A],
    ),
    "a long thread beside an article": (
        f"<article><p>{A}</p></article><div>{REPLIES}</div>",
        [A],
    ),
    "sections with bold lines as headings": (
        f"<div><div><b>One</b>{ARTICLE_HTML * 9}</div><div><b>Two</b><p>End.</p></div></div>",
        ["One", *[A, B] * 9, "Two", "End."],
    ),
    "a short article in a wrapper named after the sidebar": (
        f'<div class="content-sidebar-wrap"><main><p>{A}</p></main><aside>{NOISE}</aside></div>'
        f'<div id="comments">{COMMENTS}</div>',
        [A],
    ),
    "an article that allows comments": (
        f'<div class="post comments-open"><p>{A}</p></div><div id="comments">{COMMENTS}</div>',
        [A],
    ),
    "headers with lesser headings": (
        f"<header><h1>Site</h1></header><article><header><h2>Title</h2></header><p>{A}</p>"
        f"<section><header><h3>Part</h3></header><p>{B}</p></section></article>",
        ["Title", A, "Part", B],
    ),
    "divs as paragraphs": (
        f"<div><ul>{LINKS}</ul></div><div><div>Title</div><div>{A * 9}</div><div>End.</div></div>",
        ["Title", A * 9, "End."],
    ),
    "a form around a page without a headline": (
        f"<form><div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div></form>",
        [A, B],
    ),
    "siblings continue the best": (
        f'<div><h2>Title</h2><p>Lead.</p><div class="x">{ARTICLE_HTML}</div><div>Buy now</div>'
        f'<div class="x"><p>Short end.</p></div><div><p>{C}</p></div></div>',
        ["Title", "Lead.", A, B, "Short end.", C],
    ),
    "a site name as the headline": (
        f"<div><div><h1>Site</h1></div><ul>{LINKS}</ul></div><div>{A}<br> <br/>{B}</div>",
        [A, B],
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        [A, B],
    ),
    "a form around the page": (
        f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{ARTICLE_HTML}</div><button>Go</button></form>",
        ["Title", A, B],
    ),
    "lists, quotes and inline markup": (
        "<article><h2>A  <i>b</i>c</h2><ul><li>one<li>two <a href=/>link</a> more</ul>"
        "<blockquote>said\n\tso</blockquote>loose<p>x<br>y <span hidden>no</span>z</article>",
        ["A bc", "one", "two link more", "said so", "loose", "x y z"],
    ),
    "references": (
        "<p title='a > b'>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &unknown; 1 < 2</p>",
        ["<p> &amp; é😀 © &unknown; 1 < 2"],
    ),
    "cut off": (
        f"<article><p><b>{A}<br><p>{B}</i></div><!-- never closed <p>{C}",
        [A, B],
    ),
    "deeply nested": ("<div>" * 20_000 + ARTICLE_HTML, [A, B]),
    "endless tag": (f"<p>{A}</p>" + '<a x="' * 50_001, [A]),
    "very long": (f"<article>{ARTICLE_HTML * 3_000}</article>", [A, B] * 3_000),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = pa.table(
        {"name": list(CASES), "html": [html for html, _ in CASES.values()]}
    )
    return {
        row["name"]: row
        for row in collect_records(extract_main_text(spark.createDataFrame(pages)))
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected = "\n\n".join(CASES[name][1])
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (
        expected,
        len(expected),
    )


def test_malformed_html_yields_source_words_in_order(spark):
    rng = Random(1)
    tag_names = "div p a b h1 h2 li ul td article main header form aside".split()
    tags = [
        *(f"<{slash}{name}>" for name in tag_names for slash in ("", "/")),
        "<a href=/>",
        "<br>",
        " ",
    ]
    pages = [
        "".join(rng.choice(tags) if rng.random() < 0.7 else f" {n} " for n in range(60))
        for _ in range(3_000)
    ]
    for row in collect_records(
        extract_main_text(spark.createDataFrame(pa.table({"html": pages})))
    ):
        numbers = [int(word) for word in row["text"].split()]
        assert numbers == sorted(set(numbers)) and all(
            f" {n} " in row["html"] for n in numbers
        )

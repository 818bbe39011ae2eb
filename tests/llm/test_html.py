"""The HTML pages in these tests are synthetic; some are intentionally malformed."""

import math
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from selfsame.llm.html.density import main_text, compute_densities
from selfsame.llm.html.dom import parse_elements
from selfsame.llm.queries import page_texts
from tests.llm.corpora import collect_by_id, generate_prose

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 40)
THREE = generate_prose(3, 50)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "News", "Sport", "Weather", "Contact")
)

PAGES = {
    "no hints in the markup": (
        f"<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</div><div><ul>{LINKS}</ul></div>"
        "</div><div>© The Daily Example. All rights reserved.</div>",
        ["Title", ONE, "Short.", TWO],
    ),
    "furniture that is denser than the article": (
        f'<header>{TWO}</header><div id="cookieNotice">{TWO}</div><article><header><h1>Title</h1></header><p>Brief.</p>'
        f'<div class="inline-ad">Buy</div></article><section class="comments"><p>{ONE}</p><p>{THREE}</p></section>'
        f"<aside>{ONE}</aside><form>Sign up<input></form><footer>{TWO}</footer>",
        ["Title", "Brief."],
    ),
    "unnamed furniture beside the article": (
        f'<div><div>{TWO}</div><div class="a"><h1>Title</h1><p>{ONE}<p>{THREE}</div><div class="b"><p>{TWO}</div>',
        ["Title", ONE, THREE],
    ),
    "unnamed comments that outweigh a declared article": (
        f"<article><h1>Title</h1><p>Brief.</article><div><p>{ONE}<p>{TWO}</div>",
        ["Title", "Brief."],
    ),
    "a teaser with the first title": (
        f'<article class="teaser"><h1>Next</h1><p>Brief.</article><div class="content"><p>{ONE}<p>{TWO}</div>',
        [ONE, TWO],
    ),
    "a teaser before unnamed text": (
        f'<article class="card"><h1>Next</h1><p>Brief.</article><div><p>{ONE}<p>{TWO}</div>',
        [ONE, TWO],
    ),
    "a bare teaser after named text": (
        f'<div id="story"><p>{ONE}<p>{TWO}</div><article><h1>Next</h1><p>Brief.</article>',
        [ONE, TWO],
    ),
    "a bare teaser before the real article": (
        f"<article><h1>Next</h1><p>Brief.</article><article><h1>Title</h1><p>{ONE}<p>{TWO}</article>",
        ["Title", ONE, TWO],
    ),
    "links in the text stay, a list of them goes": (
        f'<div><p>{ONE} See <a href="x">this</a>.</p><ul>{LINKS}</ul><p>{TWO}</p></div>',
        [f"{ONE} See this.", TWO],
    ),
    "sections of unequal length": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><section><p>{ONE}<p>{THREE}</section><section><p>{TWO}</section></div>",
        ["Title", ONE, THREE, TWO],
    ),
    "an article in two parts": (
        f"<div><p>{ONE}<p>{TWO}</div><div><ul>{LINKS}</ul></div><div><p>{THREE}<p>{TWO}</div>",
        [ONE, TWO, THREE, TWO],
    ),
    "a form around the whole page": (
        f'<form><div class="with-sidebar"><nav>{LINKS}</nav><main><h1>Title</h1><p>{ONE}</main></div></form>',
        ["Title", ONE],
    ),
    "references, white space and inline markup": (
        "<article><p> a&amp;b &lt;i&gt; &#233;&#x1F600;\n\t un<b>break</b>able<br>next</p><p> </p></article>",
        ["a&b <i> é😀 unbreakable", "next"],
    ),
    "unseen content": (
        f'<title>{TWO}</title><style>p {{}}</style><script>"</p>{TWO}"</script><!-- {TWO} --><p hidden>{ONE}</p>'
        f'<p style="display: none">{ONE}</p><p>Seen',
        ["Seen"],
    ),
    "cells and items without end tags": (
        f"<article><p>{ONE}<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>",
        [ONE, *"abcde"],
    ),
    "broken markup": (
        f"</div></p><![odd[ x ]]><p><b>a < b &#{'9' * 5000};</i><p>c",
        ["a < b �", "c"],
    ),
    "deep nesting": ("<div>" * 20_000 + ONE, [ONE]),
    "plain text": (ONE, [ONE]),
    "nothing but furniture": (f"<nav>{LINKS}</nav><footer>{ONE}</footer>", []),
    "nothing but links": (f"<ul>{LINKS}</ul>", []),
    "nothing": ("", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected_blocks = PAGES[name]
    assert main_text(html) == "\n".join(expected_blocks)


def test_densities_match_formula():
    elements = parse_elements(f"<div><p>{'x' * 90}</p><a>{'y' * 10}</a></div>")
    _, block, paragraph, link = (
        compute_densities(elements)[element] for element in elements
    )
    assert link.density == 0
    assert (
        paragraph.density
        == block.density_sum
        == pytest.approx(90 * math.log(90, math.log(0.1 * 90 + math.e)))
    )
    assert block.density == pytest.approx(
        100 / 2 * math.log(10 * 2, math.log(100 / 90 * 10 + 0.1 * 100 + math.e))
    )


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    actual = collect_by_id(page_texts(spark, str(samples / "sf0.01")), "page_id")
    pages = pq.read_table(samples / "sf0.01" / "pages.parquet").to_pylist()
    assert len(actual) == len(pages)
    for page in pages:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert actual[page["page_id"]] == expected

"""Test main-text extraction on synthetic HTML page layouts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import prose
from voltrail.llm.html_lines import parse_page
from voltrail.llm.html_text import (
    extract_main_text,
    extract_page_text,
    smooth,
    tag_ratios,
    upper_cluster_mask,
)

_RNG = random.Random(0)
ONE, TWO, OTHER, NOTE = (
    " ".join(prose(_RNG, count).split()) for count in (70, 50, 45, 9)
)
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}"
PARTS = {
    "h1": "<h1>Title</h1>",
    "p": f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>",
    "divs": f"<div>{ONE}</div><div>Short.</div><div>{TWO}</div>",
    "menu": "<ul>" + "<li><a href='/'>Home page</a></li>" * 5 + "</ul>",
    "links": " | ".join(["<a href='/'>About us</a>"] * 4),
    "remarks": f"<div><div><a href='/u'>Kim</a> <i>2 May</i></div><p>{OTHER}</p></div>"
    * 6,
    "one": ONE,
    "two": TWO,
    "other": OTHER,
    "note": NOTE,
}
LAYOUTS = {
    "semantic tags": "<header><h1>Site</h1><p>{note}</p></header><nav>{menu}</nav><main><article>"
    "<header>{h1}</header>{p}<footer>{note}</footer></article><aside><p>{other}</p></aside>"
    "<section>{remarks}</section></main><footer>{other}</footer>",
    "telling names": "<body class='page has-sidebar'><div id=cookieNotice><p>{other}</p></div>"
    "<div class='content-sidebar-wrap'><div class=post>{h1}{p}<div class='ad-slot'>{other}</div>"
    "<div id=comments>{remarks}</div></div><div class=sidebar><p>{other}</p></div></div>",
    "meaningless names": "<div class=a>{menu}</div><div class=b><div class=c>{h1}{p}</div>"
    "<div class=d><h3>More</h3>{menu}<p>{note}</p></div></div><div class=e><h3>Replies</h3>"
    "{remarks}</div><div class=f><p>{note}</p>{links}</div>",
    "no paragraph tags": "<div>{links}</div><div>{h1}{divs}</div><div>{remarks}</div>",
    "a table": "<table><tr><td colspan=2>{links}<tr><td>{menu}<td>{h1}{p}<tr><td>{note}</table>",
    "no containers": "<body>{menu}{h1}{p}<div>{links}</div></body>",
    "a title apart": "<div>{menu}</div><div><div>{h1}</div><div>{p}</div></div><div>{note}</div>",
    "a body in parts": "<div>{links}</div><div><div>{h1}</div><div class=t><p>{one}</p></div>"
    "<div class=x>{links}</div><div class=t><p>Short.</p><p>{two}</p></div></div>",
    "a form around all": "<form>{menu}<div>{h1}{p}</div></form><form><p>{other}</p><input></form>",
    "missing end tags": "<head><title>x</title><body>{menu}<div><h1>Title<p><b>{one}<br><p>Short."
    "</b><p>{two}</span></div><div hidden>{other}</div>",
    "links within": "<article>{h1}<p>{one}</p><div>{links}</div><p>Short.</p>"
    "<script>x = '</p>{other}'</script><p>{two}</p><!-- {other} -->{menu}</article>",
    "remarks beside the body": "<div>{menu}</div><div>{h1}<div>{p}</div><div>{remarks}</div></div>",
    "a site name on top": "<title>Title | S</title><div><h1>Site</h1><div><p>{note}</p></div>"
    "<div><h2>Title</h2>{p}</div><div><p>{other}</p></div></div>",
    "boxes around the body": "<div><div class=a><p>{other}</p></div>{h1}<div class=b>{p}</div>"
    "<div class=c><p>{other}</p></div></div>",
    "an inset": "<div>{h1}<p>{one}</p><div>{note} <a href=x>Buy</a></div><p>Short.<p>{two}</div>",
    "remarks after the text": "{menu}<div>{h1}{p}<div><h3>Replies</h3>{remarks}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout].format(**PARTS)) == ARTICLE


def test_decodes_html_entities_and_normalizes_whitespace():
    html = (
        "<article><p> A &amp;lt; b&#233;&#x1F600;\n\t<i>c</i>d<br>e <a href=x>f</a></p>"
        "<ul><li>g<li>h</ul><pre>i\n  j</pre><blockquote>k</blockquote></article>"
    )
    assert extract_page_text(html) == "A &lt; bé😀 cd e f\ng\nh\ni j\nk"


def test_tag_ratios_count_non_link_characters_per_tag():
    lines = parse_page("<p>abcdefgh</p><p>ab<a href=x>cdef</a>gh</p>").lines
    assert np.expm1(tag_ratios(lines)) == pytest.approx([4, 1])


def test_smoothing_suppresses_isolated_dips_and_peaks():
    ratios = np.array([0, 0, 3, 0, 0, 0, 5, 5, 0.5, 5, 5, 0, 0])
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios, 1.0))).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]
    assert smooth(np.array([2.0, 2.0]), 3.0) == pytest.approx([2, 2])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <li> <td> <tr> <a/href> </a> <b> </b> <article> <body>"
            " <head> </html> <form> <script> <![x <!-- < & &#0; &#xD800; text".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("bare 😀", "bare 😀"),
        ("bare 😀", "bare 😀"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (f"<p>{ONE}</p>" * 5000, "\n".join([ONE] * 5000)),
    ]
    pages_df = spark.createDataFrame(cases, "html string, body string").withColumn(
        "text", F.lit(0)
    )
    results = extract_main_text(pages_df).collect()
    assert len(results) == len(cases)
    assert all((row.text, row.n_chars) == (row.body, len(row.body)) for row in results)
    assert extract_main_text(pages_df.limit(0)).collect() == []

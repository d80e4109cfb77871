"""Pages show all of their visible text, in order, with its layout."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.html_text import page_text, visible_text


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain", "plain"),
    ("<p>One<p>Two<br>lines</p>three", "One\n\nTwo\nlines\n\nthree"),
    ("<div>a</div><div>b</div> c", "a\nb\nc"),
    ("<p>so <b>bold </b> and <i>thin</i>&amp;&nbsp;fine", "so bold and thin&\xa0fine"),
    ("<head><title>no</title><style>p{}</style></head><body><script>var t='</p>';</script>yes<!-- no --><span hidden>no</span><b style='display: none'>no</b>", "yes"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>", "- a\n- b\n  3. c\n  4. d\n- e"),
    ("<dl><dt>word<dd>meaning<dt>next</dl>", "word\n    meaning\nnext"),
    ("<pre>  a\n    b</pre>", "  a\n    b"),
    ("<table><tr><th>name<th>size<tr><td>alpha<td>1<tr><td>be<td>22</table>", "name   size\nalpha  1\nbe     22"),
    ("<table><tr><td rowspan=2>x<td>1<tr><td>2<tr><td colspan=2>wide one<td>end</table>", "x  1\n   2\nwide one  end"),
    ("<table>stray<tr><td>cell<table><tr><td>in<td>ner</table></table>after", "stray\ncell\n\nin  ner\n\nafter"),
    ("<details><summary>more</summary>secret</details><details open><summary>s</summary>shown</details>", "more\ns\nshown"),
    ("</div></p><td>x</b><unknown a=1>y", "xy"),
    ("<p>cut off <a href='x", "cut off"),
    ("so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>, yes", "so x= 1 2 , yes"),
    ("<svg><title>no</title><desc>no</desc><metadata>no</metadata><g>no<text>Sales <tspan>2020</tspan></text><text>Costs</text></g></svg>", "Sales 2020 Costs"),
    ("<p>a<svg/>b<math/>c<svg><path d='x'/><title/><text>d</text><style/></svg>e", "abc d e"),
    ("<p>a<svg><foreignObject><div>b</div></foreignObject><desc>no</desc><text>c</text></svg>d", "a\nb\nc d"),
    ("<div><svg><path><p>left open</p></div>after", "left open\n\nafter"),
    ("<svg><text><![CDATA[a < b]]></text></svg>", "a < b"),
    ("<title/>no</title><o:p/>yes", "yes"),
])
def test_layout(html, text):
    assert page_text(html) == text


def random_page(rng, depth=0):
    """Markup with every tenth end tag missing, and the words it shows."""
    out, shown = "", []
    for _ in range(rng.randrange(1, 5)):
        word = f"w{rng.randrange(10**6)}"
        out += f" {word} "
        shown.append(word)
        if depth < 6:
            tag = rng.choice(["div", "p", "b", "section", "ul", "span", "script", "template", "blockquote"])
            inner, words = random_page(rng, depth + 1)
            if tag in ("script", "template"):
                out += f"<{tag}>{word}x</{tag}>"
            else:
                out += f"<{tag}>{inner}" + (f"</{tag}>" if rng.random() > 0.1 else "")
                shown += words
    return out, shown


@pytest.mark.parametrize("seed", range(20))
def test_every_visible_word_in_order(seed):
    html, shown = random_page(random.Random(seed))
    assert page_text(html).split() == shown


def test_extreme_pages(spark):
    deep = "<div>" * 20_000 + "deep" + "<b>" * 5_000 + "er"
    many = "<table>" + "".join(f"<tr><td>{i}<td>x" for i in range(20_000)) + "</table>"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, deep), (4, many), (4, many), (5, "<p>" + "long " * 200_000)], "page_id long, html string")
    got = sorted((r.page_id, r.text and len(r.text.split())) for r in pages.select("page_id", visible_text(F.col("html")).alias("text")).collect())
    assert got == [(1, None), (2, ""), (3, 2), (4, 40_000), (4, 40_000), (5, 200_000)]

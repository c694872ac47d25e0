"""Spelling variants and page texts against plain Python; all texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

from bandwise.llm import html_text, spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_acceptor_is_minimal_and_finds_each_pair_once():
    draw = random.Random(3)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 6))) for _ in range(300)})
    pairs = [tuple(sorted(p)) for p in spelling.one_edit_pairs(words)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a, b in combinations(words, 2) if one_edit(a, b)}
    root = spelling.minimal_acceptor(["ab", "cb"])
    assert root.next["a"] is root.next["c"]


def variants(texts):
    """Plain statement of what is returned."""
    n = Counter(w for t in texts for w in re.findall(spelling.LETTERS, "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")) if len(w) >= 5)
    n = {w: k for w, k in n.items() if k >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_variants_match_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("aobÀé") for _ in range(draw.randint(4, 7))) for _ in range(150)]
    texts = [" ".join(draw.choice(words) for _ in range(400)) for _ in range(8)]
    # A chain of forms, and a very long word with a variant.
    texts += ["Window " * 100 + "windo " * 40 + "wind0w windoo " * 12 + "indoo1" * 5, None, "", "x" * 9000 + " " + "x" * 8999]
    texts += [texts[-1]] * 2
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, n string, word string")
    got = {tuple(r) for r in spelling.group_variants(docs.repartition(3)).collect()}
    assert got == variants(texts)
    assert ("indoo", "windoo", "window", 5, 1, 12) in got
    assert spelling.group_variants(docs.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><p>No site name, no slogan.</p></header><nav><ul><li><a href="/x">No menu</a></li></ul></nav>
<div class="cookie-notice"><p>No cookies, no long notice about them, however many words it takes to say so.</p></div>
<div id="page"><article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b>,
 then&nbsp;&lt;p&gt; and a line<br>break.<p>Unclosed <i>paragraph, with a <a href="/y">link</a>.
<ul><li>One<li>Two, three</ul><form><label>No form</label></form><table><tr><td>Cell<td>Next</table><!-- no -->
<div class="ad">No advert, no long text of an advert, none at all.</div><p>Short.</p></article>
<div class="sideBar"><p>No sidebar.</p></div><section id="comments"><p>No comments, not even a long one, whatever readers say.</p></section></div>
<footer>&copy; No footer</footer></body></html>"""


def test_main_text_is_the_article():
    assert html_text.main_text(PAGE).split("\n") == [
        "A title & more", "First bold, then <p> and a line break.", "Unclosed paragraph, with a link.",
        "One", "Two, three", "Cell", "Next", "Short."]


def test_ratios_choose_among_plain_containers():
    story = "".join(f"<p>A sentence of some length, number {k}, that tells a story.</p>" for k in range(6))
    links = "".join(f'<div><a href="/{k}">Another page</a></div>' for k in range(9))
    page = f"<body><div><div>{links}</div><div><h2>Head</h2>{story}<p>End.</p></div><table><tr><td>12</td></tr></table></div></body>"
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Head" and lines[-1] == "End." and len(lines) == 8


def test_odd_pages(spark):
    pages = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "plain &am", "x"), (3, "u", "plain &am", "x"),
             (4, "u", "<article><p>Cut off, text</p><p>and mor</p", "x"), (5, "u", "<p>" * 3000 + "deep" + "</div>" * 9, "x"),
             (6, "u", "<article><p>" + "word, " * 200_000 + "</p></article>", "x"), (None, "u", "<nav>no</nav>", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"]) for r in html_text.extract_text(df).collect()]
    assert got == [(1, ""), (2, ""), (3, "plain &am"), (3, "plain &am"), (4, "Cut off, text\nand mor"), (5, "deep"),
                   (6, ("word, " * 200_000).strip()), (None, "")]
    assert html_text.extract_text(df.limit(0)).count() == 0

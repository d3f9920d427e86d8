"""Article extraction on small pages made up for the tests."""

from squadmetrics.llm import wrappers

SCHEMA = "page_id long, url string, html string, text string, host string, slots string"
MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> --><article><h1>Title &amp; {0}</h1><p><b>First &lt;b&gt;<br>line\n\n of&nbsp;{0}.
<p>Second <i>par</i>t.</p><div class="ad">Buy</div><form><label>Mail</label><button>Go</button></form><ul><li>one<li>two</ul>
<section id="comments"><article class="comment"><p>I agree</p></article></section></article>
<aside>Related</aside><footer>&copy; us</footer>"""
PLAIN = "<html><body><div class='menu'>Home</div><div><h4>Always the same line.</h4><p>Story {0} begins.</p><div>More {0}.</div></div><div id=footer>end</div></body></html>"


def _texts(spark, rows):
    found = wrappers.article_texts(spark.createDataFrame([(i, u, h, "x", "x", "x") for i, u, h in rows], SCHEMA))
    return {r.page_id: r.text for r in found.collect()}


def test_marked_articles(spark):
    rows = [(i, f"https://a.example/{i}", MARKED.replace("{0}", str(i))) for i in range(3)]
    for i, text in _texts(spark, rows).items():
        assert text == f"Title & {i}\nFirst <b> line of {i}.\nSecond part.\none\ntwo"


def test_constant_lines_go_where_no_article_is_marked(spark):
    rows = [(i, "http://b.example/x?y", PLAIN.replace("{0}", str(i))) for i in range(6)]
    rows.append((9, "http://b.example/z", PLAIN.replace("{0}", "9").replace("<h4>Always", "<h2>Part</h2><h4>Always")))
    found = _texts(spark, rows)
    assert found[3] == "Story 3 begins.\nMore 3."
    assert found[9] == "Part\nStory 9 begins.\nMore 9."


def test_copies_of_a_page_keep_its_text(spark):
    page = "<div{}><h1>Headline</h1><p>The only paragraph.</p></div>"
    rows = [(i, f"http://e.example/?from={i}", page.format("")) for i in range(8)]
    rows += [(10 + i, f"http://f.example/?from={i}", page.format(f" class=seen{'abcdefgh'[i]}")) for i in range(8)]
    assert set(_texts(spark, rows).values()) == {"Headline\nThe only paragraph."}


def test_names_of_containers_do_not_hide_an_article(spark):
    article = "<article><h1>Title {0}</h1><div class='notice-of-award'><p>Text {0}</p></div><div class='google-ad'>Buy {0}</div></article>"
    outer = ["<form id=aspnet>{}</form>", "<div class='layout with-sidebar'>{}</div>", "<div class='menu-open'>{}</div>", "<div class=modal><main>{}</main></div>"]
    for pages in (1, 7):
        rows = [(10 * k + i, f"http://h{pages}{k}.example/{i}", "<nav>Home</nav>" + o.format(article.replace("{0}", str(i)))) for k, o in enumerate(outer) for i in range(pages)]
        for number, text in _texts(spark, rows).items():
            assert text == f"Title {number % 10}\nText {number % 10}"
    cards = "<main><p>Story</p><div class=related><article>Other story</article></div></main><aside><article>Teaser</article></aside><div id=comments><article>Nice</article></div>"
    assert _texts(spark, [(1, "http://g.example", cards)]) == {1: "Story"}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "no tags & none"), (4, "", "<"), (5, "http://c", "<p>" * 3000 + "deep"), (6, "http://c", "<div>" * 800 + "deep"),
            (7, "http://c", "<a title='x > y'>in</a> line &lt; 3 <b"), (10, "http://c", "<p>" + "word " * 50000)]
    rows.append((8, "http://d", '<p>open "quote <a title="never closed>text</p><p>after</p>'))
    found = _texts(spark, rows)
    assert found[1] == found[2] == "" and found[3] == "no tags & none" and found[5] == found[6] == "deep"
    assert found[7] == "in line < 3" and len(found[10]) == 249999
    assert "after" in found[8]
    assert _texts(spark, []) == {}


def test_text_after_custom_and_self_closed_elements_stays():
    for element in ("<video-js id=a></video-js>", "<audio-player></audio-player>", "<svg-icon></svg-icon>", "<template-x></template-x>", "<svg/>", '<svg class="a>b" />'):
        assert wrappers.blocks(f"<p>before</p>{element}<p>after</p>")[1] == ["before", "after"], element
    assert wrappers.blocks("<p>a</p><svg viewBox='0 0'><path d='M0'/><text>x</text></svg><video\nsrc=b>old browser</video><p>b</p>")[1] == ["a", "b"]


def test_alignment_makes_differences_optional():
    a, b = ("< <body <p # > > >", [(1, 5, 5)]), ("< <body <h1 # > <p # > > >", [(2, 1, 2), (2, 5, 5)])
    wrapper = wrappers.Wrapper.of(*a).aligned(wrappers.Wrapper.of(*b))
    assert wrapper.tokens == b[0].split() and wrapper.slots == [(2, 1, 2), (3, 5, 5)]
    assert [t for t, o in zip(wrapper.tokens, wrapper.optional, strict=True) if o].count("#") == 1
    assert wrapper.slots_of(a[0]) == [1]

"""HTML selection rules on small hand-written pages."""

from hypothesis import given, settings
from hypothesis import strategies as st

from litcrawl.functions import extractors as X
from litcrawl.functions.html import Page

GLOSSARY_PAGE = """<p>outside: ignored</p>
<div class="max-w-md-lg mx-auto">
<p>Browse dictionary by letter: A B C</p>
<p><strong>abdominal muscles: </strong>A flat sheet of muscles.</p>
<p>no colon here</p>
<p>A &amp; E : ratio 2:1 </p>
<p>abscess:</p>
<p> Browse dictionary by letter: D</p>
</div>
<div class="max-w-md-lg mx-auto"><p>second: ignored</p></div>"""

ARTICLE_PAGE = """<h1 class="heading-title">
  Skin &amp; sun
</h1><h1 class="heading-title">Repeat</h1>
<a class="full-name">Ana Ré</a><a class="full-name">Bo Li</a><a class="full-name">Ana Ré</a>
<a class="id-link"> PMC1 </a><a class="id-link">10.1/x</a>
<div class="abstract-content selected"><p> One. </p><p></p><p><b>Two:</b> three.</p></div>"""


def test_first_container_paragraphs_in_order():
    paragraphs = [t for (t,) in X.container_paragraphs(GLOSSARY_PAGE)]
    assert paragraphs == ["Browse dictionary by letter: A B C", "abdominal muscles: A flat sheet of muscles.",
                          "no colon here", "A & E : ratio 2:1 ", "abscess:", " Browse dictionary by letter: D"]


def test_class_with_space_must_match_whole_list():
    assert X.container_paragraphs('<div class="mx-auto max-w-md-lg"><p>swapped: ignored</p></div>') == []
    assert len(Page('<div class="a b"><p>x</p></div>').select("div", "a")) == 1


def test_article_fields():
    title, authors, joi, text = X.article_fields(ARTICLE_PAGE)
    assert title == "Skin & sun"
    assert authors == ["Ana Ré", "Bo Li", "Ana Ré"]
    assert joi == "PMC1"
    assert text == "One.  Two: three."


def test_missing_elements_give_empty_values():
    page = '<a class="full-name">Bo Li</a><a class="full-name">Bo Li </a><div class="abstract-content"><p>w</p></div>'
    assert X.article_fields(page) == ("", ["Bo Li", "Bo Li "], "", "")


def test_unclosed_paragraph_contains_the_next():
    page = '<div class="abstract-content selected"><p>a<p>b</p></div>'
    assert X.article_fields(page)[3] == "ab b"


def test_script_and_comment_markup_is_not_an_element():
    page = ('<script>var s = "<span class=\\"docsum-pmid\\">0</span>";</script>'
            '<span class="docsum-pmid">\n 12<b>3</b>\n</span><span class="docsum-pmid-label">x</span>'
            '<!-- <span class="docsum-pmid">9</span> --><b class="x docsum-pmid">7</b>')
    assert X.search_hits(page) == [("\n 123\n",), ("7",)]


def test_stray_end_tag_and_void_elements():
    page = Page("<p>x<br>y</br>z</span></p><p>next</p>")
    assert [page.text_of(p) for p in page.select("p")] == ["xyz", "next"]


def test_whitespace_only_text_shrinks():
    assert Page("<div>\n   \n<p>a</p>  <p>b</p><pre>  </pre></div>").text == "\na b  "


def test_code_entries_resolve_and_keep_whole_li_text():
    root = ('<ul><li>Home</li>\n<li><a class="identifier" href="/CM/Codes/A00-B99">A00-B99</a> Infections, etc.</li>\n'
            '<li><a class="identifier x" href="Codes/C00-D49"> C00-D49 </a> Neoplasms.</li><li><a class="identifier">'
            'N1</a> no href</li></ul>')
    got = X.code_entries(root, "https://codes.example/CM/Codes")
    assert got == [
        ("A00-B99", "/CM/Codes/A00-B99", "https://codes.example/CM/Codes/A00-B99", "A00-B99 Infections, etc."),
        ("C00-D49", "Codes/C00-D49", "https://codes.example/CM/Codes/C00-D49", "C00-D49  Neoplasms."),
        ("N1", None, None, "N1 no href"),
    ]


def test_nested_list_items_are_each_entries():
    page = '<ul><li><a class="identifier" href="a">A</a> outer<ul><li><a class="identifier" href="b">B</a> inner</li></ul></li></ul>'
    got = X.code_entries(page, "https://x.example/dir/page")
    assert [(c, u, d) for c, _h, u, d in got] == [
        ("A", "https://x.example/dir/a", "A outerB inner"), ("B", "https://x.example/dir/b", "B inner")]


def test_entities_in_text_and_attributes():
    page = Page('<a href="/q?a=1&amp;b=2">caf&eacute; &#233; &#x41; &amp</a>')
    assert page.elements[0].attributes["href"] == "/q?a=1&b=2"
    assert page.text == "café é A &"


# made-up markup fragments, combined at random into untidy pages
_PIECES = ["<p>", "</p>", "<div class='a b'>", "</div>", "<li>", "</li>", "<a href='/x'>", "</a>", "<br>",
           "</br>", "<br/>", "<script>if (a<b) {'</p>'}</script>", "<!-- <p>c</p> -->", "&amp;", "&#233;",
           "&bogus;", "&", "<", ">", "text", "  ", "\n", "é", "</span>", "<b>", "<![CDATA[x]]>", "<!DOCTYPE html>",
           "<pre>  </pre>", "<p class=docsum-pmid>1</p>", "<img src=x>", "<style>p{}</style>", "<?pi?>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), max_size=40))
def test_elements_of_untidy_pages_nest(pieces):
    html = "".join(pieces)
    page = Page(html)
    for place, element in enumerate(page.elements):
        assert element.place == place < element.last <= len(page.elements)
        assert 0 <= element.start <= element.end <= len(page.text)
        for inner in page.elements[place + 1:element.last]:
            assert inner.last <= element.last and element.start <= inner.start and inner.end <= element.end
    X.article_fields(html)
    X.search_hits(html)
    X.code_entries(html, "https://codes.example/CM/Codes")

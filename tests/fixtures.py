"""Small landed tables built from hand-written pages (all content made up for the tests)."""

import datetime as dt
import os

from litcrawl.sources.schemas import TABLES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

GLOSSARY = [
    """<p>outside: ignored</p>
<div class="max-w-md-lg mx-auto">
<p>Browse dictionary by letter: A B C</p>
<p><strong>abdominal muscles: </strong>A flat sheet of muscles.</p>
<p>no colon here</p>
<p>A &amp; E : ratio 2:1 </p>
<p>abscess:</p>
<p> Browse dictionary by letter: D</p>
</div>
<div class="max-w-md-lg mx-auto"><p>second: ignored</p></div>""",
    '<div class="mx-auto max-w-md-lg"><p>swapped: ignored</p></div>',
    '<div class="max-w-md-lg mx-auto"><p>abscess: Pus in tissue.</p><p>: orphan</p></div>',
]

CODE_ROOT = "https://codes.example/CM/Codes"
CODES = {
    CODE_ROOT: """<ul><li>Home</li>
<li><a class="identifier" href="/CM/Codes/A00-B99">A00-B99</a> Infections, etc.</li>
<li><a class="identifier x" href="Codes/C00-D49"> C00-D49 </a> Neoplasms.</li></ul>""",
    CODE_ROOT + "/A00-B99": """<ul><li><a class="identifier" href="A00-B99/A00.1">A00.1</a> Cholera, e.g. El Tor.</li>
<li><a class="identifier" href="/CM/Codes/C00-D49">C00-D49</a> See also.</li></ul>""",
    CODE_ROOT + "/C00-D49": "<ul><li>empty</li></ul>",
}

SEARCH = {
    "https://lit.example/?term=abdominal%20muscles&page=1":
        (200, '<span class="docsum-pmid">101</span><b class="x docsum-pmid">102</b>'),
    "https://lit.example/?term=A%20&%20E&page=1": (500, None),
    "https://lit.example/?term=abscess&page=1":
        (200, '<span class="docsum-pmid">102</span><span class="docsum-pmid">103</span>'
              '<span class="docsum-pmid">104</span>'),
}

ARTICLES = {
    "101": (200, """<h1 class="heading-title">
  Skin &amp; sun
</h1><h1 class="heading-title">Repeat</h1>
<a class="full-name">Ana Ré</a><a class="full-name">Bo Li</a><a class="full-name">Ana Ré</a>
<a class="id-link"> PMC1 </a><a class="id-link">10.1/x</a>
<div class="abstract-content selected"><p> One. </p><p></p><p><b>Two:</b> three.</p></div>"""),
    "102": (200, '<a class="full-name">Bo Li</a><a class="full-name">Bo Li </a>'
                 '<div class="abstract-content"><p>wrong class</p></div>'),
    "103": (404, None),
    "104": (200, '<div class="abstract-content selected"><p>a<p>b</p></div>'),
}


def write(spark, root, name, rows):
    spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def fetch_row(i, url, status, html, **extra):
    return {"fetch_id": i, "url": url, "status": status, "html": html,
            "error": None if status is not None else "boom", "fetched_at": T0 + dt.timedelta(minutes=i), **extra}


def build(spark, root, queue=()):
    """Landed pages and a store (empty unless ``queue`` rows are given) for the golden flows."""
    write(spark, root, "glossary_pages", [
        fetch_row(i, f"https://glossary.example/p{i}", 200, html, page_pos=i) for i, html in enumerate(GLOSSARY)])
    write(spark, root, "code_pages", [fetch_row(i, u, 200, h) for i, (u, h) in enumerate(CODES.items())])
    write(spark, root, "search_pages", [fetch_row(i, u, s, h) for i, (u, (s, h)) in enumerate(SEARCH.items())])
    write(spark, root, "article_pages", [
        fetch_row(i, f"https://lit.example/{p}/", s, h, pmid=p) for i, (p, (s, h)) in enumerate(ARTICLES.items())])
    write(spark, root, "article_queue", list(queue))
    write(spark, root, "stored_terms", [])
    write(spark, root, "stored_articles", [])
    write(spark, root, "stored_authors", [])
    write(spark, root, "stored_links", [])

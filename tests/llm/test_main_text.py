"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

from siltflow.llm import main_text, queries
from siltflow.sources.files import read_table
from tests.helpers import to_multiset, executed_plan
from tests.llm.corpora import make_documents_df

FIRST_PARAGRAPH = (
    "The river rose in the night and by morning it was over the lower road, so that the people of the "
    "village had to walk along the ridge to reach the market, which they did with more good humour "
    "than haste."
)
SECOND_PARAGRAPH = FIRST_PARAGRAPH.replace("river", "lake")
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4)) + "</ul>"
)
KEYWORDS = "cheap flights hotel deals holiday rentals car hire travel insurance city breaks cruises tours"

CASES = {
    None: "",
    "": "",
    "<html><head><title>Only a title</title></head></html>": "",
    f"<nav>{FIRST_PARAGRAPH}</nav><footer>{FIRST_PARAGRAPH}</footer>": "",
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    # Without main-content markup, extraction relies on heuristics alone.
    f"{LINKS}<p>Log in</p><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>It rained.<p>{SECOND_PARAGRAPH}<p>Share</p><h2>More</h2>{LINKS}": (
        f"Flood {FIRST_PARAGRAPH} It rained. {SECOND_PARAGRAPH}"
    ),
    f"<div>{KEYWORDS}</div><div>Short</div><div>{FIRST_PARAGRAPH}</div><div>{FIRST_PARAGRAPH[:90]}</div><div>© Someone</div>": (
        f"{FIRST_PARAGRAPH} {FIRST_PARAGRAPH[:90].strip()}"
    ),
    f'<body class="has-sidebar"><div id="cookie-notice">{SECOND_PARAGRAPH}</div><p>{FIRST_PARAGRAPH}</p>'
    f'<div class="userComments"><p>{SECOND_PARAGRAPH}': FIRST_PARAGRAPH,
    f"<div>Sale</div><div><p>Monday.<p>{FIRST_PARAGRAPH}<p>The end.</div><p>Imprint": f"Monday. {FIRST_PARAGRAPH} The end.",
    f'<main><div class="post-body">{FIRST_PARAGRAPH}</div><div>Ann wrote</div><div>{SECOND_PARAGRAPH}</div></main>': FIRST_PARAGRAPH,
    f"<article><h1>Brief</h1></article><div>{SECOND_PARAGRAPH}</div>": f"Brief {SECOND_PARAGRAPH}",
    f'<div id="header"><p>{SECOND_PARAGRAPH}</div><div id="content"><p>{FIRST_PARAGRAPH}</div>': FIRST_PARAGRAPH,
    # An article inside a page-level wrapper is extracted, but teasers and comments are still excluded.
    f"<form>{LINKS}<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article><div>{SECOND_PARAGRAPH}</div></form>": f"Flood {FIRST_PARAGRAPH}",
    f'<div class="layout sidebar-right"><article><p>{FIRST_PARAGRAPH}</article><aside>{SECOND_PARAGRAPH}</aside></div>': FIRST_PARAGRAPH,
    f'<div class="sidebar"><article>{SECOND_PARAGRAPH}</article></div><article>Brief</article>': "Brief",
    f'<div class="sidebar"><article>{SECOND_PARAGRAPH}</article></div><div>{FIRST_PARAGRAPH}</div>': FIRST_PARAGRAPH,
    f'<div id="comments"><form><article>{SECOND_PARAGRAPH}</article></form></div>': "",
    f'<article class="post comments-open"><p>{FIRST_PARAGRAPH}</article>': FIRST_PARAGRAPH,
    '<article>Hi<div role="search">Find</div><div role="alert">We use cookies</div></article>': "Hi",
    "<article><ruby>漢<rp>(<rt>kan<rp>)</ruby>字 <acronym>NA</acronym>TO": "漢字 NATO",
    # Inside an <article>, short and non-prose blocks are kept and embedded boilerplate is removed.
    "<article><h1>Hi</h1><p><b>Hi<br></article><p>Outside": "Hi Hi",
    f'<article><p>One</p><div class="ad">{SECOND_PARAGRAPH}</div><p>Two</p><aside>x</aside><p>{KEYWORDS}</article>': (
        f"One Two {KEYWORDS}"
    ),
    f"<header><h1>Site</h1></header><main><header><h1>Flood</h1><p>By X</p></header>"
    f"<p>{FIRST_PARAGRAPH}</p><h2>Related</h2>{LINKS}</main>": (
        f"Flood {FIRST_PARAGRAPH}"
    ),
    f'<article><p>{FIRST_PARAGRAPH}</p><section id="comments"><article>{SECOND_PARAGRAPH}</article></section>'
    "<form>Reply</form></article>": FIRST_PARAGRAPH,
    f"<article>Teaser</article>{LINKS}<div>{FIRST_PARAGRAPH}</div>": FIRST_PARAGRAPH,
    '<article>a<b>b</b> &amp;lt; &#x41;&eacute;\n\t<a href="/">c</a> '
    '<script>x="</p>"</script><!-- <p>no -->d<p hidden>e': "ab &lt; Aé c d",
    '<article></div></p>1 < 2 <![unknown[ x ]]><img alt="a > b">z': "1 < 2 z",
    f"<article>&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\ufffd",
    "<article>" + "<div><p>word" * 20_000: " ".join(["word"] * 20_000),
}


def test_extracts_expected_text_from_known_pages(spark):
    rows = [*enumerate(CASES), (None, FIRST_PARAGRAPH), (None, FIRST_PARAGRAPH)]
    pages_df = make_documents_df(spark, rows).selectExpr(
        "*", "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    assert to_multiset(main_text.extract(pages_df)) == to_multiset(
        (page_id, None, CASES[page]) for page_id, page in rows
    )


def test_extracts_body_when_headline_or_teaser_is_tagged_as_main_content(spark):
    teaser = SECOND_PARAGRAPH[:90].strip()
    short_paragraph = FIRST_PARAGRAPH[:120].strip()
    teaser_card = f"<article><h2>Lake</h2><p>{teaser}</article>{LINKS}"
    cases = {
        f"<article><h1>Flood</h1></article><main><p>{FIRST_PARAGRAPH}<p>The end.</main>": f"Flood {FIRST_PARAGRAPH} The end.",
        f"<article><h1>Flood</h1></article><div><p>{short_paragraph}<p>{short_paragraph}</div>": f"Flood {short_paragraph} {short_paragraph}",
        f"<main><h1>Flood</h1></main><div>{FIRST_PARAGRAPH}</div>": f"Flood {FIRST_PARAGRAPH}",
        f"{teaser_card}<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>": f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        f"<main><p>{FIRST_PARAGRAPH}</p>{LINKS}{teaser_card}</main>": FIRST_PARAGRAPH,
        f"<article><h1>Flood</h1><p>{short_paragraph}</article><div>{teaser}</div>": f"Flood {short_paragraph}",
    }
    rows = list(enumerate(cases))
    pages_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    assert to_multiset(main_text.extract(pages_df)) == to_multiset(
        (page_id, None, cases[page]) for page_id, page in rows
    )


def test_query_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def build_expected_row(page):
        text = " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page.html)[0]
                )
            ).split()
        )
        return page.page_id, page.url, text, len(text)

    extracted_df = queries.page_main_text(spark, sample_dir)
    assert to_multiset(extracted_df) == to_multiset(
        map(build_expected_row, read_table(spark, sample_dir, "pages").collect())
    )
    assert "Exchange" not in executed_plan(extracted_df)

"""Test main-text extraction on synthetic sites, parsing of malformed HTML, and tree matching against brute force."""

from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from axlecast.llm.extraction.dom import ParsedPage, build_child_lists
from axlecast.llm.extraction.matching import match_trees
from axlecast.llm.extraction.wrappers import extract_main_text
from axlecast.session import create_small_dataframe
from tests.llm.corpus import bag, random_text, run_named_jobs, with_conflicting_columns


def article(number):
    """Return the HTML and plain text of a synthetic article."""
    title = random_text(number, 5)
    paragraphs = [random_text(100 * number + i, 40) for i in range(1 + number % 3)]
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{text}</p>" for text in paragraphs
    ), " ".join([title, *paragraphs])


def unnamed_site(number, body):
    """Build a page with no semantic tags or classes, a banner on alternate pages, and a rotating teaser."""
    return (
        "<div><div>Sale ends soon</div></div>" * (number % 2)
        + "<div>The Daily Example, trusted by readers since the year of its founding. "
        * 9
        + "</div>" * 9
        + f"<table><tr><td><a href=/{number}>{random_text(-number, 4)}</a><td>{body}<p>Thanks for reading!</p>"
        + f"<div>{random_text(number % 2 + 7_000, 9)}</div></table><div>All rights reserved</div>"
    )


def named_site(number, body):
    """Build a page with semantic markup, boilerplate that varies per page, and comments longer than the article."""
    filler = random_text(number + 5_000, 150)
    return (
        f"<!DOCTYPE html><head><title>{filler}</title><script>if (a < b) '</p>'</script></head>"
        "<header><h1>Site</h1></header>"
        f"<div class='wrap has-sidebar'><nav>{filler}</nav><div id=cookieNotice>{filler}</div><main>"
        f"<article class='post-{number} tag-social'>{body}<div class=ad-slot>{filler}</div><!-- <p>{filler} --></article>"
        f"<section id=comments><article><p>{filler}</article></section></main><aside>{filler}</aside></div>"
        f"<form>{filler}</form><footer>{filler}</footer>"
    )


def sectioned_site(number, body):
    """Build a page wrapped in a form element, with the article split into several sections."""
    sections = body.replace("<p>", "<div class=part><p>").replace("</p>", "</p></div>")
    teaser = f"<div class=c><p>{random_text(-number, 12)}</div>"
    return f"<form><div class=a>Page {number}</div><div class=b>{sections}</div>{teaser}</form>"


def discussed_site(number, body):
    """Build a page with up to three comments that have opaque class names and can be longer than the article."""
    comments = (random_text(9_000 + 10 * number + i, 120) for i in range(number % 4))
    thread = "".join(
        f"<div class=r><div class=s>{text[:9]}</div><p>{text}</div>"
        for text in comments
    )
    return f"<main><div class=p>{body}</div><div class=q>{thread}</div></main>"


def interrupted_site(number, body):
    """Build a page whose article element contains related links and, on alternate pages, an unlabeled notice."""
    notice = "<div class=n><p>Our offices are closed on Monday.</div>" * (number % 2)
    links = f"<div class=m><h3>More</h3><ul><li><a href=/{number}>{random_text(-number, 8)}</a></ul></div>"
    return f"<article>{body.replace('</h1>', f'</h1>{notice}')}{links}</article>"


def page_with_long_intro(number):
    """Return two cases with a long intro in the headline block, followed by a body or a table repeated across pages."""
    title, intro, body = (
        random_text(8_000 + 10 * number + i, num_words)
        for i, num_words in enumerate((5, 90, 300))
    )
    verdict = ("yes", "no")[number % 2]
    header = f"<div class=h><h1>{title}</h1><p>{intro}</div>"
    table = f"<div><table><td>{verdict}</table></div>"
    return [
        (
            number,
            "http://introduced.test/",
            f"{header}<div class=i><p>{body}</div>",
            f"{title} {intro} {body}",
        ),
        (
            number,
            "http://tabled.test/",
            f"<article>{header}{table}</article>",
            f"{title} {intro} {verdict}",
        ),
    ]


SITES = {
    "unnamed": unnamed_site,
    "named": named_site,
    "sectioned": sectioned_site,
    "discussed": discussed_site,
    "interrupted": interrupted_site,
}
LONG_TEXT = random_text(0, 100_000)
SAMPLE_HTML = "<article><p>a&amp;b &#x1F527;&nbsp;\n in<b>line</b><br>next<p>1 < 2"
CASES = [
    *(
        (
            number,
            f"https://{host}.test/{number}",
            build_page(number, article(number)[0]),
            article(number)[1],
        )
        for host, build_page in SITES.items()
        for number in range(1, 13)
    ),
    *(case for number in range(1, 13) for case in page_with_long_intro(number)),
    (20, "http://alone.test/", named_site(20, article(20)[0]), article(20)[1]),
    *(
        (30, "http://copies.test/", f"<div>{article(30)[0]}</div>", article(30)[1])
        for _ in range(5)
    ),
    (40, "http://a.test/", SAMPLE_HTML, "a&b \U0001f527 inline next 1 < 2"),
    (
        41,
        "http://b.test/",
        f"<article>{f'<p>{LONG_TEXT}' * 3}",
        " ".join([LONG_TEXT] * 3),
    ),
    (42, "http://c.test/", "<div>" * 5_000 + "deep", "deep"),
    (43, None, None, ""),
    (44, "", "", ""),
    (None, "no address", "just text", "just text"),
]


@pytest.fixture(scope="module")
def runs(spark):
    def make_extraction_job(cases):
        pages_df = create_small_dataframe(
            spark, [case[:3] for case in cases], "page_id long, url string, html string"
        )
        return lambda: extract_main_text(with_conflicting_columns(pages_df)).collect()

    return run_named_jobs(
        spark, cases=make_extraction_job(CASES), empty=make_extraction_job([])
    )


@pytest.mark.parametrize("host", [*SITES, "introduced", "tabled"])
def test_removes_site_specific_boilerplate(runs, host):
    def get_host_texts(rows):
        return sorted(
            (page_id, text)
            for page_id, url, text in rows
            if f"//{host}." in (url or "")
        )

    assert get_host_texts(row[:3] for row in runs.cases) == get_host_texts(
        (page_id, url, text) for page_id, url, _, text in CASES
    )


def test_extracts_only_article_text(runs):
    assert bag(row[:3] for row in runs.cases) == bag(
        (page_id, url, text) for page_id, url, _, text in CASES
    )
    assert all(" ".join(row.blocks) == row.text for row in runs.cases)
    assert runs.empty == []


def test_layout_ignores_article_length_and_digits_in_ids():
    short = ParsedPage("<div id=post-1><p>a</div>")
    long = ParsedPage("<DIV ID='post-22'><p>a<p><i>b</i></p></DIV>")
    assert (
        (short.labels, short.parents)
        == (long.labels, long.parents)
        == (["body", "div post-", "p"], [-1, 0, 1])
    )


@given(
    st.lists(
        st.sampled_from(
            "<p|<li>|</div>|<td a='|>|<!--|-->|<script>|<![x|&#|9|<".split("|")
        )
    )
)
def test_parses_malformed_html(fragments):
    page = ParsedPage("".join(fragments))
    assert all(parent < node for node, parent in enumerate(page.parents))
    assert all(
        block["text"] and block["node"] < len(page.labels) for block in page.blocks
    )


def test_tree_matching_finds_maximum_alignment():
    rng = Random(0)

    def make_random_tree():
        return ["root", *rng.choices("ab", k=8)], [
            -1,
            *(rng.randrange(node // 2 + 1) for node in range(8)),
        ]

    def max_alignment_size(left, right, left_node, right_node):
        if left[0][left_node] != right[0][right_node]:
            return 0
        left_children = build_child_lists(left[1])[left_node]
        right_children = build_child_lists(right[1])[right_node]
        return 1 + max(
            sum(
                max_alignment_size(left, right, *pair)
                for pair in zip(left_subset, right_subset)
            )
            for count in range(len(left_children) + 1)
            for left_subset in combinations(left_children, count)
            for right_subset in combinations(right_children, count)
        )

    for left, right in ((make_random_tree(), make_random_tree()) for _ in range(100)):
        matches = match_trees(left, right)
        assert (
            len(set(matches.values()))
            == len(matches)
            == max_alignment_size(left, right, 0, 0)
        )
        assert all(
            right[1][right_node] == matches.get(left[1][left_node], -1)
            for left_node, right_node in matches.items()
        )

"""Tests for wrapper inference and main-text extraction. All pages are synthetic; some are deliberately malformed."""

import random
import re
from functools import cache, reduce
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import main_text, queries
from docketry.llm.expressions import (
    GROUP_PREFIX,
    Term,
    longest_common_subsequence,
    generalise,
)
from docketry.llm.html_tokens import TEXT, parse_page
from docketry.llm.main_text import extract_main_text, infer_wrappers, extract_page_text
from docketry.llm.tables import SCHEMAS
from docketry.llm.wrappers import Template, Wrapper
from docketry.operators import joins
from docketry.session import create_small_dataframe
from tests.llm.brute_force import article_element_text
from tests.llm.odd_documents import generate_prose
from tests.support import assert_same_rows

SINGLE_PAGE_CASES = {
    "a &lt; b &amp;amp; &#233;&#x1F4CE; < 3 &#"
    + "0" * 5000
    + "65;": "a < b &amp; é📎 < 3 A",
    "<p>un<b>bro</b>ken<br>line\n\t two<p>next<li>item": "unbroken line two next item",
    """<TITLE>t</TITLE><script>"</p>"</script><!-- <p>x --><p title="a>b">kept<style>p{}""": "kept",
    "<nav>menu</nav><header>site</header><form>find</form><aside>more</aside><footer>end</footer>": "",
    "<main><article><h1>Head</h1><p>Body <a href=x>a long link</a><div class=ad-slot>Buy</div><p hidden>no</p>"
    "<ul><li><a href=1>Next</a><li><a href=2>Last</a></ul></article>"
    "<section id=comments><article>A reader who has much more to say than that</article></section></main>": (
        "Head Body a long link"
    ),
    "<form id=page><div class=cookieNotice>Hi</div><h1>Head</h1><table><tr><td>one<td>two</table>": "Head one two",
    "<div><a href=1>Home</a></div><div><h2>Head</h2><p>Much longer body</div><div>aside</div>": "Head Much longer body",
    "<div class=content-sidebar-wrap><article><h2>Head</h2><p>Body</article><div class=sidebar>No</div>": "Head Body",
    "<div class=sidebar-wrap><article><h2>Head</h2><p>Body</article><div class=sidebar>No</div>": "Head Body",
    "<h1>Head</h1><article class='post comments-open'><p>Body<section id=binary-search>Halve": "Head Body Halve",
    "<p>closed at <span class=share-price>41 dollars</span> <i class=share>today</i>": "closed at 41 dollars today",
    "<h1>Head</h1><table><tr><td>By far the most text</table><ul><li>List</ul>": "Head By far the most text List",
    "<h1>Head</h1><div class=a><p>By far the most text</div><div class=b>Box</div>": "Head By far the most text",
    "<div class=a>first</div><div class=b>equal</div>": "first",
    **{
        "<div>" * depth + "<form><main><article><p>Body</article><div>Box</div>": "Body"
        for depth in (0, 59, 5000)
    },
    "<div>x " * 5000 + "<nav>menu": " ".join("x" * 5000),
    "<p>many" * 20_000 + "<a href='" + "<" * 50_000: " ".join(["many"] * 20_000),
}


def as_regex(term):
    body = ("({})+" if term.mixed else "{}").format("".join(map(as_regex, term.body)))
    omit_tag = term.key.startswith(GROUP_PREFIX) or term.tag == "page"
    inner = (
        "x"
        if term.key == TEXT
        else body if omit_tag else f"<{term.tag}>{body}</{term.tag}>"
    )
    quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def expression_of(markup):
    return Template().expression(parse_page(markup).tokens)


def induce_wrapper_regex(markups):
    return as_regex(reduce(generalise, map(expression_of, markups)))


def words(seed, count):
    return " ".join(generate_prose(seed, count).split())


def collect_main_texts(spark, markups, wrappers_df=None):
    rows = [
        (page_id, "https://site.example/", markup)
        for page_id, markup in enumerate(markups)
    ]
    texts_df = extract_main_text(
        create_small_dataframe(spark, rows, SCHEMAS["pages"]), wrappers_df
    )
    return [row.text for row in sorted(texts_df.collect())]


def plain_page(number):
    """Return (HTML, article text) for a page with opaque class names. Comments or teasers may exceed the article."""
    rng = random.Random(number)
    article = [
        f"Title {number}",
        *(words(rng.random(), rng.choice([3, 60])) for _ in range(rng.randint(1, 4))),
    ]
    body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{text}</p>" for text in article[1:])
    comments = [
        f"<div class=c><p class=d>Reader {rng.random()}<p>{words(rng.random(), 25)}</div>"
        for _ in range(9)
    ]
    divs = {
        "k": "We moved house!" * (number % 3 == 0),
        "m": "<a href=/>Home</a> <a href=/about>About</a>",
        "q": body + "<p>Please subscribe</p>" * (number != 5),
        "w": f"<p>{words(rng.random(), 30)}</p>",
        "x": "".join(comments[: rng.randrange(10)]),
        "z": f"<p>{words(0, 300)}</p>",
    }
    return "".join(
        f"<div class={name}>{content}</div>" for name, content in divs.items()
    ), " ".join(article)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(a, b):
        if not (a and b):
            return 0
        return (
            lcs_length(a[1:], b[1:]) + 1
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    index_pairs = longest_common_subsequence(left, right)
    assert len(index_pairs) == lcs_length(left, right) and all(
        left[i] == right[j] for i, j in index_pairs
    )
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(index_pairs)
    )


@pytest.mark.parametrize(
    "tags", ["h2 p", "h2 h3 h4 p pre", "h2 p pre h2 pre p h3 h4 h3 h5 h4 h5"]
)
def test_records_of_any_length_collapse_into_repeated_group(tags):
    record = "".join(f"<{tag}>x</{tag}>" for tag in tags.split())
    assert (
        induce_wrapper_regex([f"<h1>x</h1>{record * 50}"]) == f"<h1>x</h1>({record})+"
    )


def test_mismatches_become_optional_and_repeated_groups():
    entry = "<dt>x</dt><dd>x</dd>"
    pages = [
        f"<h1>x</h1><dl>{entry}</dl><p>x</p><p>x</p>",
        f"<h1>x</h1><h2>x</h2><dl>{entry * 3}</dl><p>x</p>",
    ]
    assert (
        induce_wrapper_regex(pages)
        == f"<h1>x</h1>(<h2>x</h2>)?<dl>({entry})+</dl>(<p>x</p>)+"
    )


def test_randomly_ordered_blocks_become_one_repeated_group_of_optional_terms():
    rng = random.Random(0)
    pages = [
        "".join(f"<{tag}>x</{tag}>" for tag in rng.choices(["h2", "p", "pre"], k=12))
        for _ in range(300)
    ]
    assert re.fullmatch(
        r"\((\(<(\w+)>x</\2>\)[?*]){3}\)\+", induce_wrapper_regex(pages)
    )


def test_wrapper_accepts_every_page_it_was_inferred_from():
    rng = random.Random(0)

    def generate_html(depth):
        tags = rng.choices(
            ["div", "section", "pre"], k=rng.randint(1, 3)
        ) * rng.randint(1, 2)
        return "".join(
            f"<{tag}>{generate_html(depth - 1) if depth and rng.random() < 0.3 else 'x'}</{tag}>"
            for tag in tags
        )

    for pages in ([generate_html(1) for _ in range(3)] for _ in range(300)):
        assert all(map(re.compile(induce_wrapper_regex(pages)).fullmatch, pages))


@pytest.mark.parametrize("markup", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_page_text_without_wrapper(markup):
    assert extract_page_text(markup) == SINGLE_PAGE_CASES[markup]


def test_wrapper_is_required_to_remove_boilerplate_and_locate_short_article(
    spark, monkeypatch
):
    def make_page(number, article):
        article_div = (
            f"<div><h1>Title {number}</h1><p>{article}</p><p>Please subscribe</p></div>"
        )
        return (
            number,
            f"https://user@Site.example:8{number}/{number}",
            f"{article_div}<section>{generate_prose(-number, 20)}</section>",
        )

    articles = [
        "Short.",
        *(" ".join(generate_prose(number, 80).split()) for number in range(1, 9)),
    ]
    rows = [make_page(number, article) for number, article in enumerate(articles)]
    rows += [
        (number, "http://copies.example/", "<p>The same article</p>")
        for number in range(20, 25)
    ]
    pages_df = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    expected = [
        (number, f"Title {number} {article}") for number, article in enumerate(articles)
    ]
    expected += [(number, "The same article") for number in range(20, 25)]
    assert "subscribe" in extract_page_text(
        rows[1][2]
    ) and "Short" not in extract_page_text(rows[0][2])
    assert_same_rows(extract_main_text(pages_df, keep=["page_id"]).collect(), expected)

    assert_same_rows(
        infer_wrappers(pages_df.repartition(3)).collect(),
        infer_wrappers(pages_df.coalesce(1)).collect(),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(extract_main_text(pages_df, keep=["page_id"]).collect(), expected)


def test_wrapper_is_required_to_find_articles_with_opaque_class_names(spark):
    markups, articles = zip(*map(plain_page, range(30)), strict=True)
    assert collect_main_texts(spark, markups) == list(articles)
    fallback_texts = collect_main_texts(
        spark, markups, create_small_dataframe(spark, [], "host string, wrapper string")
    )
    assert sum(map(str.__eq__, fallback_texts, articles)) <= 1


def test_optional_div_does_not_misalign_unnamed_siblings(spark):
    rng, markups, articles = random.Random(0), [], []
    for number in range(60):
        blocks = [
            (tag, words(rng.random(), 9))
            for tag in ("h1", *rng.choices(["p", "h2", "pre"], k=3))
        ]
        divs = [
            "We moved house!" * (rng.random() < 0.3),
            "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        ]
        divs += [words(rng.random(), 15) * (rng.random() < 0.7), "All ours"]
        markups.append("".join(f"<div>{content}</div>" for content in divs))
        articles.append(" ".join(text for _, text in blocks))
    assert collect_main_texts(spark, markups) == articles


def test_supports_multiple_layouts_per_host(spark):
    markups, articles = map(list, zip(*map(plain_page, range(30)), strict=True))
    for number in range(12):
        articles.append(words(number, 50))
        markups.append(
            f"<div class=e>{words(-1 - number, 9)}</div><div class=f><p>{articles[-1]}<p>Free delivery"
        )
    assert collect_main_texts(spark, markups) == articles


def test_duplicate_page_text_is_not_treated_as_boilerplate(spark):
    articles = [
        f"<h1>Title {number}</h1><p>{words(number, 200)}</p>" for number in range(4)
    ]
    articles[0] += "<h2>Subheading</h2><blockquote>Quotation</blockquote>"
    markups = [f"<article>{article}</article>" for article in articles]
    markups += [markups[0]] * 20 + [
        f"{markups[0]}<div>Visitor {number}</div>" for number in range(2)
    ]
    assert collect_main_texts(spark, markups) == list(
        map(article_element_text, markups)
    )


def test_wrapper_size_is_bounded_with_random_ids_and_block_order(spark, monkeypatch):
    def make_page(number):
        rng = random.Random(number)
        blocks = [
            (rng.choice(["p", "p", "h2", "pre"]), f"Block {n} of {number}")
            for n in range(rng.randint(1, 20))
        ]
        body = "".join(
            f"<{tag} id={''.join(rng.choices('bcdfgklmn', k=9))}>{text}</{tag}>"
            for tag, text in blocks
        )
        host = "few" if number < 200 else "many"
        markup = (
            f"<div class=a>{host}</div><div class=b>{body}<p>Please subscribe</div>"
        )
        return (number, f"https://{host}/", markup), (
            number,
            " ".join(text for _, text in blocks),
        )

    rows, expected = zip(*map(make_page, range(2000)), strict=True)
    monkeypatch.setattr(main_text, "FAN_IN", 3)
    monkeypatch.setattr(main_text, "PAGES_PER_BRANCH", 200)
    pages_df = create_small_dataframe(spark, rows, SCHEMAS["pages"])
    wrappers_df = infer_wrappers(pages_df)
    expressions = {
        host: Wrapper.from_json(wrapper_json).expression
        for host, wrapper_json in wrappers_df.collect()
    }
    assert (expressions["few"].pages, expressions["many"].pages) == (200, 1800)
    assert len(expressions["many"].walk()) == len(expressions["few"].walk()) < 20
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df, keep=["page_id"]).collect(), expected
    )


@pytest.mark.parametrize(
    ("count", "menus", "shared"),
    [(6, 1200, True), (60, 40, False)],
    ids=["long", "varied"],
)
def test_inference_uses_every_page_of_host_with_high_cardinality_class_names(
    spark, monkeypatch, count, menus, shared
):
    def make_page(number):
        rng = random.Random(0 if shared else number)
        menu = "".join(
            f"<div class={''.join(rng.choices('bcdfgklmn', k=12))}>Go</div>"
            for _ in range(menus)
        )
        article_div = f"<div><h1>Title {number}</h1><p>{articles[number]}</p><p>Please subscribe</p></div>"
        return (
            number,
            f"https://site.example/{number}",
            f"<nav>{menu}</nav>{article_div}",
        )

    articles = [" ".join(generate_prose(number, 40).split()) for number in range(count)]
    pages_df = create_small_dataframe(
        spark, list(map(make_page, range(count))), SCHEMAS["pages"]
    )
    expected = [
        (number, f"Title {number} {article}") for number, article in enumerate(articles)
    ]
    assert_same_rows(extract_main_text(pages_df, keep=["page_id"]).collect(), expected)

    wrapper_rows = infer_wrappers(pages_df.coalesce(1)).collect()
    assert_same_rows(infer_wrappers(pages_df.repartition(3)).collect(), wrapper_rows)
    expression = Wrapper.from_json(wrapper_rows[0].wrapper).expression
    assert expression.pages == count and len(expression.body[0].body) == (
        menus if shared else 1
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    unknown_host_df = create_small_dataframe(
        spark, [(-1, "https://unknown.example/", make_page(0)[2])], SCHEMAS["pages"]
    )
    wrappers_df = create_small_dataframe(
        spark, wrapper_rows, "host string, wrapper string"
    )
    texts_df = extract_main_text(
        pages_df.union(unknown_host_df), wrappers_df, keep=["page_id"]
    )
    assert_same_rows(
        texts_df.collect(), [*expected, (-1, f"{expected[0][1]} Please subscribe")]
    )


def test_aligns_long_sequences_with_few_distinct_tags():
    tags = random.Random(0).choices(["div", "section", "pre", "h2", "h3", "h4"], k=600)
    blocks = "".join(f"<{tag}>x</{tag}>" for tag in tags)
    ungrouped_terms = [
        term
        for term in expression_of(blocks).body
        if not term.key.startswith(GROUP_PREFIX)
    ]
    left, right = (
        Term.unflattened(Term("page.", body).flattened())
        for body in (ungrouped_terms, [Term("h1."), *ungrouped_terms])
    )
    assert [term.optional for term in generalise(left, right).body] == [True] + [
        False
    ] * len(ungrouped_terms)


def test_sample_pages_match_brute_force(spark, sample):
    texts = [(page, article_element_text(page["html"])) for page in sample["pages"]]
    expected = [(page["page_id"], page["url"], text, len(text)) for page, text in texts]
    assert_same_rows(queries.page_texts(spark, sample.folder).collect(), expected)


def test_edge_case_pages(spark):
    cases = [*SINGLE_PAGE_CASES.items(), (None, ""), ("", "")] * 2
    rows = [
        (n % 5 or None, [None, "", "no url"][n % 3], markup)
        for n, (markup, _) in enumerate(cases)
    ]
    pages_df = create_small_dataframe(spark, rows, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS host", "2 AS wrapper", "3 AS Text"
    )
    expected = [(*row[:2], 1, text) for row, (_, text) in zip(rows, cases, strict=True)]
    assert_same_rows(
        extract_main_text(pages_df, keep=["page_id", "url", "host", "Text"]).collect(),
        expected,
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()

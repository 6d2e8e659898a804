"""Tests for main text extraction on synthetic pages with known article text."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedbook.llm import jobs
from deedbook.llm.html_tokens import LINK_TEXT, TEXT, parse_page
from deedbook.llm.main_text import (
    PRIORS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    sample_pages,
)
from tests.llm import corpora
from tests.llm.corpora import create_df, generate_text

LABELLED_SCHEMA = "html string, main_text string"

CASES = {
    None: "",
    "": "",
    f"bare  text &#{'9' * 5000};": "bare text \ufffd",
    "<nav><a href=/>Home</a></nav><footer>All ours</footer>": "",
    "<title>T</title><script>a = '<p>x</p>'</script><style>p {}</style><p>a &amp; b&#33; &lt;p&gt;": "a & b! <p>",
    "<article><h1>One</h1><p>un<b>bro</b>ken<br>line\n\t two<p>x < y<!-- <p>no --></article>": (
        "One\n\nunbroken line two\n\nx < y"
    ),
    "<ARTICLE><P title='a > b'>First</P><div class='top-ad'><p>Buy it now</div><p>Last</ARTICLE>": "First\n\nLast",
    "<article><p class=notice>We bake cookies<p>Body <button>Share</button>text<form>Your name</form></article>": (
        "Body text"
    ),
    f"<article><p>Short</p></article><section id=comments><article><p>{generate_text(1, 90)}</article></section>": "Short",
    f"<div><p>{generate_text(2, 30)}</p></div><main><ul><li>a<li>b</ul><table><td>c<td>d</table></main>": "a\n\nb\n\nc\n\nd",
    "<form><div class='has-sidebar'><article><h1>T</h1><p>a<p>b</article><p hidden>c</div></form>": "T\n\na\n\nb",
    f"<div><h2 id=social-policy>Policy</h2><p>{'word ' * 40}</div>"
    + "<article><a>Read on</a></article>" * 3: (f"Policy\n\n{'word ' * 39}word"),
    "<article><b><p>Bold</b> and plain</p></article>": "Bold and plain",
    "<article><p>Cut off in a <a href='x": "Cut off in a",
    f"<p>&#{'0' * 5000}65; &#000000000; &#x{'0' * 5000}42;": "A \ufffd B",
    "<article class=has-ads><p>One<div id=div-gpt-ad-300x250>Buy now</div><p>Two</article>": "One\n\nTwo",
    "<div class=ad>Nothing but an advert</div>": "",
    "<article><p>Body</article><div class=comments><h3>Comments</h3><p>Cut off in a long comment": "Body",
}

# Articles in or around markup that resembles boilerplate but holds real content.
BOILERPLATE_LOOKALIKES = {
    "<article class='post comments-open'><p>One two<p>Three</article>": "One two\n\nThree",
    "<div class='layout sidebar-right'><article><h2>Title</h2><p>Body</article></div>": "Title\n\nBody",
    "<div class='layout sidebar-right'><h2>Title</h2><p>Body</div>": "Title\n\nBody",
    "<nav><a href=/>Home</a><article><p>One two<p>Three</article>": "One two\n\nThree",
    "<p>Our share is <span class=market-share>42 percent</span> this year.": "Our share is 42 percent this year.",
    "<article><p>One<section id=related-work><h2>Two</h2><p>Three</section></article>": "One\n\nTwo\n\nThree",
    "<article><table><tr class=header><th>Year<tr><td>2020</table></article>": "Year\n\n2020",
    "<article><pre>x = 1 <span class=hljs-comment># one</span></pre></article>": "x = 1 # one",
    "<div class=post><header><h1>A long title</h1></header><p>Its short body</div>": "A long title\n\nIts short body",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>": "Title\n\nBody",
}


def generate_non_semantic_page(seed):
    """Return the HTML and article text of a page that uses only non-semantic containers."""
    rng = random.Random(seed)

    def generate_line(n_words):
        return " ".join(generate_text(rng.randrange(10**6), n_words).split())

    def generate_link_list():
        return (
            "<div><ul>"
            + "".join(f"<li><a href='#'>{generate_line(3)}</a></li>" for _ in range(6))
            + "</ul></div>"
        )

    blocks = [
        generate_line(6),
        *(generate_line(rng.randint(2, 60)) for _ in range(rng.randint(2, 8))),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    page = f"<body>{generate_link_list()}<div><div>{generate_line(9)}</div></div><div>{article}</div>{generate_link_list()}<div>{generate_line(9)}</div></body>"
    return page, "\n\n".join(blocks)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for start in range(len(scores))
        for stop in range(start, len(scores) + 1)
    ]
    assert sum(scores[index] for index in find_max_subarray(scores)) == max(
        sums, default=0
    )


def test_max_subarray_returns_first_range_on_ties():
    assert find_max_subarray([2, -5, 1, 1, -5, 2]) == range(1)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<div>",
        "</div>",
        "<article>x",
        "<p class=ad>",
        "&#",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    assert len(parse_page(piece * 30_000).tokens) <= 90_000


@pytest.mark.scenario
def test_extracts_text_from_edge_case_and_malformed_pages(spark):
    long_article = [" ".join(generate_text(seed, 50).split()) for seed in range(3000)]
    cases = [
        *CASES.items(),
        (f"<article><p>{'<p>'.join(long_article)}", "\n\n".join(long_article)),
        ("", ""),
    ]
    cases += BOILERPLATE_LOOKALIKES.items()
    pages_df = corpora.with_clashing_columns(
        create_df(spark, cases, "html string, text string")
    )
    for train_df in (
        pages_df,
        spark.read.parquet(f"{corpora.get_sample_folder('sf0.01')}/pages.parquet"),
        pages_df.limit(0),
    ):
        weights = fit_weights(label_by_markup(sample_pages(train_df)))
        assert [row.text for row in extract_main_text(pages_df, weights).collect()] == [
            text for _, text in cases
        ]
    assert extract_main_text(pages_df.limit(0), weights).count() == 0


@pytest.mark.scenario
def test_fitted_weights_outperform_priors_on_held_out_pages(spark):
    pages = [generate_non_semantic_page(seed) for seed in range(160)]
    train_df = create_df(spark, pages[:60], LABELLED_SCHEMA)
    test_df = create_df(spark, pages[60:], LABELLED_SCHEMA)
    fitted_weights = fit_weights(train_df)
    prior_weights = fit_weights(train_df.limit(0))
    correct_counts = [
        extract_main_text(test_df, weights).filter("text = main_text").count()
        for weights in (fitted_weights, prior_weights)
    ]
    assert correct_counts[0] >= 98 and correct_counts[0] > correct_counts[1]
    page = parse_page(pages[0][0])
    assert [score > 0 for score in fitted_weights.scores(page)] == [
        token.kind in (TEXT, LINK_TEXT) for token in page.tokens
    ]


@pytest.mark.scenario
def test_job_needs_fitted_weights_and_max_subarray_for_non_semantic_pages(
    spark, tmp_path
):
    layouts = [
        "<div class=kopf>{0}</div><div><div>{1}</div></div>{article}<div class=leserbriefe><p>{2}<p>{3}</div>",
        "<table><tr><td><a>{0}</a><td>{1}</table><div class=rahmen>{article}<div class=reklame><p>{2}</div></div>",
        "<div id=marge><h2>{0}</h2><p>{2}</div>{article}<div><div>{1}</div></div><ul class=avis><li>{3}</ul>",
    ]
    pages, expected = [], {}
    for seed in range(240):
        tag = "article" if seed < 150 else "div"
        blocks = generate_non_semantic_page(seed)[1].split("\n\n")
        article = f"<{tag}><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</{tag}>"
        boilerplate = (
            generate_text(seed + 1000 * n_words, n_words) for n_words in (3, 2, 40, 90)
        )
        pages.append(
            (seed, None, layouts[seed % 3].format(*boilerplate, article=article))
        )
        expected[seed] = "\n\n".join(blocks)
    pages_df = create_df(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, str(tmp_path)).collect()
    } == expected

    # Without a penalty on tags, the maximum subarray spans the whole page.
    fitted_weights = fit_weights(label_by_markup(pages_df))
    for weights in (
        PRIORS,
        fitted_weights._replace(kinds=dict.fromkeys(fitted_weights.kinds, 1.0)),
    ):
        extracted = extract_main_text(
            pages_df.filter("page_id >= 150"), weights
        ).collect()
        assert not any(row.text == expected[row.page_id] for row in extracted)


@pytest.mark.scenario
def test_learns_to_exclude_navigation_inside_articles(spark):
    page = "<article><h1><a>Title</a></h1><p>Body</p><ul><li><a>Older</a><li><a>Newer</a></ul></article>"
    pages_df = create_df(spark, [(page,)] * 30, "html string")
    assert (
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))).first().text
        == "Title\n\nBody"
    )


@pytest.mark.scenario
def test_job_extracts_all_sample_articles_with_small_training_set(spark):
    expected = []
    for page_id, url, page in corpora.read_sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.01"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        jobs.page_texts(spark, corpora.get_sample_folder("sf0.01"), 25).collect()
    ) == sorted(expected)

"""Extract the main text of web pages using maximum subsequence segmentation.

Words score positive and tags negative, so the article is the token span with the highest total, found in one linear
scan (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009). The
weights are learned from labeled pages. If a token kind occurs in the article with probability ``p``, each of its words
scores ``p`` and a tag scores ``log p``, so paragraph tags get a small penalty and layout tags a large one.

Weights for the tags and class keywords of enclosing elements are learned the same way. A label that rarely encloses
article text scales word scores down, possibly to zero. Zero-weight words are dropped even inside the best span.

Whether a token is inside the element marked up as the article is never used as a training feature, so pages with
article markup can supply training labels. During extraction, that markup adjusts the probabilities by a fixed factor.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from deedbook.llm.html_tokens import (
    BLOCK_TAGS,
    BOILERPLATE_KEYWORDS,
    GAP,
    HEADING_TAGS,
    LINK_TEXT,
    TEXT,
    Page,
    Token,
    is_block_boundary,
    parse_page,
)
from deedbook.llm.words import map_text_batches
from deedbook.operators.lineage import materialize

INLINE = "#inline"
_CONTENT_TAGS = ("article", "main")
_KIND_PRIORS = {
    **dict.fromkeys([*BLOCK_TAGS, LINK_TEXT], 0.2),
    **dict.fromkeys(["a", "li", "td"], 0.6),
    **dict.fromkeys(
        [
            TEXT,
            INLINE,
            GAP,
            *HEADING_TAGS,
            "blockquote",
            "br",
            "dd",
            "dt",
            "figcaption",
            "p",
            "pre",
        ],
        0.9,
    ),
}

# Label probabilities: the default for unseen labels, where down-weighting starts, and where word scores reach zero.
_NEUTRAL, _SUSPECT, _FURNITURE = 0.7, 0.5, 0.15
# Scale factors for a tag's ``1 - p`` inside the marked article, and for any token's ``p`` outside it.
_DOUBT_INSIDE, _CHANCE_OUTSIDE = 0.15, 0.02


class Weights(NamedTuple):
    """Probabilities of being article content, by token kind and by the label of an enclosing element."""

    kinds: Mapping[str, float]
    labels: Mapping[str, float]

    def worth(self, page: Page) -> list[float]:
        """Return the word score multiplier, between 0 and 1, for each region of the page."""
        multipliers = [1.0]
        for region in page.regions[1:]:
            prob = min(self.labels.get(label, _NEUTRAL) for label in region.labels)
            multipliers.append(
                min(
                    multipliers[region.parent],
                    max(prob - _FURNITURE, 0) / (_SUSPECT - _FURNITURE),
                )
            )
        return multipliers

    def scores(self, page: Page) -> Iterator[float]:
        """Yield the score of each token in the page."""
        multipliers = self.worth(page)
        for position, token in enumerate(page.tokens):
            is_marked = position in page.marked
            prob = self.kinds[_get_token_kind(token)]
            if page.marked and not is_marked:
                prob *= _CHANCE_OUTSIDE
            if token.kind in (TEXT, LINK_TEXT):
                yield prob * multipliers[token.region] * token.words
            else:
                yield math.log(
                    1 - (1 - prob) * _DOUBT_INSIDE * multipliers[token.region]
                    if is_marked
                    else prob
                )


# Default weights before fitting on any labeled pages.
PRIORS = Weights(_KIND_PRIORS, dict.fromkeys(BOILERPLATE_KEYWORDS, 0.02))


def extract_main_text(
    pages_df: DataFrame, weights: Weights, name: str = "text"
) -> DataFrame:
    """Add or replace the column ``name`` with the main text extracted from each page's full ``html``.

    Character references are decoded, and whitespace and ``<br>`` within a block collapse to one space. Blocks that
    overlap the highest-scoring span are trimmed and joined with a blank line. Ties go to the first span. Null pages
    and pages with no main text yield an empty string. Unclosed elements end with their parent or the page. Rows are
    processed independently, other columns are preserved, and empty input returns no rows.
    """
    extract_batch = partial(_map_pages, partial(_extract_page_text, weights))
    return pages_df.withColumn(
        name, map_text_batches("html", "string", lambda: extract_batch)
    )


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Derive training labels from markup: the ``html`` of pages with a marked article, and its text as ``main_text``.

    The text excludes elements labeled as boilerplate, as well as leading and trailing link-only blocks.
    """
    extract_batch = partial(_map_pages, _extract_marked_text)
    labeled_df = pages_df.select(
        "html",
        map_text_batches("html", "string", lambda: extract_batch).alias("main_text"),
    )
    return labeled_df.filter("main_text <> ''")


def sample_pages(pages_df: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Sample up to ``max_pages`` distinct ``html`` values for training. Sampling is hash-based and deterministic."""
    stride = max(pages_df.count() // max_pages, 1)
    candidates_df = pages_df.select("html").filter(
        pmod(xxhash64("html"), lit(stride)) == 0
    )
    sample_df = candidates_df.distinct().orderBy(xxhash64("html")).limit(max_pages)
    return sample_df.repartition(pages_df.sparkSession.sparkContext.defaultParallelism)


def fit_weights(
    labeled_df: DataFrame, prior_pages: int = 3, prior_tokens: int = 20
) -> Weights:
    """Fit the weights on pages with ``html`` and ``main_text`` columns. Empty input returns ``PRIORS``.

    Label probabilities are estimated first, counting each label once per page. Token kinds are then counted outside
    the regions classified as boilerplate. ``prior_pages`` and ``prior_tokens`` are the pseudocounts used to smooth
    the respective estimates toward the priors.
    """
    labeled_df = materialize(labeled_df.select("html", "main_text"))
    weights = PRIORS._replace(
        labels=_estimate(labeled_df, _label_votes, PRIORS.labels, prior_pages)
    )
    return weights._replace(
        kinds=_estimate(
            labeled_df, partial(_kind_votes, weights), PRIORS.kinds, prior_tokens
        )
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum subarray's range (Kadane's algorithm), or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, position + 1)
            best_sum = running_sum
    return best_span


def _map_pages(function: Callable[[Page], str], markups: pa.Array) -> list[str]:
    return [function(parse_page(markup)) for markup in markups.to_pylist()]


def _extract_page_text(weights: Weights, page: Page) -> str:
    best_span = find_max_subarray(weights.scores(page))
    blocks = _blocks(page, weights.worth(page))
    return "\n\n".join(
        text
        for text, span in blocks
        if span.start < best_span.stop and best_span.start < span.stop
    )


def _extract_marked_text(page: Page) -> str:
    blocks = [
        (text, span)
        for text, span in _blocks(page, PRIORS.worth(page))
        if span.stop - 1 in page.marked
    ]
    is_prose = [token.kind == TEXT and token.words > 0 for token in page.tokens]
    prose_indices = [
        idx
        for idx, (_, span) in enumerate(blocks)
        if any(is_prose[span.start : span.stop])
    ]
    return (
        "\n\n".join(
            text for text, _ in blocks[prose_indices[0] : prose_indices[-1] + 1]
        )
        if prose_indices
        else ""
    )


def _get_token_kind(token: Token) -> str:
    name = token.kind.lstrip("/")
    return "div" if name in _CONTENT_TAGS else name if name in _KIND_PRIORS else INLINE


def _blocks(page: Page, multipliers: list[float]) -> Iterator[tuple[str, range]]:
    """Yield the text and token range of each non-empty block, ignoring words in regions with a zero multiplier."""
    bounds = [
        0,
        *(
            position
            for position, token in enumerate(page.tokens)
            if is_block_boundary(token)
        ),
        len(page.tokens),
    ]
    for start, stop in pairwise(bounds):
        if words := "".join(
            token.text for token in page.tokens[start:stop] if multipliers[token.region]
        ).split():
            yield " ".join(words), range(start, stop)


def _estimate(
    labeled_df: DataFrame,
    vote_fn: Callable,
    priors: Mapping[str, float],
    pseudocount: int,
) -> dict[str, float]:
    """Estimate each feature's probability of being article content, smoothed toward its prior."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positives, totals = Counter(), Counter()
        for batch in batches:
            for markup, main_text in zip(batch["html"], batch["main_text"]):
                page = parse_page(markup.as_py() or "")
                for feature, is_article, weight in vote_fn(
                    page, _compute_content_mask(page, main_text.as_py() or "")
                ):
                    positives[feature] += float(is_article * weight)
                    totals[feature] += float(weight)
        if totals:
            yield pa.record_batch(
                [[*totals], [*positives.values()], [*totals.values()]],
                ["feature", "ayes", "votes"],
            )

    feature_counts = (
        labeled_df.mapInArrow(
            count_features, "feature string, ayes double, votes double"
        )
        .groupBy("feature")
        .sum()
        .collect()
    )
    return dict(priors) | {
        feature: round(
            (positives + priors.get(feature, _NEUTRAL) * pseudocount)
            / (totals + pseudocount),
            12,
        )
        for feature, positives, totals in feature_counts
    }


def _compute_content_mask(page: Page, main_text: str) -> list[bool]:
    """Return a per-token mask that is true for the words of ``main_text`` and the tags between them."""
    target_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = list(_blocks(page, [1] * len(page.regions)))
    is_content = [False] * len(page.tokens)
    # A title may also appear in a menu, so align ``main_text`` to the run where its blocks are clustered.
    best_run = find_max_subarray(
        len(text) if text in target_lines else -1 - math.log(len(text))
        for text, _ in blocks
    )
    if spans := [
        span
        for text, span in blocks[best_run.start : best_run.stop]
        if text in target_lines
    ]:
        for position in range(
            spans[0].start, min(spans[-1].stop + 1, len(page.tokens))
        ):
            is_content[position] = not page.tokens[position].words
    for span in spans:
        is_content[span.start : span.stop] = [True] * len(span)
    return is_content


def _label_votes(page: Page, is_content: list[bool]) -> Iterator[tuple[str, bool, int]]:
    """Yield one observation per label that encloses text, positive if it encloses any article text."""
    text_regions = [
        (token.region, is_article)
        for token, is_article in zip(page.tokens, is_content)
        if token.words
    ]
    article_labels = _get_enclosing_labels(
        page, (region for region, is_article in text_regions if is_article)
    )
    for label in _get_enclosing_labels(page, (region for region, _ in text_regions)):
        yield label, label in article_labels, 1


def _get_enclosing_labels(page: Page, regions: Iterable[int]) -> set[str]:
    visited = set()
    for region in regions:
        while region not in visited:
            visited.add(region)
            region = page.regions[region].parent
    return {label for region in visited for label in page.regions[region].labels}


def _kind_votes(
    weights: Weights, page: Page, is_content: list[bool]
) -> Iterator[tuple[str, bool, int]]:
    multipliers = weights.worth(page)
    for token, is_article in zip(page.tokens, is_content):
        if multipliers[token.region] and token.kind.lstrip("/") not in _CONTENT_TAGS:
            yield _get_token_kind(token), is_article, (
                token.words if token.kind in (TEXT, LINK_TEXT) else 1
            )

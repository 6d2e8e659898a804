"""Single-pass HTML tokenizer that splits a page into tags and text runs and tolerates malformed markup.

Only content that is never rendered as page text is dropped: scripts, styles, controls and hidden elements. For other
elements, tag names and class keywords are recorded as *labels* for downstream scoring.
"""

import html
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

# Element categories from the HTML standard.
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = set("b big code em font i s small strike strong tt u".split())
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Open elements that each start tag closes implicitly. In addition, any block tag closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Controls and graphics, whose contents are not page text.
NON_TEXT_TAGS = {"button", "select", "svg", "template"}
# Elements whose class, id and role describe a page region rather than text styling.
REGION_TAGS = set(
    """article aside center details dialog div dl fieldset figure footer form header menu nav ol p section table
    ul""".split()
)

# Tag names and class keywords that indicate boilerplate. Ad keywords apply regardless of the rest of the class name,
# aside keywords indicate other articles or comments, and the rest can also appear on whole-page wrappers.
AD_KEYWORDS = set("ad ads advert advertisement advertising adverts sponsored".split())
ASIDE_KEYWORDS = AD_KEYWORDS | set(
    "aside comment comments complementary contentinfo disqus footer promo related replies sponsor".split()
)
BOILERPLATE_KEYWORDS = ASIDE_KEYWORDS | set(
    """banner breadcrumb breadcrumbs consent cookie cookies dialog form gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup share sharing sidebar social subscribe toolbar topbar
    widget""".split()
)
# Keywords that describe the position or contents of boilerplate, as in "top-ad" and "related-posts".
LAYOUT_KEYWORDS = set(
    """area article articles bar block body bottom box buttons col column container content entry global inline inner
    item items left links list main mobile outer page panel post posts primary reader right secondary section side
    signup site slot stories text top unit user wrap wrapper""".split()
)
# A class such as "has-ads" or "tag-advertising" describes the content and not the element.
MODIFIER_KEYWORDS = {"category", "free", "has", "no", "tag", "with", "without"}
CONTENT_KEYWORDS = {"article", "entry", "post", "story"}

TEXT, LINK_TEXT, GAP = "#text", "#link", "#gap"
# Suffix for labels whose keyword may be a false positive, as in "comments-open".
AMBIGUOUS_MARKER = "?"

# Ranks of main-content candidates. An element that contains an h1 gets the _TITLED bonus.
_MAIN, _ARTICLE, _TITLED = 1, 2, 2

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, a ``TEXT`` or ``LINK_TEXT`` run, or a ``GAP`` placeholder for a hidden block."""

    kind: str
    region: int
    text: str = ""
    words: int = 0


class Region(NamedTuple):
    """A labeled element and the index of its nearest labeled ancestor. Region 0 is the whole page."""

    parent: int
    labels: list[str]


class Page(NamedTuple):
    """A parsed page: its tokens, its regions and the token range of the element marked up as the article, if any."""

    tokens: list[Token]
    regions: list[Region]
    marked: range


class _Element(NamedTuple):
    name: str
    start: int
    is_hidden: bool
    is_aside: bool
    is_content: bool
    claim: int
    region: int
    # Counts of h1 elements, headings of any level and paragraphs seen before this element.
    landmarks: tuple[int, int, int]


def parse_page(markup: str) -> Page:
    """Tokenize an HTML page of any length in linear time."""
    parser, position = _PageParser(), 0
    while tag := _MARKUP.search(markup, position):
        parser.add_text(markup[position : tag.start()])
        position = tag.end()
        is_end_tag = tag[1]
        name = (tag[2] or "").lower()
        attributes = tag[3]
        if is_end_tag:
            parser.end_tag(name)
        elif name in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(markup, position).end()
        elif name:
            parser.start_tag(name, attributes)
    parser.add_text(markup[position:])
    return parser.finish()


def is_block_boundary(token: Token) -> bool:
    """Return whether the token separates two blocks of text."""
    return token.kind == GAP or token.kind.lstrip("/") in BLOCK_TAGS


class _PageParser:
    """Tracks the stack of open elements to assign labels, drop hidden elements and locate the marked article."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._regions = [Region(0, [])]
        self._open = [_Element("", 0, False, False, False, 0, 0, (0, 0, 0))]
        self._open_blocks: list[str] = []
        self._depths: Counter[str] = Counter()
        self._seen: Counter[str] = Counter()
        self._claims: list[tuple[int, range, int]] = []
        self._titled_paragraphs: dict[int, int] = {}

    def add_text(self, raw: str) -> None:
        if raw:
            text, kind = html.unescape(_LONG_CHAR_REF.sub(r"&#\1", raw)), (
                LINK_TEXT if self._depths["a"] else TEXT
            )
            self._tokens.append(
                Token(kind, self._open[-1].region, text, len(text.split()))
            )

    def start_tag(self, name: str, attributes: str) -> None:
        # Ignore links inside an h1: a title that links to its own page is not navigation.
        if name == "a" and self._depths["h1"]:
            return
        implicitly_closed = (
            ("p", *IMPLIED_END_TAGS.get(name, ())) if name in BLOCK_TAGS else ()
        )
        while self._open_blocks and self._open_blocks[-1] in implicitly_closed:
            self.end_tag(self._open_blocks[-1])
        is_hidden, rank, labels = _classify_start_tag(name, attributes)
        is_empty = (
            name in VOID_TAGS
            or attributes.endswith("/")
            and name not in BLOCK_TAGS
            and name != "a"
        )
        # Keep visible formatting tags off the stack: they are often misnested, and closing one must not close a block.
        if not is_empty and (is_hidden or name not in FORMATTING_TAGS):
            parent = self._open[-1]
            is_aside = parent.is_aside or not ASIDE_KEYWORDS.isdisjoint(labels)
            is_content = (
                parent.is_content or rank > 0 or not CONTENT_KEYWORDS.isdisjoint(labels)
            )
            region = len(self._regions) if labels else parent.region
            if labels:
                self._regions.append(Region(parent.region, labels))
            element = _Element(
                name,
                len(self._tokens),
                is_hidden,
                is_aside,
                is_content,
                rank,
                region,
                self._landmarks,
            )
            self._open.append(element)
            self._depths[name] += 1
            self._seen[name] += 1
            self._seen["heading"] += name in HEADING_TAGS
            if name in BLOCK_TAGS:
                self._open_blocks.append(name)
        self._tokens.append(
            Token(name, self._open[-1].region, " " if name == "br" else "")
        )

    def end_tag(self, name: str) -> None:
        if self._depths[name]:
            while self._close_innermost(name) != name:
                pass
        elif name in BLOCK_TAGS:
            self._tokens.append(Token(f"/{name}", self._open[-1].region))

    def finish(self) -> Page:
        while len(self._open) > 1:
            self._close_innermost()
        for region, n_paragraphs in self._titled_paragraphs.items():
            if n_paragraphs == self._seen["p"]:
                self._doubt(region)
        offsets = [
            0,
            *accumulate(token.words * (token.kind == TEXT) for token in self._tokens),
        ]
        candidates = [
            (rank, offsets[span.stop] - offsets[span.start], span, region)
            for rank, span, region in self._claims
        ]
        # Multiple articles without an h1 are either a teaser list or must be disambiguated by the downstream scan.
        ambiguous_rank = (
            _ARTICLE if sum(rank == _ARTICLE for rank, *_ in candidates) > 1 else None
        )
        candidates = [
            candidate
            for candidate in candidates
            if candidate[0] != ambiguous_rank and candidate[1]
        ]
        *_, article_span, region = max(
            candidates, key=lambda candidate: candidate[:2], default=(range(0), 0)
        )
        while region:
            self._doubt(region)
            region = self._regions[region].parent
        return Page(self._tokens, self._regions, article_span)

    def _close_innermost(self, end_tag: str | None = None) -> str:
        element = self._open.pop()
        self._depths[element.name] -= 1
        if element.name in BLOCK_TAGS:
            self._open_blocks.pop()
        if element.is_hidden:
            self._tokens[element.start :] = (
                [Token(GAP, self._open[-1].region)]
                if element.name in BLOCK_TAGS
                else []
            )
            while self._claims and self._claims[-1][1].start > element.start:
                self._claims.pop()
            return element.name
        n_titles, n_headings, n_paragraphs = (
            end - start for end, start in zip(self._landmarks, element.landmarks)
        )
        if element.region != self._open[-1].region:
            is_article_header = (
                n_headings
                and "header" in self._regions[element.region].labels
                and element.is_content
            )
            has_unclosed_content = end_tag != element.name and (
                n_titles if element.is_aside else n_headings or n_paragraphs
            )
            if (
                is_article_header
                or has_unclosed_content
                or n_titles
                and n_paragraphs > 1
            ):
                self._doubt(element.region)
            elif n_headings and n_paragraphs and not element.is_aside:
                self._titled_paragraphs[element.region] = n_paragraphs
        if element.claim and (n_titles or not element.is_aside):
            rank = 0 if element.is_aside else element.claim + _TITLED * bool(n_titles)
            self._claims.append(
                (rank, range(element.start + 1, len(self._tokens)), element.region)
            )
        self._tokens.append(Token(f"/{element.name}", element.region))
        return element.name

    def _doubt(self, region: int) -> None:
        """Mark the region's boilerplate labels as ambiguous.

        Apparent boilerplate that contains the article, its title or all paragraphs is a wrapper or an unclosed element.
        """
        labels = self._regions[region].labels
        labels[:] = [
            label + AMBIGUOUS_MARKER if label in BOILERPLATE_KEYWORDS else label
            for label in labels
        ]

    @property
    def _landmarks(self) -> tuple[int, int, int]:
        return self._seen["h1"], self._seen["heading"], self._seen["p"]


def _classify_start_tag(name: str, attributes: str) -> tuple[bool, int, list[str]]:
    """Return whether the element is hidden, its rank as a main-content candidate, and its labels."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_article = (
        "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articleBody"
    )
    rank = _ARTICLE if is_article else _MAIN * ("main" in (name, attrs.get("role")))
    labels = [name] if name in BOILERPLATE_KEYWORDS else []
    if attrs and name in REGION_TAGS:
        for label in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {part.lower() for part in _NAME_PART.findall(label)}
            is_ad = words & AD_KEYWORDS and not words & MODIFIER_KEYWORDS
            suffix = (
                ""
                if is_ad or not words - BOILERPLATE_KEYWORDS - LAYOUT_KEYWORDS
                else AMBIGUOUS_MARKER
            )
            labels += [word + suffix for word in words & BOILERPLATE_KEYWORDS] or words
    is_hidden = (
        name in NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return is_hidden, rank, labels

"""Heuristics that distinguish page boilerplate, such as menus and adverts, from the main content.

Only elements that the HTML standard marks as non-content are excluded outright. A name is just a
signal: it lowers a block's score, but the block can still be selected or kept for its paragraphs.
"""

import re
from collections.abc import Callable, Iterable
from itertools import pairwise

from threadlens.llm.page_tree import HEADINGS, Element, TextRun, split_identifier

PAGE_TAGS = frozenset({"body", "html"})
# Boilerplate signal for reader comments, which resemble an article and may be much longer than it.
DISCUSSION = "<discussion>"

# Elements that render no prose, and elements that surround an article without being part of it.
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas head iframe noscript object script select style svg template textarea
    title video""".split()
)
_PERIPHERAL_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords common in the names of boilerplate elements, as whole words or within compound names.
_BOILERPLATE_PATTERN = re.compile(
    """^(ads? | alert | complementary | consent | contentinfo | copyright | gdpr | header | login
    | masthead | modal | navbar | navigation | newsletter | notice | pager | pagination | popup
    | promo | recommended | related | share | sharing | signup | social | subscribe | toolbar
    | topbar)$ | ^ad(box|slot|unit) | advert | banner | breadcrumb | cookie | footer | menu | nav$
    | sidebar | sponsor | widget""",
    re.VERBOSE,
)
_DISCUSSION_PATTERN = re.compile(
    "[ck]omm?ent(?!ary|ator) | ^repl(y|ies)$ | disqus", re.VERBOSE
)
# Names that indicate boilerplate outside an article, but an ordinary section inside one.
_NON_ARTICLE_NAMES = frozenset("discussion feedback foot responses side".split())
_ARTICLE_NAMES = frozenset("article content entry post story".split())
# Headings that introduce boilerplate.
_COMMENT_HEADING_PATTERN = re.compile(
    r"""[\W\d]* ( (readers?'?\s+)? (comments? | replies) | leave\s+a\s+(comment | reply)
    | related\s+(articles | posts | stories) | (?P<brief>advertisement) ) [\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)


def find_non_content(elements: list[Element]) -> set[Element]:
    """Return elements that are hidden, non-prose, or in a peripheral element without ``main``."""
    wrappers = with_ancestors(
        e for e in elements if e.tag in PAGE_TAGS or e.tag == "main"
    )
    peripheral = {e for e in elements if e.tag in _PERIPHERAL_TAGS} - wrappers
    return select_subtrees(
        elements, lambda e: e in peripheral or e.is_hidden or e.tag in _NON_CONTENT_TAGS
    )


def find_boilerplate_candidates(
    elements: list[Element], runs: list[TextRun]
) -> dict[Element, set[str]]:
    """Map each likely boilerplate block to the names or other signals that flagged it."""
    headings = {run.element: run.text for run in runs if run.element.tag in HEADINGS}
    first_child = {
        parent: child for parent, child in pairwise(elements) if child.parent is parent
    }
    candidates = {}
    for element in elements:
        if element.block is element and element.tag not in PAGE_TAGS:
            heading = headings.get(element) or headings.get(
                first_child.get(element), ""
            )
            if signals := _boilerplate_signals(element, heading):
                candidates[element] = signals

    headers = {e for e in candidates if e.tag == "header" or "header" in e.names}
    in_header = select_subtrees(elements, headers.__contains__)
    in_article = select_subtrees(
        elements, lambda e: _is_article(e) and e.parent not in in_header
    )
    for article_header in headers & with_ancestors(
        e for e in in_article if e.tag in HEADINGS
    ):
        del candidates[article_header]
    in_candidate = select_subtrees(elements, candidates.__contains__)
    titles = {e for e in in_article - in_candidate if e.tag == "h1"}
    for element in elements:
        if element.block is element and element not in in_article:
            if names := element.names & _NON_ARTICLE_NAMES:
                candidates.setdefault(element, set()).update(names)
    for element in _find_comment_section(
        elements, headings, first_child
    ) | _find_secondary_articles(elements, titles):
        candidates.setdefault(element, set()).add(DISCUSSION)
    return candidates


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def select_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _boilerplate_signals(block: Element, heading: str) -> set[str]:
    """Return the tag and labels that indicate boilerplate, unless a label indicates an article."""
    signals = {f"<{block.tag}>"} if block.tag in ("form", "header") else set()
    for label in block.labels:
        words = split_identifier(label)
        is_discussion = any(map(_DISCUSSION_PATTERN.search, words))
        neutral_words = [
            w
            for w in words
            if not (_BOILERPLATE_PATTERN.search(w) or _DISCUSSION_PATTERN.search(w))
        ]
        if len(neutral_words) == len(words):
            if label in _ARTICLE_NAMES:
                return set()
            continue
        # An id often describes a section's topic so that it can serve as a link anchor.
        is_topic = words <= split_identifier(heading) or (
            block.tag == "section" and not is_discussion
        )
        if not (neutral_words and is_topic and label not in block.classes.split()):
            signals.add(DISCUSSION if is_discussion else label)
    return signals


def _is_article(element: Element) -> bool:
    has_article_name = element.tag not in PAGE_TAGS and not element.names.isdisjoint(
        _ARTICLE_NAMES
    )
    return has_article_name or element.tag == "article"


def _find_comment_section(
    elements: list[Element],
    headings: dict[Element, str],
    first_child: dict[Element, Element],
) -> set[Element]:
    """Find each heading like "3 Comments" (its parent, if a first child) and the blocks under it."""
    section_elements, active_heading_tags = set(), {}
    for element in elements:
        parent = element.parent
        if element.tag in HEADINGS and element.tag <= active_heading_tags.get(
            parent, ""
        ):
            del active_heading_tags[parent]
        if element.tag != "h1" and (
            match := _COMMENT_HEADING_PATTERN.fullmatch(headings.get(element, ""))
        ):
            section_elements.add(
                parent if first_child.get(parent) is element else element
            )
            if not match["brief"]:
                active_heading_tags.setdefault(parent, element.tag)
        if parent in active_heading_tags and element.block is element:
            section_elements.add(element)
    return section_elements


def _find_secondary_articles(
    elements: list[Element], titles: set[Element]
) -> set[Element]:
    """If a titled article exists, return those that do not continue it (comments or teasers)."""
    articles = {element for element in elements if element.tag == "article"}
    titled_keys = {
        (article.parent, article.classes)
        for article in articles & with_ancestors(titles)
    }
    return (
        {e for e in articles if (e.parent, e.classes) not in titled_keys}
        if titled_keys
        else set()
    )

"""Main text extraction from web pages by scoring paragraph containers."""

from collections import Counter
from collections.abc import Callable, Set
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadlens.llm.furniture import (
    DISCUSSION,
    PAGE_TAGS,
    with_ancestors,
    find_boilerplate_candidates,
    find_non_content,
    select_subtrees,
)
from threadlens.llm.page_tree import HEADINGS, Element, TextRun, parse_page
from threadlens.llm.tasks import map_texts, sanitize_text
from threadlens.operators.sizing import repartition_small_input

# Keywords commonly used to name a page's main content element.
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_CONTENT_TAGS = frozenset({"article", "main"})
# Block tags that are part of running text. Their scores go to the enclosing container.
_PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_ROW_TAGS = frozenset({"td", "th", "tr"})
_COMMAS = ",،、，"
_SCORE_WEIGHT_BY_DISTANCE = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_TAG_POINTS, _CONTENT_NAME_POINTS = 25, 5
_SIBLING_SCORE_RATIO = 0.2
_MOST_LINKS_IN_PROSE = 0.25
_MOST_LINKS_IN_BOX = 0.6
# Score multipliers for blocks that look like boilerplate, look like a comment section, or lie
# outside the single container that holds both the page title and body paragraphs.
_FURNITURE_WEIGHT = 0.1
_DISCUSSION_WEIGHT = 0.001
_UNTITLED_WEIGHT = 0.25
# Retry extraction below this length, and use the retry if it is longer by more than this factor.
_LITTLE_TEXT, _MANY_TIMES = 150, 2


class _Paragraph(NamedTuple):
    block: Element
    text: str
    linked: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and ``n_chars`` per row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined with a
    space. Malformed markup is parsed on a best-effort basis, at any depth. Null or empty HTML and
    boilerplate-only pages yield empty text. Duplicate rows are preserved, and no shuffle is needed.
    """
    input_df = repartition_small_input(
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            sanitize_text("html"),
        )
    )
    extracted = map_texts(
        input_df, _extract_batch, "page_id long, url string, text string", text="html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the text of the top-scoring container and its related siblings; ties go to the first.

    A paragraph scores one point, plus one per comma and up to three for its length. The score
    propagates to its ancestors, decaying with distance, and is scaled by one minus their link
    density. Blocks with boilerplate-like names are down-weighted. If the result is too short, the
    page is rescored without penalizing the names of the blocks around its top-scoring paragraphs.
    """
    page = Page(html)
    content = page.story()
    if _prose_length(content) < _LITTLE_TEXT and (
        ignored_names := page.names_around_most_text()
    ):
        fallback = page.story(ignored_names)
        content = (
            fallback
            if _prose_length(fallback) > _MANY_TIMES * _prose_length(content)
            else content
        )
    return " ".join(paragraph.text for paragraph in content)


class Page:
    """A parsed page's paragraphs and the per-element statistics used for scoring."""

    def __init__(self, html: str):
        elements, runs = parse_page(html)
        non_content = find_non_content(elements)
        self.elements = [element for element in elements if element not in non_content]
        self.paragraphs = _build_paragraphs(runs, non_content)
        self._suspects = find_boilerplate_candidates(self.elements, runs)
        self._containers = _containers(self.elements)
        self._length, link_lengths = self._totals(lambda p: len(p.text)), self._totals(
            lambda p: p.linked
        )
        self._density = {
            e: link_lengths[e] / length for e, length in self._length.items()
        }

    def weights(
        self, ignored_names: Set[str] = frozenset()
    ) -> dict[Element | None, float]:
        """Return each element's score multiplier. Nested boilerplate penalties compound."""
        weights = {None: 1.0}
        for element in self.elements:
            signals = self._suspects.get(element, ignored_names) - ignored_names
            penalty = _DISCUSSION_WEIGHT if DISCUSSION in signals else _FURNITURE_WEIGHT
            weights[element] = weights[element.parent] * (penalty if signals else 1)
        return weights

    def scores(self, weights: dict[Element | None, float]) -> dict[Element, float]:
        """Score each container that has a paragraph within five levels below it."""
        raw_scores = Counter()
        for block, text, _ in self.paragraphs:
            for container, decay in zip(
                self._containers[block], _SCORE_WEIGHT_BY_DISTANCE
            ):
                raw_scores[container] += _score_paragraph(text) * weights[block] * decay
        return {
            e: (score + _initial_score(e) * weights[e]) * (1 - self._density[e])
            for e, score in raw_scores.items()
        }

    def names_around_most_text(self) -> set[str]:
        """Return boilerplate signals on the container with the best direct score and its ancestors."""
        all_names = set().union(*self._suspects.values()) - {DISCUSSION}
        weights = self.weights(all_names)
        direct_scores = Counter()
        for block, text, link_length in self.paragraphs:
            score = (
                _score_paragraph(text) * weights[block] * (1 - link_length / len(text))
            )
            direct_scores[self._containers[block][0]] += score
        wrappers = with_ancestors(
            container for container, _ in direct_scores.most_common(1)
        )
        return all_names & set().union(*(self._suspects.get(e, ()) for e in wrappers))

    def story(self, ignored_names: Set[str] = frozenset()) -> list[_Paragraph]:
        """Return the non-boilerplate paragraphs of the top container and its related siblings."""
        weights = self.weights(ignored_names)
        link_density = self._density
        scores = self.scores(weights)
        titles = [block for block, *_ in self.paragraphs if block.tag == "h1"]
        top_candidate = self._winner(
            scores, [title for title in titles if weights[title] == 1]
        )
        if not scores.get(top_candidate):
            return []
        content_lengths = self._totals(
            lambda p: len(p.text) * (weights[p.block] >= weights[top_candidate])
        )
        article = _find_enclosing_article(top_candidate, content_lengths)
        min_score = _SIBLING_SCORE_RATIO * scores[top_candidate]
        title_ancestors = with_ancestors(
            title for title in titles if weights[title] >= weights[top_candidate]
        )
        preceding = set(self.elements[: self.elements.index(article)])
        candidate_subtree = select_subtrees(self.elements, {top_candidate}.__contains__)

        def is_related_sibling(sibling: Element) -> bool:
            """Check if a sibling is in the article, which may start at a separate title block."""
            is_similar = (sibling.tag, sibling.classes) == (
                article.tag,
                article.classes,
            )
            if (
                sibling in preceding
                and article in title_ancestors
                and not (is_similar and sibling in title_ancestors)
            ):
                return False
            if (
                sibling in preceding
                and sibling in title_ancestors
                and article.parent.tag not in PAGE_TAGS
            ):
                return link_density[sibling] < _MOST_LINKS_IN_PROSE
            if article.tag in _CONTENT_TAGS:
                return (
                    sibling.tag in (article.tag, "h1")
                    and link_density[sibling] < _MOST_LINKS_IN_PROSE
                )
            if sibling.tag in _PROSE_TAGS or (article.classes and is_similar):
                return link_density[sibling] < _MOST_LINKS_IN_PROSE
            # If the article has a title, exclude siblings with unrelated names, in any language.
            is_unrelated = sibling.names.isdisjoint(article.names | _CONTENT_NAMES)
            if article in title_ancestors and sibling.names and is_unrelated:
                return sibling.tag == article.tag == "section"
            return scores.get(sibling, 0) >= min_score

        def is_boilerplate(element: Element) -> bool:
            """Flag penalized blocks, unless inside the top candidate and still scoring enough."""
            is_exempt = (
                element in candidate_subtree and scores.get(element, 0) >= min_score
            )
            return weights[element] < weights[element.parent] and not is_exempt

        def is_menu(element: Element) -> bool:
            """Flag link-heavy containers and lists. A single link in an article counts as content."""
            if element.tag in _ROW_TAGS and article.tag in _CONTENT_TAGS:
                return False
            is_container = element.tag in ("ol", "ul") or element.tag not in _PROSE_TAGS
            return (is_container or article.parent is None) and link_density.get(
                element, 0
            ) > _MOST_LINKS_IN_BOX

        siblings = (
            e
            for e in self._length
            if e.parent is article.parent and not is_boilerplate(e)
        )
        selected = {top_candidate, article, *filter(is_related_sibling, siblings)}
        for element in self.elements:
            if (
                element.parent in selected
                and not is_menu(element)
                and not is_boilerplate(element)
            ):
                selected.add(element)
        return [
            paragraph for paragraph in self.paragraphs if paragraph.block in selected
        ]

    def _totals(self, metric: Callable[[_Paragraph], int]) -> Counter:
        """Sum a paragraph metric over the subtree of each element that contains paragraphs."""
        totals = Counter()
        for paragraph in self.paragraphs:
            totals[paragraph.block] += metric(paragraph)
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _winner(
        self, scores: dict[Element, float], titles: list[Element]
    ) -> Element | None:
        prose_containers = {
            self._containers[b][0] for b, *_ in self.paragraphs if b.tag not in HEADINGS
        }
        title_containers = {self._containers[title][0] for title in titles}
        if len(title_containers) != 1 or not title_containers <= prose_containers:
            return max(scores, key=scores.get, default=None)
        title_subtree = select_subtrees(self.elements, title_containers.__contains__)
        return max(
            scores,
            key=lambda e: scores[e] * (1 if e in title_subtree else _UNTITLED_WEIGHT),
        )


def _score_paragraph(text: str) -> float:
    return 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)


def _prose_length(paragraphs: list[_Paragraph]) -> int:
    return sum(len(text) for block, text, _ in paragraphs if block.tag not in HEADINGS)


def _build_paragraphs(
    runs: list[TextRun], non_content: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    content_runs = (run for run in runs if run.element not in non_content)
    for _, group in groupby(content_runs, lambda run: run.paragraph):
        parts = list(group)
        if text := " ".join("".join(part.text for part in parts).split()):
            link_text = " ".join(part.text for part in parts if part.element.in_link)
            link_length = min(len(" ".join(link_text.split())), len(text))
            paragraphs.append(_Paragraph(parts[0].element.block, text, link_length))
    return paragraphs


def _containers(elements: list[Element]) -> dict[Element, tuple[Element, ...]]:
    """Map each element to its nearest non-prose blocks, from the element itself outwards."""
    containers = {}
    for element in elements:
        ancestors = containers.get(element.parent, ())
        is_container = element.block is element and element.tag not in _PROSE_TAGS
        containers[element] = (
            (element, *ancestors)[: len(_SCORE_WEIGHT_BY_DISTANCE)]
            if is_container
            else ancestors
        )
    return containers


def _initial_score(container: Element) -> int:
    if container.tag in _CONTENT_TAGS:
        return _CONTENT_TAG_POINTS
    return _CONTENT_NAME_POINTS if container.names & _CONTENT_NAMES else 0


def _find_enclosing_article(candidate: Element, lengths: Counter) -> Element:
    """Return the enclosing ``<article>``, or else the outermost wrapper that adds no content."""
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while (
        candidate.tag != "main"
        and candidate.parent
        and lengths[candidate.parent] == lengths[candidate]
    ):
        candidate = candidate.parent
    return candidate


def _extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
    return batch.drop_columns("html").append_column("text", texts)

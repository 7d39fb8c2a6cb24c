"""Main content extraction from web pages by DOM tree scoring, without a shuffle.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring container
is kept, along with any siblings that appear to be part of the same content.

A page is scored twice if it has *suspects*: elements :mod:`named like boilerplate <mastline.llm.page_furniture>`.
The first pass down-weights them to determine whether they contain the article, are a substantial part
of it, or really are boilerplate. The second pass scores the retained elements at full weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.llm.page_furniture import (
    MarkupClassification,
    is_article,
    is_main_element,
)
from mastline.llm.page_tree import HEADINGS, Block, Element, parse_page, totals
from mastline.llm.tasks import map_texts

# Tags treated as paragraphs, and tags that can be part of an article but never its container.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PART_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote details dl figure hgroup ol table tbody thead ul".split()
)

_COMMAS = ",،、，"
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MAX_SIBLING_LINK_DENSITY = 0.5
_MENU_LINK_DENSITY = 0.8
# Minimum weighted scores for a suspect to be an article candidate, and to count as a substantial part of the article.
_SUSPECT_POINTS, _SUBSTANTIAL_POINTS = 1, 4


def html_to_main_text(html: str | None) -> str:
    """Return the article's text blocks in document order, joined by spaces, or an empty string if there is none."""
    elements, blocks = parse_page(html or "")
    markup = MarkupClassification(elements, blocks)
    blocks = [block for block in blocks if not block.lies_in(markup.furniture)]
    if markup.suspects or markup.anchors:
        rejected = _ScoredPage(markup, blocks, markup.weights()).rejected_suspects()
        # Only ads are removed from within a sentence; any other flagged span or link is part of the text.
        boilerplate = markup.furniture | markup.within(rejected)
        ads = markup.within({*filter(markup.is_advert, rejected)})
        blocks = [
            block.without(ads) for block in blocks if not block.lies_in(boilerplate)
        ]
    page = _ScoredPage(markup, blocks, {})
    content_elements = page.article_parts()
    for element in elements:
        if element.parent in content_elements and not page.is_menu(element):
            content_elements.add(element)
    return " ".join(block.text for block in blocks if block.holder in content_elements)


def main_text_column(html: Column) -> Column:
    """Apply :func:`html_to_main_text` to a column of HTML."""
    return map_texts(
        html,
        lambda pages: [html_to_main_text(page) for page in pages.to_pylist()],
        "string",
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, including duplicates and null ids.

    Null HTML and boilerplate-only pages produce an empty text. There is no limit on page length or nesting
    depth. Ties between containers go to the one that was scored first. Other columns are ignored, regardless
    of name, and empty input returns an empty result.
    """
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))


def _score_block(block: Block) -> float:
    length = len(block.text)
    return (
        min(length / _FULL_PARAGRAPH_CHARS, 1)
        + length / _CHARS_PER_POINT
        + sum(map(block.text.count, _COMMAS))
    )


class _ScoredPage:
    def __init__(
        self,
        markup: MarkupClassification,
        blocks: list[Block],
        weights: Mapping[Element | None, float],
    ) -> None:
        self.markup = markup
        self.elements = markup.elements
        self.blocks = blocks
        self.chars = totals(
            self.elements, ((block.holder, len(block.text)) for block in blocks)
        )
        self.link_chars = totals(
            self.elements, ((block.holder, block.link_chars) for block in blocks)
        )
        self.links = totals(
            self.elements,
            ((element, 1) for element in self.elements if element.tag == "a"),
        )
        self.headline_holders = {
            block.holder.parent for block in blocks if block.holder.tag == "h1"
        }
        self.paragraphs = []
        raw_scores = defaultdict(float)
        for block in blocks:
            block_score = _score_block(block)
            if block.holder.tag not in HEADINGS:
                self.paragraphs.append((block.holder, block_score))
            elif weights:
                continue
            container = (
                block.holder.parent
                if block.holder.tag in _PARAGRAPH_TAGS
                else block.holder
            )
            for ancestor_weight in _ANCESTOR_WEIGHTS:
                raw_scores[container] += (
                    ancestor_weight * block_score * weights.get(block.holder, 1)
                )
                if (container := container.parent) is None:
                    break
        for container in filter(markup.is_content, raw_scores):
            raw_scores[container] += _ARTICLE_BONUS * weights.get(container, 1)
        self.scores = {
            container: raw_score * (1 - self.link_density(container))
            for container, raw_score in raw_scores.items()
        }
        eligible = (
            element
            for element, score in self.scores.items()
            if weights.get(element, 1) == 1 or score >= _SUSPECT_POINTS
        )
        candidates = (
            element
            for element in eligible
            if self.scores[element] and not self.is_menu(element)
        )
        self.best = max(candidates, key=self.scores.get, default=None)

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is a container with multiple links and high link density."""
        is_link_container = (
            self.links[element] > 1 and element.tag not in _PARAGRAPH_TAGS
        )
        return is_link_container and self.link_density(element) > _MENU_LINK_DENSITY

    def article_parts(self) -> set[Element]:
        """Return the best container and the siblings that are part of the same article."""
        if self.best is None:
            return set()
        min_score = max(_SIBLING_SHARE * self.scores[self.best], _SIBLING_POINTS)
        best = self._widened(self.best)
        siblings = (
            element
            for element in self.elements
            if element.parent is best.parent and self.chars[element]
        )
        # If the container starts with its own title, treat a sibling h1 as the site name and exclude it.
        subtree = self.markup.within({best})
        first_tag = next(
            block.holder.tag for block in self.blocks if block.holder in subtree
        )
        if first_tag in (HEADINGS if is_article(best) else {"h1"}):
            siblings = (sibling for sibling in siblings if sibling.tag != "h1")
        return {
            best,
            *(
                sibling
                for sibling in siblings
                if self._belongs(sibling, best, min_score)
            ),
        }

    def rejected_suspects(self) -> set[Element]:
        """Return the suspects whose position, text and links confirm that they are boilerplate.

        A suspect is retained if it contains the best container, or is of the same kind as one that does. Inside
        the article, it is also retained if it is substantial, or if suspects of its kind together outscore all
        the trusted text. That comparison only penalizes suspects with a plain name, such as "sidebar" alone.
        """
        markup = self.markup
        article = self.markup.within(self.article_parts())
        contains_best = totals(self.elements, [(self.best, 1)] if self.best else [])
        accepted_kinds = {
            markup.kind(element)
            for element in markup.suspects
            if contains_best[element]
        }
        unresolved = {
            element
            for element in markup.suspects
            if markup.kind(element) not in accepted_kinds
        }

        text_scores = totals(self.elements, self.paragraphs)
        trusted_elements = article - markup.within(unresolved)
        min_kind_score = max(
            sum(
                score
                for element, score in self.paragraphs
                if element in trusted_elements
            ),
            _SUSPECT_POINTS,
        )
        weighted_scores = {
            element: markup.suspects[element]
            * text_scores[element]
            * (1 - self.link_density(element))
            for element in unresolved & article
        }
        scores_by_kind = defaultdict(float)
        for element in filter(weighted_scores.get, markup.suspects):
            scores_by_kind[markup.kind(element)] += (
                weighted_scores[element]
                if markup.is_plainly_named(element)
                else text_scores[element]
            )
        retained = {
            element
            for element in weighted_scores
            if weighted_scores[element] >= _SUBSTANTIAL_POINTS
            or scores_by_kind[markup.kind(element)] >= min_kind_score
        }
        link_heavy = {
            element
            for element in retained | markup.anchors
            if self.link_density(element) > _MAX_SIBLING_LINK_DENSITY
        }
        return unresolved - retained | link_heavy

    def _widened(self, best: Element) -> Element:
        """Return the enclosing article element, or else ascend past partial-content tags and wrappers that add no text."""
        ancestor = best
        while ancestor and not is_article(ancestor):
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while best.parent and (
            best.tag in _PART_TAGS or self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        return best

    def _belongs(self, sibling: Element, best: Element, min_score: float) -> bool:
        if self.link_density(sibling) > _MAX_SIBLING_LINK_DENSITY:
            return False
        if is_article(best) or is_main_element(best):
            return sibling.tag == "h1" or (
                sibling.tag == best.tag and self.chars[sibling] * 2 > self.chars[best]
            )
        css_class = sibling.attributes.get("class")
        has_same_markup = (
            sibling.tag == best.tag
            and css_class == best.attributes.get("class")
            and (css_class or best.tag == "section")
        )
        is_part = sibling.tag in _PART_TAGS or sibling in self.headline_holders
        return (
            bool(has_same_markup) or is_part or self.scores.get(sibling, 0) >= min_score
        )

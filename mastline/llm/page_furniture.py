"""Markup-based boilerplate detection: weight each element from 0 (boilerplate) to 1 (article content).

Tags and roles have defined semantics, so a menu or a form gets zero weight. Class names and ids do not:
a blog's posts may sit in a "widget", and a paper has a section on "related" work. A boilerplate name therefore
only lowers the weight, more so when it has few other words, and content scoring makes the final decision.
"""

from __future__ import annotations

import re
from collections import Counter

from mastline.llm.page_tree import HEADINGS, Block, Element, totals

# Tags, ARIA roles, and words in an element's names that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsored".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
_DISCUSSION_WORDS = frozenset("discussion responses".split())
_LAYOUT_WORDS = frozenset(
    "aside footer masthead menu nav navbar navigation sidebar".split()
)
BOILERPLATE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies copyright foot gdpr header modal newsletter notice pager "
    "pagination popup promo related share sharing signup social sponsor subscribe toolbar topbar widget".split()
).union(_ADVERT_WORDS, _COMMENT_WORDS, _DISCUSSION_WORDS, _LAYOUT_WORDS)
# Name words that indicate an article, and modifier classes that only describe a layout, a topic or a state.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]|[-_](?:open|closed|enabled)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Weight of a pure boilerplate name, maximum bonus for other words, and weight when a content name is also present.
_PLAINLY_NAMED = 0.1
_OTHER_WORDS = 0.3
_ALSO_CONTENT = 0.6
# Reader comments follow the content they discuss, so require this many characters of prose before them.
_MIN_CHARS_BEFORE_COMMENTS = 100

# Comment section titles in English, German, French and Spanish.
_COMMENTS_PATTERN = (
    "(?:comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_TITLE_PATTERN = re.compile(
    rf"(?:(?:\d+|readers?'?|user|leave a) {_COMMENTS_PATTERN}|{_COMMENTS_PATTERN} ?\(\d+\)):?",
    re.IGNORECASE,
)
_BARE_TITLE_PATTERN = re.compile(
    "(?:comments|replies|kommentare|commentaires|comentarios):?", re.IGNORECASE
)


def is_main_element(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


class MarkupClassification:
    """Boilerplate classification of a page's elements, based on their markup.

    ``furniture`` holds definite boilerplate, including descendants. ``suspects`` maps elements that only have
    boilerplate-like names to their weights. ``anchors`` holds article sections whose id looks like boilerplate.
    """

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements = elements
        self._names = {element: _names(element) for element in elements}
        self._chars = totals(
            elements, ((block.holder, len(block.text)) for block in blocks)
        )
        self._article_of: dict[Element | None, Element | None] = {None: None}
        for element in elements:
            self._article_of[element] = (
                element
                if element.tag == "article"
                else self._article_of[element.parent]
            )
        self._in_content = self.within(set(filter(self.is_content, elements)))

        wrappers = self._wrappers()
        self.furniture = self._tagged(wrappers)
        if all(
            block.link_chars == len(block.text) or block.lies_in(self.furniture)
            for block in blocks
        ):
            self.furniture = self._tagged(wrappers := wrappers | self._page_forms())
        blocks = [block for block in blocks if not block.lies_in(self.furniture)]
        candidates = [
            el
            for el in elements
            if self.kind(el) and el not in wrappers and el not in self.furniture
        ]
        self.anchors = self._anchors(candidates, blocks)
        self.suspects = {
            el: self._weight(el) for el in candidates if el not in self.anchors
        }
        self.furniture |= self.within(
            self._named_comments(blocks) | self._unnamed_comments(blocks)
        )

    def within(self, roots: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        for element in self.elements if roots else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def is_content(self, element: Element) -> bool:
        """Return whether semantic markup, or a name with no boilerplate words, marks the element as content."""
        return (
            is_article(element)
            or is_main_element(element)
            or self._is_named_content(element)
        )

    def is_advert(self, element: Element) -> bool:
        return bool(self._words(element) & _ADVERT_WORDS)

    def is_plainly_named(self, suspect: Element) -> bool:
        return self.suspects[suspect] == _PLAINLY_NAMED

    def kind(self, element: Element) -> frozenset[frozenset[str]]:
        """Return the element's names that contain boilerplate words. "header" is ignored inside the content."""
        ignored_words = {"header"} if element.parent in self._in_content else set()
        return frozenset(
            name
            for name in self._names[element]
            if (name - ignored_words) & BOILERPLATE_WORDS
        )

    def weights(self) -> dict[Element | None, float]:
        """Map each element to the minimum weight among itself and its ancestors."""
        min_weights: dict[Element | None, float] = {None: 1.0}
        for el in self.elements:
            min_weights[el] = (
                0.0
                if el in self.furniture
                else min(min_weights[el.parent], self.suspects.get(el, 1.0))
            )
        return min_weights

    def _words(self, element: Element) -> frozenset[str]:
        return frozenset().union(*self._names[element])

    def _is_named_content(self, element: Element) -> bool:
        return any(
            name & _ARTICLE_WORDS and not name & BOILERPLATE_WORDS
            for name in self._names[element]
        )

    def _weight(self, element: Element) -> float:
        if self._is_named_content(element):
            return _ALSO_CONTENT
        words = self._words(element)
        return _PLAINLY_NAMED + _OTHER_WORDS * (not words & _ADVERT_WORDS) * len(
            words - BOILERPLATE_WORDS
        ) / len(words)

    def _tagged(self, wrappers: set[Element]) -> set[Element]:
        """Return the boilerplate identified by tags and roles, except the headings and lead of an article header."""
        role_matches = (
            el
            for el in self.elements
            if el.attributes.get("role") in _BOILERPLATE_ROLES
        )
        boilerplate = {
            *role_matches,
            *(el for el in self.elements if el.tag in _BOILERPLATE_TAGS),
        }
        content_divs = (
            el
            for el in self.elements
            if el.tag == "div" and el.parent in self._in_content
        )
        headers = {
            *filter(self._is_named_header, content_divs),
            *(el for el in self.elements if el.tag == "header"),
        }
        in_landmark = self.within(
            {
                el
                for el in self.elements
                if headers and (is_article(el) or is_main_element(el))
            }
        )

        def is_heading_or_lead(container: Element) -> bool:
            return (
                container in self._in_content
                if container.tag in HEADINGS
                else container.tag == "p" and container in in_landmark
            )

        header_boilerplate = (
            el
            for el in self.within(headers - wrappers)
            if not is_heading_or_lead(el.holder)
        )
        return self.within(boilerplate - wrappers).union(header_boilerplate)

    def _is_named_header(self, element: Element) -> bool:
        return bool(self._names[element]) and all(
            "header" in name for name in self._names[element]
        )

    def _wrappers(self) -> set[Element]:
        """Return the elements that contain the article, even if they are marked up as boilerplate.

        A form or a layout class often wraps the whole page, and so does a menu whose end tag is missing.
        """
        elements = self.elements
        root = self.elements[0]
        char_counts = self._chars
        h1_counts = totals(
            elements, ((element, 1) for element in elements if element.tag == "h1")
        )
        article_counts = totals(
            elements, ((element, 1) for element in filter(is_article, elements))
        )

        def is_main_content(element: Element) -> bool:
            return is_main_element(element) or (
                is_article(element) and 0 < h1_counts[element] == h1_counts[root]
            )

        def contains_article(element: Element) -> bool:
            if (
                element.tag in ("form", "header", "nav")
                and 0 < article_counts[element] == article_counts[root]
            ):
                return True
            is_container = element.tag in (
                "article",
                "div",
                "form",
                "section",
            ) and not self._is_named_header(element)
            return is_container and h1_counts[element] > 0

        main_counts = totals(
            elements, ((element, 1) for element in filter(is_main_content, elements))
        )
        return {
            el
            for el in elements
            if main_counts[el]
            or (2 * char_counts[el] > char_counts[root] and contains_article(el))
        }

    def _page_forms(self) -> set[Element]:
        """Return the forms that contain most of the page's text as well as a menu, sidebar or footer."""
        root, *descendants = self.elements
        layout_counts = totals(
            self.elements,
            (
                (el.parent, 1)
                for el in descendants
                if {el.tag, *self._words(el)} & _LAYOUT_WORDS
            ),
        )
        return {
            el
            for el in descendants
            if el.tag == "form"
            and layout_counts[el]
            and 2 * self._chars[el] > self._chars[root]
        }

    def _anchors(self, candidates: list[Element], blocks: list[Block]) -> set[Element]:
        """Return candidates whose only boilerplate name is an id matching their title or marking a content section."""
        titles = {
            block.holder.parent: block.text
            for block in reversed(blocks)
            if block.holder.tag in HEADINGS
        }

        def is_anchor(element: Element) -> bool:
            id_words = _split_identifier(element.attributes.get("id", ""))
            if (
                self.kind(element) != {id_words}
                or id_words <= _ADVERT_WORDS
                or id_words & _COMMENT_WORDS
            ):
                return False
            is_section = (
                element.tag == "section"
                and element.parent in self._in_content
                and not id_words & _LAYOUT_WORDS
            )
            return is_section or id_words == _split_identifier(titles.get(element, ""))

        return set(filter(is_anchor, candidates))

    def _named_comments(self, blocks: list[Block]) -> set[Element]:
        """Return the suspects that have a comment-like name, have no content name, and follow enough prose."""
        name_matches = (
            el
            for el in self.suspects
            if self._words(el) & (_COMMENT_WORDS | _DISCUSSION_WORDS)
        )
        candidates = {el for el in name_matches if not self._is_named_content(el)}
        if not candidates:
            return candidates
        in_candidates = self.within(candidates)
        weights = self.weights()
        prose_chars = 0
        after_prose = []
        for block in blocks:
            if prose_chars >= _MIN_CHARS_BEFORE_COMMENTS:
                after_prose.append((block.holder, 1))
            elif (
                block.holder not in in_candidates
                and weights[block.holder] > _PLAINLY_NAMED
            ):
                prose_chars += len(block.text) - block.link_chars
        return set(filter(totals(self.elements, after_prose).get, candidates))

    def _unnamed_comments(self, blocks: list[Block]) -> set[Element]:
        """Detect comments by page structure.

        Matches a title such as "12 comments" and the siblings after it, as well as untitled articles nested
        in a section of an article that has several paragraphs of its own.
        """
        titles = self._comment_titles(blocks)
        paragraph_counts = Counter(
            self._article_of[block.holder]
            for block in blocks
            if block.holder.tag == "p"
        )
        titled_articles = {
            self._article_of[block.holder]
            for block in blocks
            if block.holder.tag in HEADINGS
        }
        comments, open_sections = set(), {}
        for element in self.elements[1:]:
            parent = element.parent
            if element in titles:
                open_sections[parent] = element.tag
            elif element.tag in HEADINGS and element.tag <= open_sections.get(
                parent, ""
            ):
                del open_sections[parent]
            outer_article = (
                element.tag == "article"
                and parent.tag == "section"
                and self._article_of[parent]
            )
            if parent in open_sections or (
                outer_article
                and paragraph_counts[outer_article] > 1
                and element not in titled_articles
            ):
                comments.add(element)
        return comments

    def _comment_titles(self, blocks: list[Block]) -> set[Element]:
        """Return the headings that start a comment section.

        A bare "Comments" heading is treated as an article section if another section follows at the same
        level, or if only one paragraph follows it in the article.
        """
        titles = set()
        later_sections = set()
        later_block_counts = Counter()
        next_container = None
        for block in reversed(blocks):
            container = block.holder
            article = self._article_of[block.holder]
            if container.tag in HEADINGS:
                section_key = container.tag, container.parent.parent
                ends_article = (
                    article
                    and later_block_counts[article] == 1
                    and next_container.parent is container.parent
                )
                is_bare_title = _BARE_TITLE_PATTERN.fullmatch(block.text) and not (
                    section_key in later_sections or ends_article
                )
                if is_bare_title or _COMMENTS_TITLE_PATTERN.fullmatch(block.text):
                    titles.add(container)
                else:
                    later_sections.add(section_key)
            later_block_counts[article], next_container = (
                later_block_counts[article] + 1,
                container,
            )
        return titles


def _split_identifier(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(name))


def _names(element: Element) -> list[frozenset[str]]:
    """Return a word set for each of an element's names: its classes, id, microdata property and custom tag."""
    attributes = element.attributes
    custom_tag = element.tag if "-" in element.tag else ""
    if not attributes and not custom_tag:
        return []
    element_id = "" if element.tag in HEADINGS else attributes.get("id", "")
    names = f"{attributes.get('class', '')} {element_id} {attributes.get('itemprop', '')} {custom_tag}".split()
    return [
        _split_identifier(name)
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
    ]

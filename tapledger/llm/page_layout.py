"""Markup-based heuristics for separating a page's main content from boilerplate.

Site-level subtree counts miss boilerplate that varies between pages, such as comments and rotating
ads, and detect nothing on sites with only one or two pages. These heuristics cover those cases.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Container, Iterable

from tapledger.llm.html_tree import Element, ParsedPage, TextRun, parse_attributes

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# A header is boilerplate only outside the article; inside, it contains the headline.
HEADER_WORDS = frozenset(("head", "header"))
# Exact class names or ids treated as equivalent to a <main> element.
MAIN_CONTENT_NAMES = frozenset(
    "article content entry main main-content post story".split()
)
# Prefixes of class names that describe a state or a topic rather than the element itself.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_RELEVANT_ATTRIBUTES = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class PageLayout:
    """A parsed page with its boilerplate (``frame``) and article (``in_article``) elements."""

    def __init__(self, source: str):
        self.page = ParsedPage(source)
        self._elements = [element for element in self.page.elements if element.chars]
        self._marks = {
            e: parse_attributes(e.source)
            for e in self._elements
            if _RELEVANT_ATTRIBUTES.search(e.source)
        }
        self._by_tag = defaultdict(list)
        for element in self._elements:
            self._by_tag[element.tag].append(element)
        self.in_article = self._within(self._tagged("article"))
        self._in_content = self.in_article | self._within(self._tagged("main"))
        self._in_code = self._within(self._tagged("pre", "code"))
        self._wrappers = _with_ancestors(self._tagged("article", "main", "h1"))
        self.frame = self._within({e for e in self._elements if self._is_frame(e)})

    def _tagged(self, *tags: str) -> set[Element]:
        return {element for tag in tags for element in self._by_tag[tag]}

    def _within(self, roots: set[Element]) -> set[Element]:
        """Return the roots and all their descendants."""
        descendants = set(roots)
        if roots:
            descendants.update(
                element
                for element in self.page.elements
                if element.parent in descendants
            )
        return descendants

    def holds_most_text(self, element: Element) -> bool:
        """Return whether the element contains more than half of the page's text."""
        return 2 * element.chars > self.page.elements[0].chars

    def _names(self, element: Element) -> list[str]:
        attrs = self._marks.get(element, {})
        # The id of a heading or an article section is a slug of its title, such as "related-work".
        is_section = element.tag == "section" and element in self.in_article
        has_title = is_section or element.tag in _HEADINGS
        element_id = attrs.get("id", "")
        names = [
            *attrs.get("class", "").split(),
            "" if has_title and "-" in element_id else element_id,
        ]
        return [name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)]

    def _is_frame(self, element: Element) -> bool:
        outside_content = element not in self._in_content
        if (
            element.tag in BOILERPLATE_TAGS
            or element.tag == "header"
            and outside_content
        ):
            return True
        # Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains.
        wraps_page = element in self._wrappers and self.holds_most_text(element)
        if element.tag == "form":
            return not wraps_page
        attrs = self._marks.get(element)
        if (
            not attrs
            or element.tag in ("html", "body", "main")
            or element in self._in_code
        ):
            return False
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if (
            is_hidden
            or attrs.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            return True
        words = {
            word.lower()
            for name in self._names(element)
            for word in _NAME_WORD.findall(name)
        }
        if wraps_page:
            return bool(words) and words <= {"comment", "comments"}
        return bool(
            words & BOILERPLATE_WORDS or outside_content and words & HEADER_WORDS
        )

    def _is_main(self, element: Element) -> bool:
        role = self._marks.get(element, {}).get("role")
        return "main" in (element.tag, role) or not MAIN_CONTENT_NAMES.isdisjoint(
            self._names(element)
        )

    def _containers(self, runs: list[TextRun]) -> set[Element]:
        """Find the elements that contain the article, based on their remaining text length."""
        char_counts: dict[Element | None, int] = defaultdict(int)
        for run in runs:
            char_counts[run.element] += len(run.text.strip())
        for element in reversed(self._elements):
            char_counts[element.parent] += char_counts[element]
        non_empty = [element for element in self._elements if char_counts[element]]
        headlines = [element for element in non_empty if element.tag == "h1"]

        articles = {element for element in non_empty if element.tag == "article"}
        if articles_with_headline := articles & _with_ancestors(headlines):
            return articles_with_headline
        if 3 * sum(char_counts[article] for article in articles) >= char_counts[None]:
            return articles

        # Fall back to the innermost element with all headlines and at least a third of the text.
        large_elements = [
            e
            for e in non_empty
            if 3 * char_counts[e] >= char_counts[None] and e.tag not in ("h1", "header")
        ]
        main_elements = [
            element for element in large_elements if self._is_main(element)
        ]
        common_ancestors = _with_ancestors(headlines[:1]) & _with_ancestors(
            headlines[-1:]
        )
        char_threshold = 2 * sum(char_counts[headline] for headline in headlines)
        for candidates in (main_elements, large_elements):
            if enclosing := [
                e
                for e in candidates
                if e in common_ancestors and char_counts[e] > char_threshold
            ]:
                return {enclosing[-1]}
        return set(main_elements or self._elements[:1])

    def main_blocks(self, deleted: Container[Element] = ()) -> list[str]:
        """Return the article's text blocks, excluding boilerplate and the ``deleted`` subtrees.

        Outside article markup, blocks that are mostly link text are treated as menus and dropped.
        """
        excluded = self.frame | self._within(
            {e for e in self._elements if e in deleted}
        )
        runs = [run for run in self.page.runs if run.element not in excluded]
        content_elements = self._within(self._containers(runs))
        link_elements = self._within(self._tagged("a"))
        protected = self.in_article | self._within(self._tagged("h1"))
        blocks = []
        content_runs = (run for run in runs if run.element in content_elements)
        for _, group in itertools.groupby(content_runs, key=lambda run: run.block):
            block_runs = list(group)
            raw_text = "".join(run.text for run in block_runs)
            text = (
                " ".join(raw_text.split()) if len(block_runs) > 1 else raw_text.strip()
            )
            link_runs = [
                run
                for run in block_runs
                if run.element in link_elements and run.element not in protected
            ]
            if text and 3 * sum(len(run.text) for run in link_runs) <= 2 * len(text):
                blocks.append(text)
        return blocks

"""Infer a page's layout from its markup to provide features for block classification."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from keeperbook.llm.html_blocks import HEADINGS, Block, Element, Page
from keeperbook.llm.page_cues import (
    ARTICLE_NAMES,
    PROSE_TAGS,
    find_boilerplate_markers,
    is_advert_label,
    is_closing_heading,
    is_notice,
)

# Elements that group blocks inside an article without being a region of the page themselves.
_GROUPING_TAGS = PROSE_TAGS | frozenset(
    "dl figure hgroup ol table tbody thead tr ul".split()
)

_MIN_TITLE_LENGTH = 10
_MIN_PARAGRAPH_LENGTH = 60
_MAX_BOX_SIZE = 400


class Layout:
    """A page's boilerplate elements (``furniture``), ``headline`` block and ``article`` element."""

    def __init__(self, page: Page) -> None:
        self._elements = page.elements
        self.furniture = self._find_furniture(page.blocks) | self._find_closings(
            page.blocks
        )
        content_blocks = [
            block for block in page.blocks if block.element not in self.furniture
        ]
        self.headline = self._find_headline(content_blocks, page.title)
        self._opening = self._find_opening(content_blocks)
        self.furniture |= self._find_threads(
            content_blocks
        ) | self._find_nested_articles(content_blocks)
        self.furniture |= self._find_announced(content_blocks)
        content_blocks = [
            block for block in content_blocks if block.element not in self.furniture
        ]
        self._prose = self._chars(content_blocks)
        self._prose_below = self._totals(self._prose)
        self._links_below = self._totals(
            block.element for block in content_blocks if block.link_share > 0.1
        )
        self.article = self._find_article()
        self.inside = self.below([self.article] if self.article else [])
        self.boxes = self._find_boxes()

    def below(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        subtree_elements = set(roots)
        for element in self._elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _totals(self, direct_counts: Iterable) -> Counter:
        """Sum the counts over each element's subtree, including the element itself."""
        totals = Counter(direct_counts)
        for element in reversed(self._elements):
            if element.parent and element in totals:
                totals[element.parent] += totals[element]
        return totals

    @staticmethod
    def _chars(blocks: list[Block]) -> Counter:
        """Count the non-link characters directly contained in each element."""
        char_counts = Counter()
        for block in blocks:
            if block.link_share < 1:
                char_counts[block.element] += len(block.text) * (1 - block.link_share)
        return char_counts

    def _find_furniture(self, blocks: list[Block]) -> set[Element]:
        """Find boilerplate elements such as menus, footers and adverts.

        Excludes headings in an article's own header, and wrappers that contain the article but have
        a boilerplate-like name, such as ``<div class="with-sidebar">``.
        """
        root = self._elements[0]
        char_totals = self._totals(self._chars(blocks))
        main_counts, h1_counts, article_counts, paragraph_counts = (
            self._totals(element for element in self._elements if element.tag == tag)
            for tag in ("main", "h1", "article", "p")
        )
        article_elements = self.below(
            node for node in self._elements if node.tag in ("article", "main")
        )

        def is_wrapper(element: Element, markers: frozenset[str]) -> bool:
            if element.tag in ("html", "body") or main_counts[element]:
                return True
            if element.tag not in ("article", "div", "form", "section"):
                return False
            has_most_prose = 2 * char_totals[element] > char_totals[root]
            if h1_counts[element]:
                return (
                    has_most_prose
                    or article_counts[element] > 0
                    or paragraph_counts[element] > 2
                )
            is_comment_thread = not markers.isdisjoint(
                ("comment", "comments", "replies")
            )
            return (
                has_most_prose
                and article_counts[element] == article_counts[root] == 1
                and not is_comment_thread
            )

        # A section name derived from its heading, such as "side-effects", does not indicate a role.
        sections_named_by_heading = {
            block.element.parent
            for block in blocks
            if block.element.tag in HEADINGS
            and block.element.parent.tag == "section"
            and block.element.parent in article_elements
            and block.element.parent.names == set(block.text.lower().split())
        }
        boilerplate_roots, article_headers = [], []
        for element in self._elements:
            markers = (
                ()
                if element in sections_named_by_heading
                else find_boilerplate_markers(element.tag, element.names)
            )
            is_article_part = (
                element in article_elements or element.names & ARTICLE_NAMES - {"main"}
            )
            if markers == {"header"} and (is_article_part or element.tag in HEADINGS):
                article_headers.append(element)
            elif markers and not is_wrapper(element, markers):
                boilerplate_roots.append(element)
        bylines = {
            element
            for element in self.below(article_headers)
            if element.tag not in HEADINGS
        }
        return self.below(boilerplate_roots) | bylines

    def _find_closings(self, blocks: list[Block]) -> set[Element]:
        """Find closing headings such as "3 Comments" and everything after them in the same parent.

        A section followed by a regular heading of the same or higher rank is kept as article content.
        """
        headings = (block for block in blocks if block.element.tag in HEADINGS - {"h1"})
        closing_headings = [
            block.element for block in headings if is_closing_heading(block.text)
        ]
        if not closing_headings:
            return set()
        block_counts = self._totals(block.element for block in blocks)
        heading_tags = {}
        for heading in closing_headings:
            wrapper = heading
            while wrapper.parent and block_counts[wrapper.parent] == 1:
                wrapper = wrapper.parent
            heading_tags[wrapper] = heading.tag
        trailing_by_parent: dict[Element, list[Element]] = {}
        for element in self._elements:
            if element in heading_tags:
                trailing_by_parent.setdefault(element.parent, []).append(element)
            elif siblings := trailing_by_parent.get(element.parent):
                siblings.append(element)
                if element.tag in HEADINGS and element.tag <= heading_tags[siblings[0]]:
                    del trailing_by_parent[element.parent]
        return self.below(
            element for siblings in trailing_by_parent.values() for element in siblings
        )

    @staticmethod
    def _find_headline(blocks: list[Block], title: str) -> Block | None:
        """Return the headline block, or None if there is no candidate.

        Prefers a heading whose text appears in the page title, then an ``<h1>``, then any block
        whose text appears in the title.
        """

        def score(block: Block) -> tuple:
            tag = block.element.tag
            in_title = len(block.text) >= _MIN_TITLE_LENGTH and block.text in title
            return in_title and tag in HEADINGS, tag == "h1", in_title * len(block.text)

        candidates = (
            block
            for block in blocks
            if block.link_share < 1 or block.element.tag == "h1"
        )
        return max(
            (block for block in candidates if any(score(block))),
            key=score,
            default=None,
        )

    def _find_opening(self, blocks: list[Block]) -> Counter:
        """Count the opening blocks (headline and first paragraph after it) in each subtree."""
        blocks_from_headline = (
            blocks[blocks.index(self.headline) :] if self.headline else []
        )
        paragraphs = [
            block
            for block in blocks_from_headline[1:]
            if len(block.text) >= _MIN_PARAGRAPH_LENGTH
        ]
        return self._totals(
            block.element for block in blocks_from_headline[:1] + paragraphs[:1]
        )

    def _find_threads(self, blocks: list[Block]) -> set[Element]:
        """Detect comment threads by structure: similar siblings that each start with a byline."""
        entries_by_kind = defaultdict(list)
        for prev_block, block, next_block in zip([None, *blocks], blocks, blocks[1:]):
            current_element = block.element
            next_element = next_block.element
            entry = (
                current_element
                if next_element.parent is current_element
                else current_element.parent
            )
            is_byline = len(block.text) < _MIN_PARAGRAPH_LENGTH and not (
                current_element.tag in HEADINGS
                or current_element.names & {"title", "heading"}
            )
            is_first = prev_block is None or entry not in (
                prev_block.element,
                prev_block.element.parent,
            )
            differs_from_next = next_element.parent is entry and self._kind(
                current_element
            ) != self._kind(next_element)
            if (
                is_byline
                and is_first
                and differs_from_next
                and entry
                and entry.tag in ("div", "li")
            ):
                entries_by_kind[self._kind(entry)].append(entry)

        char_totals = self._totals(self._chars(blocks))
        thread_roots = []
        article_elements = self.below(
            element for element in char_totals if element.tag == "article"
        )
        for (parent, *_), siblings in entries_by_kind.items():
            thread_chars = sum(char_totals[entry] for entry in siblings)
            is_article = parent in article_elements or any(
                self._opening[entry] for entry in siblings
            )
            if (
                len(siblings) > 1
                and not is_article
                and thread_chars < 0.9 * char_totals[self._elements[0]]
            ):
                while (
                    char_totals[parent] < thread_chars + _MIN_PARAGRAPH_LENGTH
                    and parent.parent
                ):
                    siblings, parent = [parent], parent.parent
                thread_roots += siblings
        return self.below(thread_roots)

    def _find_nested_articles(self, blocks: list[Block]) -> set[Element]:
        """Find articles nested in one that has its own prose, the HTML convention for comments."""
        articles = [element for element in self._elements if element.tag == "article"]
        if len(articles) < 2:
            return set()
        article_elements = self.below(articles)
        nested_roots = (
            article
            for article in articles
            if article.parent in article_elements and not self._opening[article]
        )
        nested_elements = self.below(nested_roots)
        outer_elements = article_elements - nested_elements
        outer_blocks = (
            block
            for block in blocks
            if block.element in outer_elements and block is not self.headline
        )
        return (
            nested_elements
            if any(len(block.text) >= _MIN_PARAGRAPH_LENGTH for block in outer_blocks)
            else set()
        )

    def _find_announced(self, blocks: list[Block]) -> set[Element]:
        """Find advert labels and small containers that start with an advert label or a notice."""
        advert_labels, seen, containers = [], set(), []
        for block in blocks:
            element = block.element
            is_label = is_advert_label(block.text)
            if block is not self.headline and (is_label or is_notice(block.text)):
                advert_labels += [element] * is_label
                containers += [element.parent] * (element.parent not in seen)
            seen.update((element, element.parent))
        if not (advert_labels or containers):
            return set()
        block_counts = self._totals(block.element for block in blocks)
        char_totals = self._totals(self._chars(blocks))
        small_containers = [
            container
            for container in containers
            if container and char_totals[container] <= _MAX_BOX_SIZE
        ]
        small_containers = [
            container
            for container in small_containers
            if 2 * char_totals[container] < char_totals[container.parent]
        ]
        return self.below(
            [
                *(label for label in advert_labels if block_counts[label] == 1),
                *small_containers,
            ]
        )

    def _find_article(self) -> Element | None:
        """Return the highest-scoring ``<article>``, falling back to the densest region of prose.

        An element's score triples for each of: containing the headline, containing the first
        paragraph after it, and having an article-like name or a ``<main>`` tag.
        """
        char_totals = self._prose_below
        opening_counts = self._opening

        def select_best(char_counts: dict[Element, float]) -> Element | None:
            def score(element: Element) -> float:
                has_article_marker = (
                    element.tag == "main" or not element.names.isdisjoint(ARTICLE_NAMES)
                )
                return char_counts[element] * 3 ** (
                    has_article_marker + opening_counts[element]
                )

            return max(char_counts, key=score, default=None)

        best = select_best(
            {
                element: char_totals[element]
                for element in char_totals
                if element.tag == "article"
            }
        )
        if best and (
            opening_counts[best]
            or (not opening_counts and 5 * char_totals[best] >= self._prose.total())
        ):
            return best
        main_elements = self.below(
            element for element in char_totals if element.tag == "main"
        )
        region_by_element, region_chars = {}, Counter()
        for element in self._elements:
            inherits_region = (
                element.tag in _GROUPING_TAGS
                or char_totals[element] == self._prose[element]
            )
            region_by_element[element] = (
                region_by_element[element.parent]
                if inherits_region and element.parent
                else element
            )
            if element in self._prose and (
                element in main_elements or not main_elements
            ):
                region_chars[region_by_element[element]] += self._prose[element]
        best = select_best(region_chars)
        return best and self._with_other_sections(self._narrowed(best))

    def _narrowed(self, region: Element) -> Element:
        """Narrow the region to a ``<td>`` or ``<div>`` if one has most of its prose as bare text."""
        region_elements = self.below([region])
        text_elements = [
            element for element in self._prose if element in region_elements
        ]
        largest = max(text_elements, key=self._prose.get)
        has_most_prose = 3 * self._prose[largest] > 2 * self._prose_below[region]
        same_kind_elements = [
            element
            for element in text_elements
            if self._kind(element) == self._kind(largest)
        ]
        is_standalone = largest.tag == "td" or (
            largest.tag == "div" and len(same_kind_elements) == 1
        )
        is_bare_text = not any(
            element.tag in PROSE_TAGS - HEADINGS for element in text_elements
        )
        return largest if has_most_prose and is_bare_text and is_standalone else region

    @staticmethod
    def _kind(element: Element) -> tuple:
        return element.parent, element.tag, element.classes

    def _with_other_sections(self, region: Element) -> Element:
        """Expand the region to its parent while that adds no prose, or adds same-kind sections.

        For elements without a class, link-heavy siblings do not count as sections, and a region
        that already contains the headline and first paragraph needs no further sections.
        """
        char_totals = self._prose_below
        link_counts = self._links_below
        kind_counts = Counter(
            self._kind(element)
            for element in char_totals
            if element.classes or link_counts[element] < 3
        )
        while region.tag != "main" and region.parent:
            is_section = region.classes or (
                region.tag != "td" and self._opening[region] < 2
            )
            has_similar_sibling = (
                kind_counts[self._kind(region)] > 1 and region.parent.tag != "body"
            )
            if not (
                (is_section and has_similar_sibling)
                or char_totals[region.parent] == char_totals[region]
            ):
                break
            region = region.parent
        return region

    def _find_boxes(self) -> set[Element]:
        """Find article insets: divs with their own class, bare text or links, and little prose."""
        char_totals = self._prose_below
        candidates = [
            element
            for element in char_totals
            if element in self.inside
            and element.tag == "div"
            and element.classes
            and element.names.isdisjoint(ARTICLE_NAMES)
        ]
        prose_share_by_class = Counter()
        for element in candidates:
            prose_share_by_class[element.classes] += (
                char_totals[element] / char_totals[self.article]
            )
        return self.below(
            element
            for element in candidates
            if prose_share_by_class[element.classes] < 0.3
            and (self._prose[element] or self._links_below[element])
        )

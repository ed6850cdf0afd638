"""Detect a page's headline, article container (``story``) and comments from its structure.

This module does not select any text. It only computes the weights that are applied to tag-path
scores.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial
from itertools import accumulate, groupby

from tillmark.llm.markup import HEADINGS, Block, Element, words

# Tags that structure text, as opposed to page layout containers.
FLOW_TAGS = HEADINGS | words(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary
    table td th tr ul"""
)

# Score multipliers for elements that HTML defines as separate from the main content.
_LANDMARK_WEIGHTS = dict.fromkeys(words("aside dialog footer menu nav"), 0.02)
_LANDMARK_WEIGHTS |= dict.fromkeys(words("form header"), 0.1)
_NAMED_WEIGHT, _COMMENT_WEIGHT = 0.1, 0.02

# Keywords in a class, id or role that suggest boilerplate, and content keywords that override them.
_BOILERPLATE_WORDS = words(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer form masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar"""
)
_CONTENT_WORDS = words("article body content entry main post story text")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" describe an element's state or topic, not its role.
_MODIFIER = re.compile(r"(?:category|has|no|tag|topic|with|without)[-_]")

# Minimum non-link characters for a block to count as prose, and the cap on its counted length.
_PROSE_CHARS, _FULL_PARAGRAPH = 40, 200
# Minimum fraction of the page's prose that a story element must contain after its headline.
_ARTICLE_SHARE = 0.4
# More link-heavy blocks than this between a heading and its text indicate a menu.
_MAX_BYLINE_LINKS = 3
_MIN_RECORDS = 3
# Short blocks in these tags are body text rather than bylines.
_PART_TAGS = words("caption dd dt figcaption li pre td th")


def is_linked(block: Block) -> bool:
    """Return whether a block has high link density. Paragraphs use a higher threshold."""
    return block.link_chars > (0.8 if block.element.tag == "p" else 0.5) * len(
        block.text
    )


class Outline:
    """A page's ``headline`` block index (if any), ``story`` element and per-element ``weights``."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements, self.blocks = elements, blocks
        self._children = defaultdict(list)
        for element in elements[1:]:
            self._children[element.parent].append(element)
        self._article = self._inherited(
            lambda inherited, e: e if e.tag == "article" else inherited, None
        )
        self.weights = {element: self._own_weight(element) for element in elements}
        self._weigh_prose()
        self.headline, self.story = self._best_story()
        if comments := self._comments():
            self.weights |= dict.fromkeys(comments, _COMMENT_WEIGHT)
            self._weigh_prose()
            self.headline, self.story = self._best_story()
        if self.headline is not None:
            self.clear(blocks[self.headline].element)

    def clear(self, element: Element | None) -> None:
        """Reset the weights of an element and its ancestors to 1.

        Elements containing the headline or main text count as content regardless of their names.
        """
        while element:
            self.weights[element], element = 1.0, element.parent

    def total_weights(self) -> dict[Element, float]:
        """Return each element's weight multiplied by the weights of its ancestors."""
        return self._inherited(
            lambda inherited, element: inherited * self.weights[element], 1.0
        )

    def holds_prose(self, element: Element) -> bool:
        return bisect_left(self._prose, element.start) < bisect_left(
            self._prose, element.stop
        )

    def holds_headline(self, element: Element) -> bool:
        return (
            self.headline is not None and element.start <= self.headline < element.stop
        )

    def _inherited(self, combine, root_value) -> dict:
        values = {self.elements[0]: root_value}
        for element in self.elements[1:]:
            values[element] = combine(values[element.parent], element)
        return values

    def _own_weight(self, element: Element) -> float:
        if element.tag in _LANDMARK_WEIGHTS and not (
            element.tag == "header" and self._article[element]
        ):
            return _LANDMARK_WEIGHTS[element.tag]
        if not element.names:
            return 1.0
        names = (name for name in element.names.split() if not _MODIFIER.match(name))
        token_sets = [{word.lower() for word in _WORD.findall(name)} for name in names]
        if any(tokens and tokens <= _CONTENT_WORDS for tokens in token_sets):
            return 1.0
        boilerplate_matches = [
            tokens for tokens in token_sets if tokens & _BOILERPLATE_WORDS
        ]
        return (
            _NAMED_WEIGHT
            if boilerplate_matches and not self._is_titled(element, boilerplate_matches)
            else 1.0
        )

    def _is_titled(self, element: Element, boilerplate_matches: list[set[str]]) -> bool:
        """Return whether the only boilerplate match is a title-slug id, such as "related-work"."""
        first_block = self.blocks[element.start]
        class_tokens = set(_WORD.findall(element.classes.lower()))
        if first_block.element.tag not in HEADINGS or class_tokens & _BOILERPLATE_WORDS:
            return False
        title_tokens = set(_WORD.findall(first_block.text.lower()))
        is_title_slug = (
            boilerplate_matches == [title_tokens]
            and not title_tokens <= _BOILERPLATE_WORDS
        )
        return (
            element.tag in HEADINGS
            or is_title_slug
            and not is_linked(self.blocks[element.stop - 1])
        )

    def _weigh_prose(self) -> None:
        """Compute prefix sums of weighted prose length.

        Name-based penalties are damped here because element names can be misleading.
        """
        damped = {
            e: w if w < _NAMED_WEIGHT else w**0.2 for e, w in self.weights.items()
        }
        weights = self._inherited(
            lambda inherited, element: inherited * damped[element], 1.0
        )
        lengths = []
        for element, text, link_chars in self.blocks:
            chars = 0 if element.tag in HEADINGS else len(text) - link_chars
            lengths.append(
                (chars >= _PROSE_CHARS) * min(chars, _FULL_PARAGRAPH) * weights[element]
            )
        self._prose = [index for index, length in enumerate(lengths) if length]
        self._prose_before = list(accumulate(lengths, initial=0.0))

    def _prose_in(self, start: int, stop: int) -> float:
        return self._prose_before[stop] - self._prose_before[start]

    def _best_story(self) -> tuple[int | None, Element]:
        """Find the heading that introduces the main prose, and the element containing both."""
        root = self.elements[0]
        blocks = self.blocks
        total_prose = self._prose_before[-1]

        def resolve_story(inherited: Element, element: Element) -> Element:
            is_large = (
                self._prose_in(element.start, element.stop)
                > _ARTICLE_SHARE * total_prose
            )
            return (
                element
                if is_large and element.tag not in FLOW_TAGS - {"td"}
                else inherited
            )

        def is_in_landmark(inherited: bool, element: Element) -> bool:
            return (
                inherited
                or element.tag in _LANDMARK_WEIGHTS
                and element.tag not in ("form", "header")
            )

        stories = self._inherited(resolve_story, root)
        in_landmark = self._inherited(is_in_landmark, False)
        weights = self.total_weights()
        cumulative_links = list(accumulate(map(is_linked, blocks), initial=0))
        candidates = []
        for index, block in enumerate(blocks):
            heading = block.element
            article = self._article[block.element]
            if heading.tag not in HEADINGS or in_landmark[heading]:
                continue
            story = stories[heading]
            if article and (heading.tag == "h1" or self._article[story] is article):
                story = article
            pos = bisect_right(self._prose, index)
            next_prose = self._prose[pos] if pos < len(self._prose) else index + 1
            introduces_prose = (
                cumulative_links[next_prose] - cumulative_links[index + 1]
                <= _MAX_BYLINE_LINKS
            )
            if (
                story is not article
                and self._prose_in(index, story.stop) < _ARTICLE_SHARE * total_prose
            ):
                continue
            # A page-level heading inside a banner or followed by a menu is the site name.
            if (
                story is root
                and heading.parent is not root
                and (weights[heading] < 1 or not introduces_prose)
            ):
                continue
            priority = (
                introduces_prose or story is article,
                not is_linked(block),
                -int(heading.tag[1]),
            )
            candidates.append(
                ((*priority, story is article, story.start, -index), index, story)
            )
        if not candidates:
            return None, root
        _, index, story = max(candidates)
        return index, self._with_sequels(story)

    def _with_sequels(self, story: Element) -> Element:
        """Expand the story to its parent if a later sibling continues it.

        The sibling must have the same tag and either be a section or have identical classes.
        """
        if story.parent is None or story.tag == "article":
            return story
        later_siblings = (
            e for e in self._children[story.parent] if e.start >= story.stop
        )
        candidates = (
            e for e in later_siblings if e.tag == story.tag and self.weights[e] == 1
        )
        has_continuation = any(
            e.tag == "section" or e.classes == story.classes != "" for e in candidates
        )
        return story.parent if has_continuation else story

    def _comments(self) -> list[Element]:
        """Find comments (structurally similar siblings after the lead text) or their containers."""
        shapes, shape_ids = {}, {}
        for element in reversed(self.elements):
            tags = frozenset(child.tag for child in self._children.get(element, ()))
            shapes[element] = shape_ids.setdefault(
                (element.tag, tags - {"ol", "ul"}), len(shape_ids)
            )
        lead, comments = self._opening(), []
        for parent, children in list(self._children.items()) if lead else ():
            candidates = [
                e for e in children if e.start > lead[-1] and self._may_list(e)
            ]
            for _, group in groupby(candidates, shapes.get):
                if self._are_comments(records := list(group), lead[0]):
                    comments += (
                        records if parent.start <= lead[-1] else self._listed(records)
                    )
        return comments

    def _opening(self) -> tuple[Element, int] | None:
        """Return the smallest container of the headline and lead text, and the lead block index."""
        weights = self.total_weights()
        start = self.headline or 0
        min_weight = (
            weights[self.blocks[start].element] if self.headline is not None else 1.0
        )
        for index in range(start, len(self.blocks)):
            block = self.blocks[index]
            if (
                weights[block.element] >= min_weight
                and not _is_label(block)
                and not is_linked(block)
            ):
                container = block.element
                while (
                    container.tag in FLOW_TAGS
                    or self.headline is not None
                    and container.start > start
                ):
                    container = container.parent
                return container, index
        return None

    def _may_list(self, element: Element) -> bool:
        return (
            element.tag not in FLOW_TAGS
            or element.tag == "li"
            and element.stop - element.start > 1
        )

    def _are_comments(self, records: list[Element], lead_container: Element) -> bool:
        """Return whether records are comments, based on bylines or a position outside the article.

        Wrapped paragraphs and article sections also repeat a structure, but meet neither condition.
        """
        article = self._article[lead_container] or lead_container
        is_outside = records[0].start >= article.stop and lead_container.tag != "header"
        has_byline = partial(self._has_byline, may_be_heading=is_outside)
        if len(records) >= 2 and all(map(has_byline, records)):
            is_trailing = not self._prose_in(
                records[-1].stop, max(records[-1].stop, article.stop)
            )
            return is_outside or is_trailing and len(records) >= _MIN_RECORDS
        has_headings = all(
            self.blocks[record.start].element.tag in HEADINGS for record in records
        )
        parent_tokens = {
            word.lower() for word in _WORD.findall(records[0].parent.names)
        }
        is_body = (
            has_headings or bool(parent_tokens) and parent_tokens <= _CONTENT_WORDS
        )
        return len(records) >= _MIN_RECORDS and is_outside and not is_body

    def _has_byline(self, record: Element, may_be_heading: bool) -> bool:
        boundary_blocks = self.blocks[record.start], self.blocks[record.stop - 1]
        title_tags = words("h1 h2 h3") if may_be_heading else HEADINGS
        is_byline = (
            _is_label(b) and b.element.tag not in title_tags | _PART_TAGS
            for b in boundary_blocks
        )
        return record.stop - record.start > 1 and any(is_byline)

    def _listed(self, records: list[Element]) -> list[Element]:
        """Replace the records with their parent if it adds little other text, such as a title."""
        parent = records[0].parent
        records_prose = self._prose_in(records[0].start, records[-1].stop)
        is_list = math.isclose(
            records_prose, self._prose_in(parent.start, parent.stop), rel_tol=0.2
        )
        return [parent] if is_list else records


def _is_label(block: Block) -> bool:
    """Return whether a block is a heading or a short non-sentence, such as a name or date."""
    is_short = len(block.text) < 2 * _PROSE_CHARS and block.text[-1] not in ".!?。"
    return is_short or block.element.tag in HEADINGS

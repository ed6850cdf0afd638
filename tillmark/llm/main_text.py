"""Extract the main text of a web page using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Article paragraphs share a tag
path from the root and are long and punctuated, while menus and notices are short or link-heavy.

1. *Aggregate* each path's non-link text length and punctuation, and divide by its block count.
2. *Fuse* the ratios and totals into one score. Paths through a sidebar, a comment list or an
   element with a boilerplate name are down-weighted. Elements on the best path are exempt.
3. *Smooth* scores over the tree, so that headings and lists next to paragraphs share their score.
4. *Threshold* against the page's best path, and keep the blocks of the paths that pass. A
   link-heavy block is kept only if it lies between two other retained blocks.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm.batches import map_texts
from tillmark.llm.markup import HEADINGS, Block, Element, parse_blocks
from tillmark.llm.page_outline import FLOW_TAGS, Outline, is_linked

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?…،؟।。，、；：！？]")
# Classes containing digits identify individual elements and would split equivalent paths.
_DIGIT = re.compile(r"\d")
# Score multipliers for paths outside the story element. The second applies if it is an <article>.
_OUTSIDE_STORY, _OUTSIDE_ARTICLE = 0.1, 0.02
# Minimum score for a down-weighted path on a page with no headline: roughly a few paragraphs.
_MIN_AMBIGUOUS_SCORE = 8


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path from the root, with its ``first`` element and its block indices (``numbers``)."""

    parent: "_Path | None"
    first: Element
    numbers: list[int] = field(default_factory=list)
    ratio: float = 0.0
    fused: float = 0.0


def extract_main_text(
    pages: DataFrame,
    *,
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
) -> DataFrame:
    """Extract each page's article text, removing menus, notices, ads, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line between them. ``threshold`` is the fraction of the best
    score that a path must reach.

    Returns one row per input row: the ``keep`` columns, ``text`` and ``n_chars`` (its length in
    code points). Pages that are null, empty or have no content yield empty text. Pages are parsed
    in full regardless of length or nesting depth. All tied paths are kept. Duplicate rows produce
    identical results, and empty input returns no rows. Other columns are ignored, and an output
    column replaces any ``keep`` column with the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def extract_batch(batch: pa.BinaryArray) -> list:
        texts = [
            extract_page_text(page.decode(errors="replace"), threshold)
            for page in batch.to_pylist()
        ]
        return [texts, [len(text) for text in texts]]

    return map_texts(pages, html, keep, "text string, n_chars long", extract_batch)


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    outline = Outline(*parse_blocks(html.removeprefix("\ufeff")))
    blocks = outline.blocks
    paths = _build_tag_paths(outline)
    for path in paths:
        path.ratio, path.fused = _ratios([blocks[index] for index in path.numbers])
    best_path = _select_best_path(paths, outline)
    if best_path is None:
        return ""
    outline.clear(best_path.first)
    scores = _compute_weighted_scores(paths, outline)
    smoothed = _smooth_scores(scores, best_path, threshold, outline)
    cutoff = threshold * scores[best_path]
    candidates = [
        index for path in paths if smoothed[path] >= cutoff for index in path.numbers
    ]
    content_indices = {
        index for index in candidates if not is_linked(blocks[index])
    } | {outline.headline}
    first = min(content_indices - {None})
    last = max(content_indices - {None})
    selected = {
        index
        for index in [*candidates, *content_indices - {None}]
        if first <= index <= last
    }
    return "\n\n".join(blocks[index].text for index in sorted(selected))


def _build_tag_paths(outline: Outline) -> list[_Path]:
    """Build all tag paths, parents first. Each step is keyed by tag, classes and outline role."""
    root, *descendants = outline.elements
    paths = {None: _Path(None, root)}
    path_by_element = {root: paths[None]}
    for element in descendants:
        parent = path_by_element[element.parent]
        classes = tuple(
            name for name in element.classes.split() if not _DIGIT.search(name)
        )
        is_classless_container = not classes and element.tag not in FLOW_TAGS - {"td"}
        role = outline.holds_headline(
            element
        ), is_classless_container and outline.holds_prose(element)
        path_key = parent, element.tag, classes, outline.weights[element], role
        if path_key not in paths:
            paths[path_key] = _Path(parent, element)
        path_by_element[element] = paths[path_key]
    for index, block in enumerate(outline.blocks):
        path_by_element[block.element].numbers.append(index)
    return list(paths.values())


def _ratios(blocks: list[Block]) -> tuple[float, float]:
    """Return the path ratio and the fused score.

    The ratio is the geometric mean of text length and punctuation count per block. The fused score
    is the geometric mean of that ratio and the total text length.
    """
    text_blocks = [block for block in blocks if not is_linked(block)]
    if not text_blocks:
        return 0.0, 0.0
    text_length = sum(len(block.text) - block.link_chars for block in text_blocks)
    punctuation_count = 1 + sum(
        len(_PUNCTUATION.findall(block.text)) for block in text_blocks
    )
    ratio = math.sqrt(text_length * punctuation_count) / len(blocks)
    return ratio, math.sqrt(ratio * text_length)


def _compute_weighted_scores(
    paths: list[_Path], outline: Outline
) -> dict[_Path, float]:
    weights = outline.total_weights()
    outside_weight = (
        _OUTSIDE_ARTICLE if outline.story.tag == "article" else _OUTSIDE_STORY
    )
    location_weights = {
        path: 1 if _is_in_article(path, outline) else outside_weight for path in paths
    }
    return {
        path: path.fused * weights[path.first] * location_weights[path]
        for path in paths
    }


def _select_best_path(paths: list[_Path], outline: Outline) -> _Path | None:
    """Select the main text path, falling back to headings only if the article has nothing else."""
    scores = _compute_weighted_scores(paths, outline)
    candidates = [
        path for path in paths if scores[path] and _is_in_article(path, outline)
    ]
    if outline.headline is None:
        candidates = [
            path
            for path in candidates
            if scores[path] >= min(path.fused, _MIN_AMBIGUOUS_SCORE)
        ]
    return max(
        candidates, key=lambda p: (p.first.tag not in HEADINGS, scores[p]), default=None
    )


def _smooth_scores(
    scores: dict[_Path, float], best_path: _Path, threshold: float, outline: Outline
) -> dict[_Path, float]:
    """Return the higher of each path's own score and the score it inherits from surrounding text.

    Paragraphs, headings, lists and tables inherit the best score in their container. Containers
    inside the story element inherit the best path's score if they continue the main text.
    """
    container_by_path = {}
    container_scores = defaultdict(float)
    with_paragraphs = {
        path.parent for path in scores if path.first.tag not in ("td", "th", "tr")
    }
    for path, score in scores.items():
        tag = path.first.tag
        is_container = (
            tag not in FLOW_TAGS
            or tag == "td"
            and (path in with_paragraphs or path is best_path)
        )
        container_by_path[path] = (
            path if is_container else container_by_path[path.parent]
        )
        container_scores[container_by_path[path]] = max(
            container_scores[container_by_path[path]], score
        )

    passing_paths = [
        path for path, score in scores.items() if score >= threshold * scores[best_path]
    ]
    first = outline.headline
    last = max(path.numbers[-1] for path in passing_paths)
    if first is None:
        first = min(path.numbers[0] for path in passing_paths)
    weights = outline.total_weights()
    in_article = {None: False}
    smoothed = {}
    for path, score in scores.items():
        container = container_by_path[path]
        element = path.first
        contains_best = element.start <= best_path.numbers[0] < element.stop
        in_article[path] = (
            contains_best if element.tag == "article" else in_article[path.parent]
        )
        inherited_score = container_scores[container]
        if path.numbers and _is_in_article(path, outline):
            is_in_range = first <= path.numbers[0] <= last
            is_section = (
                outline.headline is not None and container.first.tag == "section"
            )
            is_continuation = in_article[path] or is_in_range or is_section
            # Text placed directly in a container also needs a ratio comparable to the main text's.
            if is_continuation and (
                container is not path or path.ratio >= threshold * best_path.ratio
            ):
                inherited_score = max(
                    inherited_score, scores[best_path] * weights[container.first]
                )
        smoothed[path] = max(
            score, inherited_score * weights[element] / (weights[container.first] or 1)
        )
    return smoothed


def _is_in_article(path: _Path, outline: Outline) -> bool:
    return any(
        outline.story.start <= index < outline.story.stop for index in path.numbers[:1]
    )

"""Score a page's tag paths by their text content (Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's paragraphs share a path from the root, and that path contains long, punctuated text.

1. *Aggregate*: sum the non-link characters and punctuation marks of each path's blocks.
2. *Fuse*: combine both sums, per block and per container, using a geometric mean.
3. *Smooth*: propagate scores to neighbouring paths, so that an article's headings, lists and quotes
   are boosted by its paragraphs. Scores decay at each `div` and never propagate into boilerplate.

Blocks are scored only by their path, so a one-word paragraph is retained along with the long ones.
"""

import re
from dataclasses import dataclass, field

from cvelake.llm.html_blocks import HEADING_TAGS, Block, Element

# Multiplier applied when a score propagates through a generic, non-semantic container.
SCORE_DECAY = 0.3
# Score multipliers for paths inside an element marked as the article, and inside `main`.
ARTICLE_WEIGHT = 8
MAIN_WEIGHT = 3
MAX_LINK_DENSITY = 0.6

# Tags, keywords (in class names, ids and roles) and headings that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond responses search share sharing side
    sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|header|text)", re.IGNORECASE
)
# Modifier classes such as `has-sidebar` or `tag-cookies` describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_PUNCTUATION = ".,;:!?。，、；：！？،।"
_GENERIC_CONTAINERS = frozenset("article center div main section td".split())


@dataclass(eq=False, slots=True)
class Path:
    """A tag path, stored as its `parent` path and last segment (`step`), with totals over its blocks.

    `single_blocks` counts its elements that contain exactly one block. If there are several, they act as paragraphs.
    """

    parent: "Path | None"
    step: str
    weight: float = 1
    fade: float = 1
    in_article: bool = False
    single_blocks: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    containers: set[int] = field(default_factory=set)
    score: float = 0

    @property
    def is_link_list(self) -> bool:
        return self.link_chars > MAX_LINK_DENSITY * self.chars and self.step != "h1"

    @property
    def fused(self) -> float:
        """The unsmoothed score, normalized per container so that one long article outranks many short comments."""
        if not self.blocks or self.is_link_list:
            return 0
        text_chars = self.chars - self.link_chars
        punctuation_count = self.punctuation + self.blocks
        ratio_product = (
            (text_chars / self.blocks)
            * (punctuation_count / self.blocks)
            * text_chars
            * punctuation_count
            / len(self.containers)
        )
        return self.weight * ratio_product**0.25

    def spelt(self, max_segments: int = 32) -> str:
        """Format the path like `body/div.post/p`, keeping only the last `max_segments` segments."""
        segments, path = [], self
        while path and len(segments) < max_segments:
            segments.append(path.step)
            path = path.parent
        return "/".join(reversed(segments))


@dataclass(slots=True)
class _ContentStats:
    """Content statistics for an element and its descendants. `chars` excludes link text."""

    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    is_article: bool = False
    is_titled_as_furniture: bool = False


def score_blocks(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[Path], list[float]]:
    """Return each block's path and its smoothed score, normalized by the page's maximum score."""
    paths, element_paths = _build_paths(
        elements, _compute_content_stats(elements, blocks)
    )
    for element_index, text, link_chars in blocks:
        path = element_paths[element_index]
        path.blocks += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.punctuation += sum(map(text.count, _PUNCTUATION))
        path.containers.add(elements[element_index].parent)
    max_score = _smooth_scores(paths)
    block_paths = [element_paths[block.element] for block in blocks]
    scores = [
        0.0 if path.is_link_list or not max_score else path.score / max_score
        for path in block_paths
    ]

    # A headline is often outside the article's container, so also smooth its score in document order.
    next_score = 0.0
    for block_index in reversed(range(len(blocks))):
        if block_paths[block_index].weight:
            if elements[blocks[block_index].element].tag == "h1":
                scores[block_index], next_score = (
                    max(scores[block_index], next_score),
                    0.0,
                )
            else:
                next_score = scores[block_index]
    return block_paths, scores


def _smooth_scores(paths: list[Path]) -> float:
    """Propagate the highest fused scores through the path tree, bottom-up then top-down, and return the maximum."""
    for path in paths:
        path.score = path.fused
    for path in reversed(paths[1:]):
        path.parent.score = max(
            path.parent.score, (1 if path.single_blocks > 1 else path.fade) * path.score
        )
    for path in paths[1:]:
        path.score = max(path.score, path.fade * path.parent.score)
    return max(path.score for path in paths)


def _compute_content_stats(
    elements: list[Element], blocks: list[Block]
) -> list[_ContentStats]:
    element_stats = [
        _ContentStats(has_main=element.tag == "main") for element in elements
    ]
    for element_index, text, link_chars in blocks:
        element, stats = elements[element_index], element_stats[element_index]
        stats.blocks += 1
        stats.chars += len(text) - link_chars
        stats.link_chars += link_chars
        if element.tag == "h1":
            stats.has_headline = True
            element_stats[element.parent].is_article = True
        elif (
            element.tag in HEADING_TAGS
            and element_index == element.parent + 1
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            element_stats[element.parent].is_titled_as_furniture = True
    for element, stats in zip(elements[:0:-1], element_stats[:0:-1]):
        parent_stats = element_stats[element.parent]
        parent_stats.blocks += stats.blocks
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.has_headline |= stats.has_headline
        parent_stats.has_main |= stats.has_main
    return element_stats


def _build_paths(
    elements: list[Element], element_stats: list[_ContentStats]
) -> tuple[list[Path], list[Path]]:
    """Return the distinct paths (parents first) and each element's path. Menus never share a path with other lists."""
    root = Path(None, "body")
    paths_by_key, element_paths = {(): root}, [root]
    for element_index, (element, stats) in enumerate(
        zip(elements[1:], element_stats[1:]), 1
    ):
        parent = element_paths[element.parent]
        is_boilerplate = _is_boilerplate(
            element, stats, parent.in_article, element_stats[0].chars
        )
        is_menu = stats.blocks > 1 and stats.link_chars > stats.chars
        segment = _path_segment(element, element_index, stats.blocks)
        if (key := (parent, segment, is_boilerplate, is_menu)) not in paths_by_key:
            paths_by_key[key] = (
                Path(parent, segment, 0, 0)
                if is_boilerplate
                else _create_path(parent, segment, element, stats)
            )
        element_paths.append(paths_by_key[key])
        paths_by_key[key].single_blocks += stats.blocks == 1
    return list(paths_by_key.values()), element_paths


def _path_segment(element: Element, element_index: int, block_count: int) -> str:
    """Return the tag, qualifying generic containers by class, or by index if they have no class and multiple blocks."""
    if element.tag not in _GENERIC_CONTAINERS:
        return element.tag
    classes = re.sub(r"\d+", "", element.classes).split()
    return (
        ".".join([element.tag, *classes])
        if classes or block_count < 2
        else f"{element.tag}[{element_index}]"
    )


def _create_path(
    parent: Path, segment: str, element: Element, stats: _ContentStats
) -> Path:
    has_article_markup = element.tag == "article" or bool(
        _ARTICLE_NAME_PATTERN.search(element.names)
    )
    weight = (
        ARTICLE_WEIGHT
        if has_article_markup or stats.is_article
        else MAIN_WEIGHT if element.tag == "main" else 1
    )
    is_article_part = parent.in_article or (
        element.tag == "section" and parent.weight > 1
    )
    is_content_cell = element.tag == "td" and stats.blocks < 2 and parent.weight > 1
    decay = (
        SCORE_DECAY
        if element.tag in _GENERIC_CONTAINERS
        and not (is_article_part or is_content_cell)
        else 1
    )
    return Path(
        parent,
        segment,
        parent.weight and max(parent.weight, weight),
        decay,
        parent.in_article or has_article_markup,
    )


def _is_boilerplate(
    element: Element, stats: _ContentStats, in_article: bool, page_chars: int
) -> bool:
    """Check whether an element is boilerplate. Article wrappers (regardless of name) and article headers are exempt."""
    wraps_article = (
        stats.has_headline and 2 * stats.chars > page_chars and element.tag != "header"
    )
    if wraps_article or stats.has_main:
        return False
    # Ignore a heading's id, since it only repeats the heading text.
    markers = _find_boilerplate_words(
        element.classes if element.tag in HEADING_TAGS else element.names
    )
    markers |= BOILERPLATE_TAGS & {element.tag}
    if in_article or _ARTICLE_NAME_PATTERN.search(element.names):
        markers -= {"header"}
    return bool(markers) or stats.is_titled_as_furniture


def _find_boilerplate_words(names: str) -> frozenset[str]:
    normalized_names = _MODIFIER_CLASS_PATTERN.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    )
    return BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", normalized_names))

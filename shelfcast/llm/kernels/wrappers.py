"""Align pages with their site's wrapper using simple tree matching, and separate articles from boilerplate.

A *shape* is a tree of labels: ``[label, [child shapes]]``. A *wrapper* is a site template built by merging page shapes.
"""

from __future__ import annotations

from zlib import crc32

from shelfcast.llm.kernels.dom import BOILERPLATE_TAGS, PROSE_TAGS, Element

Shape = list

# Elements are aligned breadth-first up to these limits, which bound the matching cost. The rest are identified by label.
MAX_ALIGNED_ELEMENTS = 600
MAX_ALIGNED_CHILDREN = 48
# A container is treated as a menu if more than this fraction of its text is link text.
MAX_LINK_DENSITY = 0.6
# Minimum fraction of an element's text that a child must contain to be treated as the whole article.
MIN_ARTICLE_SHARE = 0.75


def build_shape(page: Element) -> Shape:
    queue = [(page, [page.label, []])]
    for element, (_, children) in queue:
        for child in element.elements()[
            : min(MAX_ALIGNED_CHILDREN, MAX_ALIGNED_ELEMENTS - len(queue))
        ]:
            children.append([child.label, []])
            queue.append((child, children[-1]))
    return queue[0][1]


def match_trees(left: Shape, right: Shape) -> tuple[int, tuple]:
    """Return ``(size, matching)`` for the maximum top-down matching that preserves sibling order (Yang, 1991).

    A matching lists pairs of children as ``(index in left, index in right, subtree matching)``.
    """
    if left[0] != right[0]:
        return 0, ()
    best = [(0, ())] * (len(right[1]) + 1)
    for row, left_child in enumerate(left[1]):
        prev_best, best = best, best[:1]
        for column, right_child in enumerate(right[1]):
            (size, submatching), (prev_size, pairs) = (
                match_trees(left_child, right_child),
                prev_best[column],
            )
            best_skip = (
                prev_best[column + 1]
                if prev_best[column + 1][0] >= best[-1][0]
                else best[-1]
            )
            best.append(
                (prev_size + size, (*pairs, (row, column, submatching)))
                if prev_size + size > best_skip[0]
                else best_skip
            )
    return best[-1][0] + 1, best[-1][1]


def merged(wrapper: Shape, page: Shape, matching: tuple | None = None) -> Shape:
    """Return the wrapper with the page's unmatched subtrees inserted between matched siblings, up to the child limit."""
    matching = match_trees(wrapper, page)[1] if matching is None else matching
    wrapper_children = wrapper[1]
    page_children = page[1]
    children = []
    capacity = MAX_ALIGNED_CHILDREN - len(wrapper_children)
    next_row = 0
    next_column = 0
    for row, column, submatching in (
        *matching,
        (len(wrapper_children), len(page_children), None),
    ):
        added = page_children[next_column:column][:capacity]
        children += [*wrapper_children[next_row:row], *added]
        if submatching is not None:
            children.append(
                merged(wrapper_children[row], page_children[column], submatching)
            )
        capacity = capacity - len(added)
        next_row = row + 1
        next_column = column + 1
    return [wrapper[0], children]


def assign_slots(page: Element, wrapper: Shape, matching: tuple | None = None) -> None:
    """Set each element's slot path from its matching wrapper node, or from its parent and label hash if unmatched."""
    matching = (
        match_trees(wrapper, build_shape(page))[1] if matching is None else matching
    )
    matches_by_position = {
        column: (row, submatching) for row, column, submatching in matching
    }
    for position, child in enumerate(page.elements()):
        row, submatching = matches_by_position.get(position, (None, ()))
        child.slot = (
            f"{page.slot}/x{crc32(child.label.encode()):x}"
            if row is None
            else f"{page.slot}/{row}"
        )
        assign_slots(child, ["", []] if row is None else wrapper[1][row], submatching)


def is_aligned(element: Element) -> bool:
    """Return whether ``assign_slots`` matched the element to a wrapper node."""
    return "/x" not in element.slot


def remove_boilerplate(element: Element, in_article: bool = False) -> None:
    """Remove menus and elements marked up as boilerplate, unless they contain the article or its headline."""
    in_article |= element.tag == "article"
    for child in element.elements():
        if child.is_furniture and not _contains_article(child, in_article):
            child.children = []
        remove_boilerplate(child, in_article)
        if not in_article and _is_menu(child):
            child.children = []
    element.children = [
        child
        for child in element.children
        if type(child) is not Element or child.children
    ]


def _contains_article(element: Element, in_article: bool) -> bool:
    tags = {node.tag for node in element.descendants()}
    if in_article or "article" in tags or element.tag == "form":
        return "main" in tags or _has_headline(element)
    return (
        "main" in tags
        or element.tag not in BOILERPLATE_TAGS
        and _looks_like_article(element)
    )


def _looks_like_article(element: Element) -> bool:
    """Check for a headline and multiple paragraphs, since a single paragraph may be just a tagline or lead."""
    return (
        _has_headline(element)
        and sum(block.tag == "p" for block in element.blocks()) > 1
    )


def _has_headline(element: Element) -> bool:
    return any(block.tag == "h1" for block in element.blocks())


def _is_menu(element: Element) -> bool:
    link_length = sum(block.linked for block in element.blocks())
    return element.tag not in (
        "article",
        "main",
        "p",
        "h1",
    ) and link_length > MAX_LINK_DENSITY * _text_length(element)


def _text_length(element: Element) -> int:
    return sum(len(block.text) for block in element.blocks())


def find_article(element: Element) -> Element:
    """Return the smallest element containing the article, using semantic tags or falling back to text length."""
    containers = [child for child in element.elements() if child.tag not in PROSE_TAGS]
    if element.tag == "article" or not containers:
        return element
    candidates = [
        child
        for child in containers
        if any(node.tag in ("article", "main") for node in child.descendants())
    ]
    child = (
        _find_marked_article(element, candidates)
        if candidates
        else _find_unmarked_article(element, containers)
    )
    return element if child is None else find_article(child)


def _find_marked_article(element: Element, candidates: list[Element]) -> Element | None:
    """Return the only candidate with a headline, or else one that dominates by length and is too long to be a teaser."""
    with_headline = list(filter(_has_headline, candidates))
    longest = max(candidates, key=_text_length)
    if len(with_headline) == 1:
        return with_headline[0]
    if element.tag == "main" and not with_headline and _has_headline(element):
        return None
    min_length = max(
        MIN_ARTICLE_SHARE * sum(map(_text_length, candidates)),
        (1 - MIN_ARTICLE_SHARE) * _text_length(element),
    )
    return longest if _text_length(longest) >= min_length else None


def _find_unmarked_article(
    element: Element, containers: list[Element]
) -> Element | None:
    """Return the only child with a headline if it looks like an article and is long enough.

    Otherwise, return the child with nearly all the text, provided no sibling has a headline. Return None if there is
    prose alongside the containers, since the article then extends beyond any one of them.
    """
    if (
        any(child.tag in PROSE_TAGS for child in element.children)
        or element.tag
        and element.own_blocks()
    ):
        return None
    with_headline = list(filter(_has_headline, containers))
    longest = max(containers, key=_text_length)
    if (
        len(with_headline) == 1
        and _looks_like_article(with_headline[0])
        and _text_length(with_headline[0])
        >= (1 - MIN_ARTICLE_SHARE) * _text_length(element)
    ):
        return with_headline[0]
    return (
        longest
        if with_headline in ([], [longest])
        and _text_length(longest) >= MIN_ARTICLE_SHARE * _text_length(element)
        else None
    )

"""Match a page against its host's wrapper and extract the article from the slots."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, islice
from typing import NamedTuple
from zlib import crc32

from tracklight.llm.pages.tokens import BOILERPLATE_MARKER, TEXT, Node, get_tag
from tracklight.llm.pages.wrappers import (
    GROUP,
    Term,
    alike,
    flatten_groups,
    generalise_label,
    fold_long_sequences,
    wrapper_of,
)

# Elements that make up prose but never act as the container of a whole article.
_PROSE_TAGS = frozenset(
    f"{TEXT} address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
_HEADINGS = frozenset({"h1", "h2", "h3"})
# Minimum count and fraction of pages for text to be treated as template. Its slot must also never vary.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.05
# Container score multipliers for elements marked up as article content or boilerplate.
_DECLARED_ARTICLE = 10.0
_DECLARED_FURNITURE = 1e-4
# The smallest element containing the title and this many prose characters gets the same boost as an <article>.
_MIN_ARTICLE_LENGTH = 100
# Number of leading <h1> elements considered as title candidates; later ones are section headings.
_LEADING_HEADINGS = 4
_BOILERPLATE_WEIGHT = 1e-2
_VIOLATION_COST = 10.0


@dataclass(eq=False)
class _Match:
    """A page node paired with the wrapper term it matches."""

    node: Node
    term: Term
    is_listed: bool
    children: list[_Match]

    @property
    def tag(self) -> str:
        return get_tag(self.node.label)

    @property
    def is_furniture(self) -> bool:
        return self.node.label.endswith(BOILERPLATE_MARKER)

    @property
    def is_header(self) -> bool:
        return "header" in self.node.label.lower()


class _Block(NamedTuple):
    text: str
    is_title: bool
    is_template: bool


def main_text(page: Node, wrapper: Term | None) -> str:
    """Return the article text, one block per line. If no wrapper is given, infer one from this page alone."""
    root = _match_node(
        page, wrapper or fold_long_sequences(wrapper_of(page)), is_listed=False
    )
    num_pages = root.term.count
    min_template_count = (
        max(_TEMPLATE_PAGES, _TEMPLATE_SHARE * num_pages)
        if num_pages >= _TEMPLATE_PAGES
        else math.inf
    )
    titles = islice(_find_titles([root], min_template_count), _LEADING_HEADINGS)
    title_path, title = max(
        titles, key=lambda candidate: len(candidate[0]), default=([root], None)
    )
    _, path = max(
        _score_containers([root], 1.0, min_template_count, title_path[-1]),
        key=lambda scored: scored[0],
    )
    if path[-1].is_furniture and path[-1].tag != "form":
        return ""
    parts = [
        part
        for part in _expand_to_article(path, title)
        if part is path[-1] or not part.is_furniture
    ]
    blocks = [
        block
        for part in parts
        for block in _extract_blocks(part, min_template_count, is_content=True)
    ]
    if (
        title
        and title_path[-1] in path
        and parts[0].tag != "article"
        and not any(block.is_title for block in blocks)
    ):
        # A heading whose only common ancestor with the text is the root is the site name, unless it varies by page.
        if len(title_path) > 1 or any(
            child.term.checksum is None for child in title.children
        ):
            blocks[:0] = _extract_blocks(title, min_template_count, is_content=True)
    # If a host has only duplicates of one article, the title or even the whole article looks like template text.
    has_variable_text = not all(block.is_template for block in blocks)
    return "\n".join(
        block.text
        for block in blocks
        if block.is_title or not (has_variable_text and block.is_template)
    )


def _match_node(node: Node, term: Term, is_listed: bool) -> _Match:
    slots = [
        (member, child_index if child.repeated else None)
        for child_index, child in enumerate(term.children)
        for member in (child.children if child.label == GROUP else [child])
    ]
    children = []
    for child, index in zip(node.children, _align_nodes(node.children, slots)):
        matched_term, group_id = (
            (fold_long_sequences(wrapper_of(child)), None)
            if index is None
            else slots[index]
        )
        children.append(
            _match_node(child, matched_term, is_listed=group_id is not None)
        )
    return _Match(node, term, is_listed, children)


def _align_nodes(
    nodes: Sequence[Node], slots: Sequence[tuple[Term, int | None]]
) -> list[int | None]:
    """Return the slot index for each node, or None if no slot matches its label.

    Each slot pairs a term with the id of its repeated group, if any. Ambiguous parses are resolved by minimising
    wrapper violations and mismatches between nodes and their terms.
    """
    by_label: dict[str, list[int]] = {}
    for index, (term, _) in enumerate(slots):
        by_label.setdefault(term.label, []).append(index)
    is_unambiguous = len(by_label) == len(slots)
    for node in nodes:
        if (
            node.label not in by_label
            and "." in node.label
            and generalise_label(node.label) in by_label
        ):
            by_label[node.label] = by_label[generalise_label(node.label)]
    if is_unambiguous:
        return [by_label.get(node.label, [None])[0] for node in nodes]

    cumulative_required = [0, *accumulate(not term.optional for term, _ in slots)]
    if cumulative_required[-1] == len(slots) and [node.label for node in nodes] == [
        term.label for term, _ in slots
    ]:
        return list(range(len(slots)))
    child_labels = [
        {member.label for member in flatten_groups(term.children)} for term, _ in slots
    ]

    def count_violations(source: int, target: int) -> int:
        if target > source:
            return cumulative_required[target] - cumulative_required[source + 1]
        return int(slots[target][1] is None or slots[target][1] != slots[source][1])

    def score_mismatch(node: Node, index: int) -> float:
        """Return the cost of matching a node to a slot. An exact text match breaks structural ties."""
        labels = {
            (
                child.label
                if child.label in child_labels[index]
                else generalise_label(child.label)
            )
            for child in node.children
        }
        checksums = {
            child.checksum for child in slots[index][0].children if child.count > 1
        } - {None}
        text_match = (
            any(crc32(child.text.encode()) in checksums for child in node.children)
            if checksums
            else 0.5
        )
        return len(labels ^ child_labels[index]) + (1 - text_match) / 2

    def find_best_transitions(
        targets: list[int],
    ) -> Iterator[tuple[int, tuple[float, int]]]:
        """Yield the lowest-cost transition into each target slot.

        Only three sources need checking: the best earlier slot, the best in the same repeated group, and the best
        overall.
        """
        ranked = sorted(costs, key=costs.get)
        best_by_group = {
            slots[index][1]: index for index in reversed(ranked) if index >= 0
        }
        pending, best_earlier = list(reversed(costs)), []
        for index in targets:
            while pending and pending[-1] < index:
                best_earlier = [
                    min(
                        [*best_earlier, pending.pop()],
                        key=lambda source: score_transition(source, index),
                    )
                ]
            candidates = (
                *best_earlier,
                ranked[0],
                best_by_group.get(slots[index][1], ranked[0]),
            )
            yield index, min(score_transition(source, index) for source in candidates)

    def score_transition(source: int, target: int) -> tuple[float, int]:
        return (
            costs[source] + _VIOLATION_COST * count_violations(source, target),
            source,
        )

    costs, backpointers = {-1: 0.0}, []
    for node in (node for node in nodes if node.label in by_label):
        transitions = dict(find_best_transitions(by_label[node.label]))
        costs = {
            index: cost + score_mismatch(node, index)
            for index, (cost, _) in transitions.items()
        }
        backpointers.append(transitions)
    index, reversed_path = (
        min(costs, key=lambda last: score_transition(last, len(slots))),
        [],
    )
    for transitions in reversed(backpointers):
        reversed_path.append(index)
        index = transitions[index][1]
    return [reversed_path.pop() if node.label in by_label else None for node in nodes]


def _find_titles(
    path: list[_Match], min_template_count: float
) -> Iterator[tuple[list[_Match], _Match]]:
    """Yield ``(path, heading)`` for non-template ``<h1>``s. The path ends at the nearest ancestor with enough prose."""
    for child in path[-1].children:
        if child.tag != "h1":
            if child.children and (not child.is_furniture or child.is_header):
                yield from _find_titles([*path, child], min_template_count)
        elif not child.is_furniture and not all(
            block.is_template
            for block in _extract_blocks(child, min_template_count, True)
        ):
            ancestors = list(path)
            while (
                len(ancestors) > 1
                and _total_prose_length(ancestors[-1].term, min_template_count)
                < _MIN_ARTICLE_LENGTH * ancestors[-1].term.count
            ):
                ancestors.pop()
            yield ancestors, child
            return


def _score_containers(
    path: list[_Match],
    weight: float,
    min_template_count: float,
    title_container: _Match,
) -> Iterator[tuple[float, list[_Match]]]:
    """Yield ``(score, path)`` for each candidate container, scored by weighted mean prose length across the host."""
    element = path[-1]
    if element.is_furniture:
        weight *= _DECLARED_FURNITURE
    elif element.tag in ("article", "main") and not element.is_listed:
        weight *= _DECLARED_ARTICLE
    if element is title_container:
        weight *= _DECLARED_ARTICLE
    yield weight * _direct_prose_length(
        element.term, min_template_count
    ) / element.term.count, path
    for child in element.children:
        if child.tag not in _PROSE_TAGS:
            yield from _score_containers(
                [*path, child], weight, min_template_count, title_container
            )


def _direct_prose_length(term: Term, min_template_count: float) -> float:
    """Return the weighted count of prose characters directly inside a term, summed over all its matches."""
    if term.label == TEXT:
        is_prose = (
            not _is_template(term, min_template_count)
            and 2 * term.linked <= term.characters
        )
        return term.characters * (1.0 if is_prose else _BOILERPLATE_WEIGHT)
    children = (
        child
        for child in term.children
        if child.label == GROUP or get_tag(child.label) in _PROSE_TAGS
    )
    return sum(
        _direct_prose_length(child, min_template_count)
        for child in children
        if not child.label.endswith(BOILERPLATE_MARKER)
    )


def _total_prose_length(term: Term, min_template_count: float) -> float:
    """Like ``_direct_prose_length``, but count prose at any depth and exclude the title."""
    if term.label.endswith(BOILERPLATE_MARKER) or get_tag(term.label) == "h1":
        return 0.0
    return (
        _direct_prose_length(term, min_template_count)
        if term.label == TEXT
        else sum(
            _total_prose_length(child, min_template_count) for child in term.children
        )
    )


def _expand_to_article(path: list[_Match], title: _Match | None) -> list[_Match]:
    """Expand the top-scoring container to its enclosing ``<article>``, or to its sibling sections and heading."""
    depth = len(path) - 1
    while depth and path[depth].tag != "article" and not path[depth].is_furniture:
        depth -= 1
    if path[depth].tag == "article" and not path[depth].is_furniture:
        return [path[depth]]
    depth = len(path) - 1
    while (
        depth > 1
        and len(path[depth - 1].children) == 1
        and _is_single_child_container(path[depth - 1], path[depth])
    ):
        depth -= 1
    depth = next(
        (level for level in (depth, depth - 1) if level > 0 and path[level].is_listed),
        depth,
    )
    if depth == 0:
        return [_trim_before_title(path[0], title)]
    container = path[depth]
    siblings = path[depth - 1].children
    title_index = siblings.index(title) if title in siblings else len(siblings)
    container_index = siblings.index(container)
    has_specific_label = container.node.label not in ("div", "td", "tr")

    def is_section(i: int, sibling: _Match) -> bool:
        continues_prose = i > title_index and all(
            child.tag in _PROSE_TAGS for child in sibling.children
        )
        has_same_label = sibling.node.label == container.node.label
        # A long list may be interrupted, e.g. by an image, but not by the title.
        continues_list = (
            container.is_listed
            and sibling.is_listed
            and alike(sibling.term, container.term)
        )
        continues_list &= (i > title_index) == (container_index > title_index)
        return sibling.term is container.term or (
            has_same_label and (has_specific_label or continues_prose or continues_list)
        )

    section_indices = [
        i for i, sibling in enumerate(siblings) if is_section(i, sibling)
    ]

    def is_article_text(i: int, sibling: _Match) -> bool:
        if i > title_index or section_indices[0] < i < section_indices[-1]:
            return sibling.tag in _PROSE_TAGS
        return i < section_indices[0] and sibling.tag in _HEADINGS

    return [
        sibling
        for i, sibling in enumerate(siblings)
        if is_section(i, sibling) or is_article_text(i, sibling)
    ]


def _is_single_child_container(parent: _Match, child: _Match) -> bool:
    """Return whether ``parent`` only wraps this single child on all of the host's pages."""
    return len(parent.term.children) == 1 and not (
        child.is_listed or child.is_furniture or parent.is_furniture
    )


def _trim_before_title(page: _Match, title: _Match | None) -> _Match:
    """Drop the children before the title, for articles that have no container element."""
    return (
        replace(page, children=page.children[page.children.index(title) :])
        if title in page.children
        else page
    )


def _extract_blocks(
    element: _Match, min_template_count: float, is_content: bool
) -> Iterator[_Block]:
    """Yield a node's text blocks, skipping boilerplate and link lists. Titles are kept even in a header or link."""
    is_title = element.tag == "h1"
    for child in [element] if element.node.label == TEXT else element.children:
        node, term = child.node, child.term
        if node.label != TEXT:
            if not child.is_furniture or child.is_header:
                yield from _extract_blocks(
                    child, min_template_count, is_content and not child.is_furniture
                )
        elif is_title or (
            is_content
            and (
                2 * term.linked <= term.characters or 2 * node.linked <= len(node.text)
            )
        ):
            yield _Block(
                node.text,
                is_title,
                _is_template(term, min_template_count)
                and term.checksum == crc32(node.text.encode()),
            )


def _is_template(term: Term, min_template_count: float) -> bool:
    """Return whether a term's text is constant and occurs at least ``min_template_count`` times."""
    return term.checksum is not None and term.count >= min_template_count

"""Wrapper induction: infer union-free regular expressions over page blocks by sequence alignment."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import filterfalse, groupby, takewhile
from zlib import crc32

from tracklight.llm.pages.tokens import BOILERPLATE_MARKER, TEXT, Node, get_tag

GROUP = "#group"
# Placeholder element names: a wildcard for names unknown to the wrapper, and a sentinel that matches no element.
_ANY_NAME, _COLLAPSED = "*", "~"

# Adjacent siblings with these tags are treated as a list, even before a second page shows that their count varies.
_LIST_TAGS = frozenset({TEXT, "li", "p"})
_MAX_TANDEM_REPEAT_LENGTH = 4
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Above this sequence length, similar adjacent siblings of any tag are treated as a list based on a single page.
_LONG_SEQUENCE_THRESHOLD = 48
# Content seen only once, or at most at this frequency, is page-specific. Template text is far more frequent.
_RARE_SHARE = 0.02
# If siblings with the same tag have more rare names than this, the names are assumed to be generated per page.
_DISTINCT_NAMES_THRESHOLD = 48


@dataclass
class Term:
    """An element, a text node or a ``GROUP`` of adjacent siblings, with statistics over all its matches.

    ``count`` is the number of matches. Text terms also track total ``characters`` and how many were ``linked``.
    A text term is a constant while all matches share one ``checksum``, and a slot once ``checksum`` is None.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    count: int = 1
    characters: int = 0
    linked: int = 0
    checksum: int | None = None

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda term: list(vars(term).values()), separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> Term:
        def build_term(label: str, children: list, *field_values: int) -> Term:
            return cls(label, [build_term(*child) for child in children], *field_values)

        return build_term(*json.loads(text))

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def __str__(self) -> str:
        """Format the term in regular expression notation, with ``#const`` and ``#slot`` for text terms."""
        children_str = " ".join(map(str, self.children))
        if self.label == TEXT:
            body = "#slot" if self.checksum is None else "#const"
        else:
            body = (
                f"({children_str})"
                if self.label == GROUP
                else f"{self.label}[{children_str}]"
            )
        return body + ("", "+", "?", "*")[2 * self.optional + self.repeated]


def flatten_groups(terms: list[Term]) -> list[Term]:
    """Return the terms with each group replaced by its members."""
    return [
        member
        for term in terms
        for member in (term.children if term.label == GROUP else [term])
    ]


def generalise_label(label: str, name: str = _ANY_NAME) -> str:
    """Replace the element name in a label with ``name``, keeping only the tag and boilerplate marker."""
    return f"{get_tag(label)}.{name}" + BOILERPLATE_MARKER * label.endswith(
        BOILERPLATE_MARKER
    )


def wrapper_of(node: Node) -> Term:
    """Build the wrapper for a single page."""
    if node.label == TEXT:
        return Term(
            TEXT,
            characters=len(node.text),
            linked=node.linked,
            checksum=crc32(node.text.encode()),
        )
    terms: list[Term] = []
    for label, run in groupby(
        map(wrapper_of, node.children), key=lambda term: term.label
    ):
        terms += (
            [reduce(_merge_as_repetition, run)] if get_tag(label) in _LIST_TAGS else run
        )
    return Term(node.label, terms)


def fold_long_sequences(term: Term) -> Term:
    """Recursively fold runs in the long sequences of a term with no alignment counterpart. Mutates ``term``."""
    if term.label != GROUP and len(term.children) > _LONG_SEQUENCE_THRESHOLD:
        _drop_page_specific_names(term)
        term.children = _fold_runs(term.children, term.count)
    for child in term.children:
        fold_long_sequences(child)
    return term


def generalised(one: Term, other: Term) -> Term:
    """Merge two terms with the same label into one that matches whatever either does. Both may be mutated."""
    if [term.label for term in flatten_groups(one.children)] != [
        term.label for term in flatten_groups(other.children)
    ]:
        _drop_page_specific_names(one, other)
    if one.label == GROUP:
        one.children = _merge_members(one, other)
    elif one.children or other.children:
        one.children = _merge_sequences(
            one.children, other.children, one.count + other.count
        )
    one.optional |= other.optional
    one.repeated |= other.repeated
    one.count += other.count
    one.characters += other.characters
    one.linked += other.linked
    if one.checksum != other.checksum:
        one.checksum = None
    return one


def compact_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Collapse rare subtrees into slots, largest first, until the wrapper fits ``max_terms`` or none are left.

    Slots preserve the text statistics. Frequent terms are always kept, so the result may exceed ``max_terms``.
    """
    excess = wrapper.size() - max_terms
    if excess <= 0:
        return wrapper

    def is_rare(term: Term) -> bool:
        return all(
            member.count <= _RARE_SHARE * wrapper.count
            for member in flatten_groups([term])
        )

    def iter_rare_sizes(term: Term) -> Iterator[tuple[int, Term]]:
        yield sum(child.size() for child in term.children if is_rare(child)), term
        for child in filterfalse(is_rare, term.children):
            yield from iter_rare_sizes(child)

    for rare_size, parent in sorted(
        iter_rare_sizes(wrapper), key=lambda entry: -entry[0]
    ):
        slots = _collapse_to_slots(list(filter(is_rare, parent.children)))
        size_reduction = rare_size - sum(slot.size() for slot in slots)
        if excess > 0 and size_reduction > 0:
            parent.children = [*filterfalse(is_rare, parent.children), *slots]
            excess -= size_reduction
    return wrapper


def _collapse_to_slots(terms: list[Term]) -> list[Term]:
    """Aggregate the terms' text statistics into one placeholder element per tag. Placeholders match no node."""
    slots: dict[str, Term] = {}
    for term in flatten_groups(terms):
        slot = slots.setdefault(generalise_label(term.label, _COLLAPSED), Term(TEXT))
        for text_term in _iter_text_terms(term):
            slot.characters += text_term.characters
            slot.linked += text_term.linked
    return [Term(label, [slot], optional=True) for label, slot in slots.items()]


def _iter_text_terms(term: Term) -> Iterator[Term]:
    if term.label == TEXT:
        yield term
    for child in term.children:
        yield from _iter_text_terms(child)


def _drop_page_specific_names(*parents: Term) -> None:
    """Replace page-specific child names, such as generated heading ids, with the wildcard label for their tag."""
    members = [
        member for parent in parents for member in flatten_groups(parent.children)
    ]
    parent_matches = sum(parent.count for parent in parents)
    counts: Counter[str] = Counter()
    for member in members:
        counts[member.label] += member.count
    rare = {
        label: generalise_label(label)
        for label in counts
        if "." in label and counts[label] <= max(1, _RARE_SHARE * parent_matches)
    }
    wildcards = {
        label
        for label, n in Counter(rare.values()).items()
        if n > _DISTINCT_NAMES_THRESHOLD or label in counts
    }
    if not wildcards:
        return
    for member in members:
        if rare.get(member.label) in wildcards:
            member.label = rare[member.label]
    for parent in parents:
        terms: list[Term] = []
        for term in parent.children:
            if term.label == GROUP:
                term.children = _merge_members(term)
            # Adjacent optional terms that differed only by name represent the same position on different pages.
            if (
                term.label in wildcards
                and terms
                and term.optional
                and terms[-1].optional
                and alike(terms[-1], term)
            ):
                generalised(terms[-1], term)
                terms[-1].repeated |= terms[-1].count > parent.count
            else:
                terms.append(term)
        parent.children = terms


def alike(one: Term, other: Term) -> bool:
    """Return whether two siblings may repeat each other. A title block never matches a block without a heading."""
    if _term_similarity(one, other) <= 1:
        return False
    left, right = (
        _HEADINGS & {get_tag(child.label) for child in flatten_groups(term.children)}
        for term in (one, other)
    )
    return bool(left and right) or not (_has_title(one) or _has_title(other))


def _has_title(term: Term) -> bool:
    return any(
        get_tag(child.label) == "h1" and not child.optional for child in term.children
    )


def _text_signature(term: Term) -> tuple | int | None:
    """Return a signature that identifies a constant term, or None if the term contains a slot."""
    if term.label == TEXT:
        return term.checksum
    parts = tuple(
        takewhile(lambda part: part is not None, map(_text_signature, term.children))
    )
    return (term.label, parts) if len(parts) == len(term.children) else None


def _has_constant_text(term: Term, parent_matches: int) -> bool:
    """Return whether a term has constant text and is not rare relative to its parent's match count."""
    return (
        term.count > max(1, _RARE_SHARE * parent_matches)
        and _text_signature(term) is not None
    )


def _merge_as_repetition(one: Term, following: Term) -> Term:
    """Merge two adjacent terms with the same label into one repeated term."""
    both_optional = one.optional and following.optional
    term = generalised(one, following)
    term.optional, term.repeated = both_optional, True
    return term


def _merge_sequences(
    left: list[Term], right: list[Term], parent_matches: int
) -> list[Term]:
    """Align and merge two sequences. Unmatched terms become optional unless they repeat adjacent terms."""
    if max(len(left), len(right)) > _LONG_SEQUENCE_THRESHOLD:
        shared = set(map(_text_signature, left)) & set(map(_text_signature, right)) - {
            None
        }
        left, right = (
            (
                _fold_runs(terms, parent_matches, shared)
                if len(terms) > _LONG_SEQUENCE_THRESHOLD
                else terms
            )
            for terms in (left, right)
        )
    labels = [term.label for term in left]
    if labels == [term.label for term in right] and (
        GROUP not in labels or all(map(alike, left, right))
    ):
        return list(map(generalised, left, right))
    terms = []
    for one, other in _align_with_anchors(left, right, parent_matches):
        if one and other and one.label != other.label:
            one.optional = True
            one = _make_repeated_group([one])
            other = _make_repeated_group([other])
        terms.append(generalised(one, other) if one and other else one or other)
        if not (one and other or terms[-1].optional):
            fold_long_sequences(terms[-1]).optional = True
    while _fold_tandem_repeat(terms) or _extend_group(terms, parent_matches):
        continue
    return terms


def _fold_runs(
    terms: list[Term], parent_matches: int, shared_signatures: Collection = ()
) -> list[Term]:
    """Fold each segment of recurring similar siblings into a repeated group, leaving other terms in order.

    Segments never cross the title or constant text, including text shared with the other sequence (``shared_signatures``).
    """

    def is_anchor(term: Term) -> bool:
        return (
            get_tag(term.label) == "h1"
            or _has_constant_text(term, parent_matches)
            or _text_signature(term) in shared_signatures
        )

    folded: list[Term] = []
    for is_anchor_run, run in groupby(terms, is_anchor):
        segments = (
            ([term] for term in run) if is_anchor_run else _split_segments(list(run))
        )
        folded += [
            segment[0] if len(segment) == 1 else _make_repeated_group(segment)
            for segment in segments
        ]
    return folded


def _split_segments(terms: list[Term]) -> Iterator[list[Term]]:
    """Split a sequence at boundaries that no cluster of similar terms spans, and around outlier blocks."""
    clusters_by_label: dict[str, list[int]] = {}
    cluster_ids = []
    for i, term in enumerate(terms):
        representatives = clusters_by_label.setdefault(term.label, [])
        cluster_ids.append(
            next((j for j in representatives if alike(terms[j], term)), i)
        )
        if cluster_ids[-1] == i:
            representatives.append(i)
    cluster_sizes = Counter(cluster_ids)

    def is_outlier(i: int) -> bool:
        return cluster_sizes[cluster_ids[i]] == 1 and (
            len(clusters_by_label[terms[i].label]) > 1 or _has_title(terms[i])
        )

    for _, run in groupby(range(len(terms)), is_outlier):
        indices = list(run)
        last_index = {cluster_ids[i]: i for i in indices}
        start = end = indices[0]
        for i in indices:
            end = max(end, last_index[cluster_ids[i]])
            if i == end:
                yield terms[start : end + 1]
                start = end + 1


def _align_with_anchors(
    left: list[Term], right: list[Term], parent_matches: int
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align like ``_align_sequences``. If both sequences are long, anchor on matching blocks and align only the gaps."""
    if min(len(left), len(right)) <= _LONG_SEQUENCE_THRESHOLD:
        yield from _align_sequences(left, right, parent_matches)
        return
    keys = (
        [(term.label, _text_signature(term)) for term in terms]
        for terms in (left, right)
    )
    i = j = 0
    for left_start, right_start, length in SequenceMatcher(
        None, *keys
    ).get_matching_blocks():
        yield from _align_sequences(
            left[i:left_start], right[j:right_start], parent_matches
        )
        i, j = left_start + length, right_start + length
        yield from zip(left[left_start:i], right[right_start:j])


def _align_sequences(
    left: list[Term], right: list[Term], parent_matches: int
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield the alignment that maximises similarity plus exact text matches. Unmatched terms are paired with None."""

    def score_pair(one: Term, other: Term) -> float:
        if (one.label == GROUP) == (other.label == GROUP):
            return _term_similarity(one, other)
        group, term = (one, other) if one.label == GROUP else (other, one)
        candidates = (
            member
            for member in group.children
            if alike(member, term) and not _has_constant_text(term, parent_matches)
        )
        return max(
            (_term_similarity(member, term) for member in candidates), default=0.0
        )

    scores = [[score_pair(one, other) for other in right] for one in left]
    right_signatures = list(map(_text_signature, right))
    for row, signature in zip(scores, map(_text_signature, left)):
        if signature is not None:
            row[:] = [
                score and score + (signature == other)
                for score, other in zip(row, right_signatures)
            ]
    best = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], scores[i][j] + best[i + 1][j + 1]
            )
    i = j = 0
    while i < len(left) and j < len(right):
        if scores[i][j] and best[i][j] == scores[i][j] + best[i + 1][j + 1]:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((term, None) for term in left[i:] + right[j:])


def _term_similarity(one: Term, other: Term) -> float:
    """Return 1 plus the Jaccard similarity of the child labels, or 0 if the terms cannot be paired."""
    if one.label != other.label:
        return 0.0
    left, right = (
        {child.label for child in flatten_groups(term.children)}
        for term in (one, other)
    )
    jaccard = len(left & right) / len(left | right) if left or right else 1.0
    return 1 + jaccard if jaccard or one.label != GROUP else 0.0


def _fold_tandem_repeat(terms: list[Term]) -> bool:
    """Fold the first optional segment that resembles an adjacent one into a repetition. Return whether one was found."""
    for length in range(1, _MAX_TANDEM_REPEAT_LENGTH + 1):
        for start in range(len(terms) - 2 * length + 1):
            halves = (
                terms[start : start + length],
                terms[start + length : start + 2 * length],
            )
            if all(_term_similarity(*pair) > 1 for pair in zip(*halves)) and any(
                all(term.optional for term in half) for half in halves
            ):
                repeat = terms[start : start + 2 * length]
                terms[start : start + 2 * length] = [
                    (
                        _merge_as_repetition(*repeat)
                        if length == 1
                        else _make_repeated_group(repeat)
                    )
                ]
                return True
    return False


def _extend_group(terms: list[Term], parent_matches: int) -> bool:
    """Extend the first group that has similar optional, non-constant neighbours. Return whether one was found."""

    def can_merge(term: Term, group: Term) -> bool:
        is_candidate = term.optional and any(
            alike(member, term) for member in [group, *group.children]
        )
        return is_candidate and not _has_constant_text(term, parent_matches)

    for i, group in enumerate(terms):
        if group.label != GROUP:
            continue
        start, end = i, i + 1
        while start and can_merge(terms[start - 1], group):
            start -= 1
        while end < len(terms) and can_merge(terms[end], group):
            end += 1
        if end - start > 1:
            runs = [
                _make_repeated_group(run)
                for run in (terms[start:i], terms[i + 1 : end])
                if run
            ]
            terms[start:end] = [reduce(_merge_as_repetition, runs, group)]
            return True
    return False


def _make_repeated_group(terms: list[Term]) -> Term:
    """Build a repeated group matching the terms in any number and order. Similar terms share one optional member."""
    is_optional = all(term.optional for term in terms)
    return Term(GROUP, _merge_members(*terms), optional=is_optional, repeated=True)


def _merge_members(*terms: Term) -> list[Term]:
    members_by_label: dict[str, list[Term]] = {}
    for member in flatten_groups(terms):
        member.optional = True
        variants = members_by_label.setdefault(member.label, [])
        if existing := next(
            (variant for variant in variants if alike(variant, member)), None
        ):
            generalised(existing, member)
        else:
            variants.append(fold_long_sequences(member))
    return [variant for variants in members_by_label.values() for variant in variants]

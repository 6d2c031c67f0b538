"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi et al. 2001, "RoadRunner").

An expression is a sequence of terms. A term is a text node, an element (start tag, child sequence and end tag), or a
group of terms, and any term may be optional or repeated. There is no alternation. A single page yields an expression
that matches little else, and aligning two expressions yields one that matches the pages of both: mismatched terms that
repeat their neighbours become a repeated group, and other mismatched terms become optional. A sequence with many
mismatches, such as the paragraphs, lists and headings of an article, is treated as unordered. It becomes one repeated
group of optional terms, like (a? b? c?)+, so the expression does not grow with the number of pages.

Elements are traversed iteratively, so pages may be nested to any depth.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field

GROUP_PREFIX = "("

_UNORDERED_MISMATCH_THRESHOLD = 24
_CELLS_TO_WEIGH, _CELLS_AT_ONCE = 2**11, 2**28


@dataclass(slots=True, eq=False)
class Term:
    """An expression tree node. ``key`` determines which terms it aligns with, and ``shape`` is a hash of its subtree.

    ``pages`` counts the pages it occurs on, ``times`` its total occurrences, and ``chars`` a text node's characters.
    A ``mixed`` body has one term per key, and these may occur in any order and any number of times. In a single-page
    expression, a text node's ``blocks`` can list the indices of the page blocks it represents.
    """

    key: str
    body: list["Term"] = field(default_factory=list, repr=False)
    optional: bool = False
    repeated: bool = False
    mixed: bool = False
    pages: int = 1
    times: int = 1
    chars: int = 0
    blocks: list[int] = field(default_factory=list)
    shape: int = field(init=False)

    def __post_init__(self) -> None:
        self.reshape()

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.key.partition(".")[0]

    def reshape(self) -> None:
        """Recompute the ``shape`` hash after the body has changed."""
        self.shape = hash((self.key, *[term.shape for term in self.body]))

    def walk(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.body
        return terms

    def flattened(self) -> list[list]:
        """Serialize the expression and its statistics to rows of primitive values, in ``walk`` order."""
        return [
            [
                t.key,
                len(t.body),
                t.optional,
                t.repeated,
                t.mixed,
                t.pages,
                t.times,
                t.chars,
            ]
            for t in self.walk()
        ]

    @classmethod
    def unflattened(cls, rows: list[list]) -> "Term":
        """Deserialize the output of ``flattened``, building the tree bottom-up."""
        terms, offset = [], 0
        for key, num_children, *field_values in reversed(rows):
            terms.append(
                cls(key, terms[offset : offset + num_children][::-1], *field_values)
            )
            offset += num_children
        return terms[-1]


Pair = tuple[Term | None, Term | None]


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of same-shape terms, then of same-shape groups of increasing size, into one repeated term."""
    shapes, period = [term.shape for term in terms], 1
    while 2 * period <= len(terms):
        collapsed, prev_end = [], 0
        for run_start, run_end in _find_tandem_repeats(shapes, period):
            repeated_term = _group_terms(terms[run_start : run_start + period])
            for start in range(run_start + period, run_end, period):
                generalise(
                    repeated_term,
                    _group_terms(terms[start : start + period]),
                    same_page=True,
                )
            repeated_term.repeated = True
            collapsed += [*terms[prev_end:run_start], repeated_term]
            prev_end = run_end
        if prev_end:
            terms = collapsed + terms[prev_end:]
            shapes = [term.shape for term in terms]
        period += 1
    return terms


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Generalise ``wrapper`` in place to also match ``other``, a term with the same key whose subterms it reuses."""
    pairs = [(wrapper, other)]
    for left, right in pairs:
        left.optional, left.repeated = (
            left.optional or right.optional,
            left.repeated or right.repeated,
        )
        left.pages += 0 if same_page else right.pages
        left.times, left.chars = left.times + right.times, left.chars + right.chars
        left.blocks += right.blocks
        left.mixed = left.mixed or right.mixed or _is_unordered(left)
        if left.mixed:
            children_by_key: dict[str, Term] = {}
            for term in _flatten_groups(left.body + right.body):
                term.optional = True
                if children_by_key.setdefault(term.key, term) is not term:
                    pairs.append((children_by_key[term.key], term))
            left.body = list(children_by_key.values())
        elif left.body or right.body:
            aligned = _align(left.body, right.body)
            left.body = [
                left_child or right_child for left_child, right_child in aligned
            ]
            for term, (left_child, right_child) in zip(left.body, aligned, strict=True):
                if left_child and right_child:
                    pairs.append((left_child, right_child))
                else:
                    term.optional = True
    for left, _ in reversed(pairs):
        left.reshape()
    return wrapper


def matching_parts(wrapper: Term, other: Term) -> list[tuple[Term, Term]]:
    """Return the matching children of two terms as (``wrapper`` child, ``other`` child) pairs."""
    if not wrapper.mixed:
        return list(filter(all, _align(wrapper.body, other.body)))
    children_by_key = {term.key: term for term in wrapper.body}
    return [
        (children_by_key[term.key], term)
        for term in _flatten_groups(other.body)
        if term.key in children_by_key
    ]


def _align(left: list[Term], right: list[Term]) -> list[Pair]:
    """Align two sequences by key, preserving order. Unmatched terms are paired with ``None``."""
    if list(map(_prefix_key, left)) == list(map(_prefix_key, right)):
        return list(zip(left, right, strict=True))
    left, right = _apply_matching_groups(right, left), _apply_matching_groups(
        left, right
    )
    return _pair_terms(left, right, (lambda term: term.shape, lambda term: term.key))


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using the bit-vector algorithm (Crochemore et al. 2001).

    Sequences with tens of thousands of items are split in half and matched separately, which may miss a few matches.
    """
    if len(left) * len(right) > _CELLS_AT_ONCE:
        left_mid = len(left) // 2
        right_mid = len(right) // 2
        tail_pairs = longest_common_subsequence(left[left_mid:], right[right_mid:])
        return longest_common_subsequence(left[:left_mid], right[:right_mid]) + [
            (left_mid + i, right_mid + j) for i, j in tail_pairs
        ]
    match_masks = defaultdict(int)
    rows = [(1 << len(left)) - 1]
    for index, item in enumerate(left):
        match_masks[item] |= 1 << index
    for item in right:
        matches = rows[-1] & match_masks[item]
        rows.append((rows[-1] + matches | rows[-1] - matches) & rows[0])
    index_pairs, end = [], len(left)
    for index in reversed(range(len(right))):
        # A zero bit marks an index in the left sequence where the LCS length increases.
        end = (~rows[index + 1] & (1 << end) - 1).bit_length()
        if end and rows[index] >> end - 1 & 1:
            end -= 1
            index_pairs.append((end, index))
    return index_pairs[::-1]


def _is_unordered(term: Term) -> bool:
    """Check whether an element has too many mismatched children, or only interchangeable optional text nodes."""
    optional_children = [child for child in term.body if child.optional]
    is_text_only = len(optional_children) == len(term.body) > 1 and not any(
        child.body for child in optional_children
    )
    return (
        is_text_only or len(optional_children) > _UNORDERED_MISMATCH_THRESHOLD
    ) and not term.key.startswith(GROUP_PREFIX)


def _prefix_key(term: Term) -> tuple[str, str]:
    return term.key, term.body[0].key if term.body else ""


def _pair_terms(
    left: list[Term], right: list[Term], key_funcs: Sequence[Callable[[Term], Hashable]]
) -> list[Pair]:
    """Pair terms by similarity. Long sequences are first anchored on exact matches under each key function in turn."""
    if len(left) * len(right) <= _CELLS_TO_WEIGH:
        anchors = _best_scoring_pairs(left, right)
        key_funcs = None
    else:
        anchors = (
            longest_common_subsequence(
                list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
            )
            if key_funcs
            else []
        )
    pairs, left_start, right_start = [], 0, 0
    for left_index, right_index in [*anchors, (len(left), len(right))]:
        gaps = left[left_start:left_index], right[right_start:right_index]
        if key_funcs and all(gaps):
            pairs += _pair_terms(*gaps, key_funcs[1:])
        else:
            pairs += [
                *((term, None) for term in gaps[0]),
                *((None, term) for term in gaps[1]),
            ]
        pairs += zip(
            left[left_index : left_index + 1],
            right[right_index : right_index + 1],
            strict=True,
        )
        left_start = left_index + 1
        right_start = right_index + 1
    return pairs


def _best_scoring_pairs(left: list[Term], right: list[Term]) -> list[tuple[int, int]]:
    """Return the index pairs that maximize total similarity. Unnamed containers differ only by their children."""
    child_keys = {
        term: {child.key for child in _flatten_groups(term.body)}
        for term in left + right
    }

    def score_similarity(left_term: Term, right_term: Term) -> float:
        structure_score = 2 * (_prefix_key(left_term) == _prefix_key(right_term)) + (
            left_term.shape == right_term.shape
        )
        return (
            1
            + structure_score
            + len(child_keys[left_term] & child_keys[right_term])
            + left_term.pages / max_pages
        )

    max_pages = max((term.pages for term in left), default=1)
    scores = [[0.0] * (len(right) + 1)]
    for left_term in left:
        prev_row, row = scores[-1], [0.0]
        for j, right_term in enumerate(right):
            match_score = (
                prev_row[j] + score_similarity(left_term, right_term)
                if left_term.key == right_term.key
                else 0
            )
            row.append(max(match_score, prev_row[j + 1], row[-1]))
        scores.append(row)
    index_pairs, i, j = [], len(left), len(right)
    while score := scores[i][j]:
        if score == scores[i - 1][j]:
            i -= 1
        elif score == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            index_pairs.append((i, j))
    return index_pairs[::-1]


def _find_tandem_repeats(shapes: list[int], period: int) -> Iterator[tuple[int, int]]:
    """Yield the ranges where ``period`` shapes repeat consecutively. Probing every ``period`` positions finds them all."""
    prev_end = probe = 0
    while probe + period < len(shapes):
        start = end = probe
        while end + period < len(shapes) and shapes[end] == shapes[end + period]:
            end += 1
        while start > prev_end and shapes[start - 1] == shapes[start - 1 + period]:
            start -= 1
        if end - start >= period:
            prev_end = probe = start + ((end - start) // period + 1) * period
            yield start, prev_end
        else:
            probe += period


def _group_terms(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    num_pages = max(term.pages for term in terms)
    num_occurrences = min(term.times for term in terms)
    return Term(
        f"{GROUP_PREFIX}{' '.join([term.key for term in terms])})",
        terms,
        pages=num_pages,
        times=max(num_pages, num_occurrences),
    )


def _flatten_groups(terms: list[Term]) -> Iterator[Term]:
    for term in terms:
        yield from (
            _flatten_groups(term.body) if term.key.startswith(GROUP_PREFIX) else [term]
        )


def _apply_matching_groups(other: list[Term], terms: list[Term]) -> list[Term]:
    """Group subsequences that occur once in ``terms`` but as a repeated group in ``other``, so the two can be aligned."""
    groups_by_first_key = defaultdict(dict)
    for group in other:
        if group.key.startswith(GROUP_PREFIX):
            groups_by_first_key[group.body[0].key][group.key] = [
                term.key for term in group.body
            ]
    if not groups_by_first_key:
        return terms
    keys, regrouped, start = [term.key for term in terms], [], 0
    existing_keys = set(keys)
    while start < len(terms):
        missing_groups = (
            member_keys
            for key, member_keys in groups_by_first_key[keys[start]].items()
            if key not in existing_keys
        )
        group_size = next(
            (
                len(member_keys)
                for member_keys in missing_groups
                if keys[start : start + len(member_keys)] == member_keys
            ),
            1,
        )
        regrouped.append(_group_terms(terms[start : start + group_size]))
        existing_keys.add(regrouped[-1].key)
        start += group_size
    return regrouped

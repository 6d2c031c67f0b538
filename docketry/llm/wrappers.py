"""Per-host wrapper induction: the expression that matches a host's pages, and the terms in it that hold the article.

Text that is the same across pages becomes a constant of the expression, and text that varies becomes a data slot. The
article is the region where slot text is concentrated. It is selected once per wrapper, using all pages, so a page with
a very short article or a very long sidebar is extracted like any other. Tags and class names are only used to exclude
elements marked up as boilerplate.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from docketry.llm.expressions import (
    GROUP_PREFIX,
    Term,
    collapse_repeats,
    matching_parts,
)
from docketry.llm.html_tokens import (
    END,
    FURNITURE,
    FURNITURE_ID,
    HEADINGS,
    LINKS,
    MAIN,
    TEXT,
    Page,
    fingerprint,
)

CONSTANT = "#constant"
# Sentinel feature present on every page, so its count equals the host's page count.
ANY_PAGE_FINGERPRINT = fingerprint("")
MIN_TEMPLATE_PAGES = 3

_MIN_MINORITY_PAGES = 10
_MIN_CONSTANT_SHARE = 0.8
_MIN_ARTICLE_SHARE = 0.5
_MAX_TEMPLATE_SHARE = 0.8
_HEADLINE_FACTOR = 3
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre", "figcaption"}
_LIST_TAGS = {"ul", "ol", "dl"}
_LAYOUT_TAGS = {"div", "section", "table", "tbody", "tr", "td", "center", "form"}


def features_of(tokens: Sequence[tuple]) -> dict[int, int | None]:
    """Map each text fingerprint to that of its nearest named ancestor, and each element name fingerprint to None."""
    features = {ANY_PAGE_FINGERPRINT: None}
    ancestors = [ANY_PAGE_FINGERPRINT]
    for token in tokens:
        if token[0] == END:
            ancestors.pop()
        elif token[0] == TEXT:
            features[token[2]] = ancestors[-1]
        elif token[0] != LINKS:
            ancestors.append(_fingerprint_name(token[1]) if token[1] else ancestors[-1])
            features[ancestors[-1]] = None
    return features


def _fingerprint_name(name: str) -> int:
    """Fingerprint an element name. Texts never start with a space, so the prefix avoids collisions with them."""
    return fingerprint(f" {name}")


class Template(NamedTuple):
    """Fingerprints of the element ``names`` and text ``constants`` shared by a host's pages.

    If the host has too few pages, ``names`` is None and every name is accepted.
    """

    names: frozenset[int] | None = None
    constants: frozenset[int] = frozenset()

    @classmethod
    def of(cls, feature_counts: Iterable[tuple[int, int | None, int]]) -> "Template":
        """Build a template from a host's shared features (see ``features_of``) and their distinct page counts.

        A text is constant if it appears on nearly all pages that contain its named ancestor, and those pages are
        either a majority of the host's pages or a large enough minority.
        """
        feature_counts = list(feature_counts)
        page_counts = {feature: count for feature, _, count in feature_counts}
        if (
            total_pages := page_counts.get(ANY_PAGE_FINGERPRINT, 1)
        ) < MIN_TEMPLATE_PAGES:
            return cls()
        min_pages = max(
            MIN_TEMPLATE_PAGES, min(total_pages // 2 + 1, _MIN_MINORITY_PAGES)
        )
        texts = [
            (feature, page_counts.get(ancestor, total_pages))
            for feature, ancestor, _ in feature_counts
            if ancestor is not None
        ]
        constants = (
            text
            for text, ancestor_pages in texts
            if page_counts[text] >= max(min_pages, _MIN_CONSTANT_SHARE * ancestor_pages)
        )
        return cls(
            frozenset(
                feature for feature, ancestor, _ in feature_counts if ancestor is None
            ),
            frozenset(constants),
        )

    def expression(self, tokens: Sequence[tuple], with_blocks: bool = False) -> Term:
        """Build the expression for one page. Page-specific names are omitted from element keys to avoid mismatches."""
        keys, bodies, block_index = ["page."], [[]], 0
        for token in tokens:
            if token[0] == END:
                element = Term(keys.pop(), collapse_repeats(bodies.pop()))
                bodies[-1].append(element)
            elif token[0] in (TEXT, LINKS):
                key = CONSTANT if token[2] in self.constants else token[0]
                bodies[-1].append(
                    Term(
                        key, chars=token[1], blocks=[block_index] if with_blocks else []
                    )
                )
                block_index += 1
            else:
                keys.append(self._key(*token))
                bodies.append([])
        return Term(keys[0], collapse_repeats(bodies[0]))

    def _key(self, tag: str, name: str, role: str) -> str:
        if (
            name
            and self.names is not None
            and _fingerprint_name(name) not in self.names
        ):
            return f"{tag}.{role.replace(FURNITURE_ID, '')}"
        return f"{tag}.{name}{role.replace(FURNITURE_ID, FURNITURE)}"


@dataclass(frozen=True)
class Wrapper:
    """A host's template and the expression obtained by aligning the pages parsed with it."""

    template: Template
    expression: Term

    @classmethod
    def of_page(cls, page: Page) -> "Wrapper":
        """Build the wrapper for a host with a single page."""
        return cls(Template(), Template().expression(page.tokens))

    def to_json(self) -> str:
        """Serialize the wrapper, including its statistics, to JSON."""
        template_fields = [
            None if fingerprints is None else sorted(fingerprints)
            for fingerprints in self.template
        ]
        return json.dumps(
            [*template_fields, self.expression.flattened()], separators=(",", ":")
        )

    @classmethod
    def from_json(cls, payload: str) -> "Wrapper":
        """Deserialize a wrapper from the output of ``to_json``."""
        *template_fields, terms = json.loads(payload)
        return cls(
            Template(
                *(
                    None if values is None else frozenset(values)
                    for values in template_fields
                )
            ),
            Term.unflattened(terms),
        )

    @cached_property
    def data_keys(self) -> tuple[str, ...]:
        """The keys of the text terms that count as data.

        If no headline varies and almost all text is constant, the pages are duplicates of one article, so constants
        count as data too.
        """
        variable_stats, total_stats = (
            _ExpressionStats(self.expression, keys).of[self.expression]
            for keys in ((TEXT,), (TEXT, CONSTANT))
        )
        is_duplicated = (
            not variable_stats.headlines
            and total_stats.weight - variable_stats.weight
            > _MAX_TEMPLATE_SHARE * total_stats.weight
        )
        return (TEXT, CONSTANT) if is_duplicated else (TEXT,)

    @cached_property
    def content(self) -> frozenset[Term]:
        """The terms that hold the article."""
        return frozenset(_ExpressionStats(self.expression, self.data_keys).article())

    def text_of(self, page: Page) -> str:
        """Extract the page's text blocks that match the ``content`` terms, joined by single spaces.

        If the content is optional and missing from the page, the page uses a different layout. Its article is then
        selected from the terms that it does match, based on their host-level statistics.
        """
        page_expression = self.template.expression(page.tokens, with_blocks=True)
        content_terms = []
        matched_pairs = [(self.expression, page_expression)]
        for host_term, page_term in matched_pairs:
            page_term.pages, page_term.times, page_term.chars = (
                host_term.pages,
                host_term.times,
                host_term.chars,
            )
            if host_term in self.content:
                content_terms.append(page_term)
            elif host_term.body:
                matched_pairs += matching_parts(host_term, page_term)
        stats = _ExpressionStats(page_expression, self.data_keys)
        block_indices = sorted(stats.blocks(content_terms)) or sorted(
            stats.blocks(stats.article())
        )
        return " ".join([page.texts[index] for index in block_indices])


class _TermStats(NamedTuple):
    """Statistics for a term, per page that contains it.

    ``weight`` is the number of data characters, and ``single`` is the same with only one record counted per list.
    The other fields count landmarks: headlines, elements marked up as main content, and ``<main>`` tags.
    """

    weight: float = 0
    single: float = 0
    headlines: int = 0
    declared: int = 0
    mains: int = 0


class _ExpressionStats:
    """Per-term statistics for an expression, stored in ``of``. Only text whose key is in ``data_keys`` is data."""

    def __init__(self, root: Term, data_keys: tuple[str, ...]) -> None:
        self.root = root
        self.data_keys = data_keys
        self.furniture = set()
        bottom_up_terms = root.walk()[::-1]
        self._measure(bottom_up_terms)
        self.furniture = {
            term
            for term in bottom_up_terms
            if term.key.endswith(FURNITURE) and not self._frames_page(term)
        }
        if self.furniture:
            self._measure(bottom_up_terms)

    def article(self) -> list[Term]:
        """Find the article terms by descending to the marked-up article, or else while one container dominates.

        Optional children missing from most pages are ignored. A headline just before the descent path is included.
        """
        term, headline_terms = self.root, []
        while term.tag != "article" and (
            children := [child for child in term.body if self.of[child].weight]
        ):
            children = [
                child
                for child in children
                if not child.optional or 2 * child.pages > term.pages
            ] or children
            declared = [child for child in children if self.of[child].declared]
            with_headline = [child for child in declared if self.of[child].headlines]
            best = max(with_headline or declared or children, key=self._prominence)
            if not declared and (
                term.key.endswith(MAIN) or not self._stands_out(best, children)
            ):
                break
            headline_terms = [
                child
                for child in children[: children.index(best)]
                if self.of[child].headlines
            ][-1:] or headline_terms
            term = best
        preceding = (
            []
            if self.of[term].headlines
            else [node for child in headline_terms for node in child.walk()]
        )
        return [*[node for node in preceding if node.tag == "h1"][:1], term]

    def blocks(self, terms: list[Term]) -> Iterator[int]:
        """Yield the indices of the data blocks under ``terms``.

        Link-heavy text is skipped as navigation, unless it is inside prose or a list that also contains data text.
        """
        queue = [(term, False) for term in terms]
        for term, in_prose in queue:
            if term.key in self.data_keys or term.key == LINKS and in_prose:
                yield from term.blocks
            elif term.body:
                in_prose = (
                    in_prose
                    or term.tag in _PROSE_TAGS
                    or term.tag in _LIST_TAGS
                    and self.of[term].weight > 0
                )
                queue += [
                    (child, in_prose)
                    for child in term.body
                    if child not in self.furniture
                ]

    def _measure(self, bottom_up_terms: list[Term]) -> None:
        self.of: dict[Term, _TermStats] = {}
        for term in bottom_up_terms:
            if term in self.furniture or not term.body:
                weight = term.chars / term.pages if term.key in self.data_keys else 0
                self.of[term] = _TermStats(weight, weight)
                continue
            weight = record_weight = headlines = declared = mains = 0
            for child in term.body:
                stats = self.of[child]
                share = child.pages / term.pages if child.optional else 1
                weight = weight + share * stats.weight
                record_weight = record_weight + share * stats.single
                headlines = headlines + stats.headlines
                declared = declared + stats.declared
                mains = mains + stats.mains
            tag = term.tag
            if (
                term.repeated
                and (len(term.body) > 1 or tag == "li")
                and not tag.startswith(GROUP_PREFIX)
            ):
                record_weight *= term.pages / term.times
            headlines = headlines + (tag == "h1" and weight > 0)
            declared = declared + term.key.endswith(MAIN)
            self.of[term] = _TermStats(
                weight, record_weight, headlines, declared, mains + (tag == "main")
            )

    def _frames_page(self, term: Term) -> bool:
        """Check whether a term marked as boilerplate wraps ``<main>``, or most of the text and its landmarks."""
        term_stats = self.of[term]
        page_stats = self.of[self.root]
        is_page_container = (
            term.tag in _LAYOUT_TAGS or term.tag == "article"
        ) and 2 * term_stats.weight > page_stats.weight
        has_landmarks = (
            term_stats.headlines
            or not page_stats.headlines
            and 0 < term_stats.declared == page_stats.declared
        )
        return bool(term_stats.mains or is_page_container and has_landmarks)

    def _prominence(self, term: Term) -> float:
        """Score a term, boosting headlines. A comment thread or teaser list of any length counts as one record."""
        return self.of[term].single * (
            _HEADLINE_FACTOR if self.of[term].headlines else 1
        )

    def _stands_out(self, candidate: Term, children: list[Term]) -> bool:
        """Check whether ``candidate`` is a layout container that dominates its siblings.

        A sibling headline is ignored if all other children are named, since it can precede named containers of any
        kind. Unnamed containers next to a headline are treated as blocks of its article.
        """
        all_named = all(
            child.key.partition(".")[2] for child in children if child.tag != "h1"
        )
        siblings = [
            child
            for child in children
            if child is not candidate and not (all_named and child.tag == "h1")
        ]
        is_repeated = candidate.key not in ("div.", "td.", "tr.") and any(
            child.key == candidate.key for child in siblings
        )
        has_prose_sibling = any(
            child.tag in _PROSE_TAGS
            or not child.body
            or child.key.startswith(GROUP_PREFIX)
            for child in siblings
        )
        is_dominant = self._prominence(candidate) >= _MIN_ARTICLE_SHARE * sum(
            map(self._prominence, children)
        )
        return (
            candidate.tag in _LAYOUT_TAGS
            and is_dominant
            and not is_repeated
            and not has_prose_sibling
        )

"""Match a site's template against a page and select the content slot that contains the article."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import dropwhile
from typing import NamedTuple

from barloom.llm.html_tokens import CONTAINER_TAGS, BOILERPLATE_TAGS, Element, Token

# Fraction of the weight of repeated records, such as comments or teasers, credited to the enclosing slot.
_RECORD_FRACTION = 0.3
# Weight multiplier for slots that the page itself marks as content.
_CONTENT_TAGS = ("article", "main")
_CONTENT_BONUS = 3
# Pages that differ by fewer prose characters on average, such as just a date, are duplicates, not separate articles.
_ARTICLE_CHARS = 80


class TemplateToken(NamedTuple):
    """A member of an equivalence class.

    ``weight`` is the amount of prose per page in a container or text token. ``repeats`` is true if the token's
    occurrence count varies between pages, and ``pages`` is the number of pages that contain it.
    """

    role: int
    weight: float
    repeats: bool
    pages: int = 1


# A site's equivalence classes, outermost first, each with its tokens in order.
Template = Sequence[Sequence[TemplateToken]]


def _longest_increasing_subsequence(places: Sequence[int]) -> list[int]:
    """Return a longest increasing subsequence of ``places``."""
    tails: list[int] = []
    predecessors: dict[int, int | None] = {}
    for pos in places:
        length = bisect_left(tails, pos)
        predecessors[pos], tails[length : length + 1] = (
            tails[length - 1] if length else None
        ), [pos]
    subsequence = [tails[-1]]
    while (previous := predecessors[subsequence[-1]]) is not None:
        subsequence.append(previous)
    return subsequence[::-1]


def fit_template(
    tokens: Sequence[Token], template: Template
) -> dict[int, TemplateToken]:
    """Return the template tokens that match valid class instances, keyed by position in ``tokens``.

    Only the *ordered* part of an instance is matched, meaning the tokens that follow the class's order. That part
    must also be *nested*, lying within a single gap between the tokens of the outer classes.
    """
    positions = defaultdict(list)
    for pos, token in enumerate(tokens):
        positions[token.role].append(pos)
    matches: dict[int, TemplateToken] = {}
    for members in template:
        if members[0].role in positions:
            outer_positions, by_role = sorted(matches), {
                member.role: member for member in members
            }
            for instance in map(
                _longest_increasing_subsequence,
                zip(*(positions.get(role, ()) for role in by_role)),
            ):
                if bisect_left(outer_positions, instance[0]) == bisect_left(
                    outer_positions, instance[-1]
                ):
                    matches |= {pos: by_role[tokens[pos].role] for pos in instance}
    return matches


def _find_boilerplate(
    tokens: Sequence[Token], elements: Sequence[Element]
) -> set[Element]:
    """Return boilerplate elements and their descendants, except main content wrappers flagged only by name."""
    cumulative_prose = [0]
    for token in tokens:
        cumulative_prose.append(cumulative_prose[-1] + token.prose)
    content_markers = [
        element.first for element in elements if element.tag in ("h1", "main")
    ]
    boilerplate: set[Element] = set()
    for element in elements:
        if element.parent in boilerplate or element.tag in BOILERPLATE_TAGS:
            boilerplate.add(element)
        elif element.is_furniture:
            has_most_prose = (
                2 * (cumulative_prose[element.last] - cumulative_prose[element.first])
                > cumulative_prose[-1]
            )
            if not has_most_prose or bisect_left(
                content_markers, element.first
            ) == bisect_left(content_markers, element.last):
                boilerplate.add(element)
    return boilerplate


class _ContentSlot(NamedTuple):
    """The ``element`` containing the article, its prose ``weight``, and the nested ``records`` to exclude."""

    element: Element
    weight: float
    records: list[Element]


def _find_innermost_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its innermost container."""
    container_of: dict[Element, Element] = {}
    for element in elements:
        container_of[element] = (
            element if element.tag in CONTAINER_TAGS else container_of[element.parent]
        )
    return container_of


def _drop_duplicated_texts(
    tokens: Sequence[Token],
    container_of: dict[Element, Element],
    matches: dict[int, TemplateToken],
) -> dict[int, TemplateToken]:
    """Drop matched texts that fill most of a container on a minority of its pages, as they are duplicated articles."""
    rare_positions = defaultdict(list)
    net_rare_prose = Counter()
    for pos, token in enumerate(tokens):
        if (
            token.text
            and (container := container_of.get(token.element))
            and container.first in matches
        ):
            is_rare = (
                pos in matches
                and 2 * matches[pos].pages <= matches[container.first].pages
            )
            rare_positions[container] += [pos] * is_rare
            net_rare_prose[container] += token.prose if is_rare else -token.prose
    duplicated = {
        pos
        for container, positions in rare_positions.items()
        if net_rare_prose[container] > 0
        for pos in positions
    }
    return {pos: member for pos, member in matches.items() if pos not in duplicated}


def _find_main_slot(
    tokens: Sequence[Token],
    container_of: dict[Element, Element],
    matches: dict[int, TemplateToken],
) -> _ContentSlot | None:
    """Return the container with the most non-template prose, or its enclosing content element.

    A container that occurs once in the template uses its site-wide weight, so it is selected even on a page whose
    article is short or missing. All other containers are weighted by their prose on this page.
    """
    content_ancestor: dict[Element | None, Element | None] = {None: None}
    for element in container_of:
        content_ancestor[element] = (
            element
            if element.tag in _CONTENT_TAGS
            else content_ancestor[element.parent]
        )
    containers = [element for element in container_of if element.tag in CONTAINER_TAGS]
    role_counts = Counter(element.role for element in containers)
    container_matches = {
        element: matches[element.first]
        for element in containers
        if element.first in matches
    }
    singletons = {
        element
        for element, member in container_matches.items()
        if not member.repeats and role_counts[element.role] == 1
    }

    weights = {
        element: container_matches[element].weight if element in singletons else 0.0
        for element in containers
    }
    for pos, token in enumerate(tokens):
        if token.prose and (container := container_of.get(token.element)):
            if container in singletons:
                weights[container] -= matches[pos].weight if pos in matches else 0
            elif pos not in matches:
                weights[container] += token.prose
    records = []
    for element in reversed(containers[1:]):
        is_repeated = (
            container_matches[element].repeats
            if element in container_matches
            else role_counts[element.role] > 1
        )
        is_paragraph = element.last - element.first <= 2
        if is_repeated and (is_paragraph or element.name or element.tag == "section"):
            fraction = (
                1 if is_paragraph or element.tag == "section" else _RECORD_FRACTION
            )
            weights[container_of[element.parent]] += fraction * weights.pop(element)
            records += [element] * (fraction < 1)

    best = max(
        weights,
        key=lambda element: weights[element]
        * (_CONTENT_BONUS if content_ancestor[element] else 1),
    )
    if weights[best] < 1e-6:
        return None
    main = content_ancestor[best] or best
    excluded_records = [
        record
        for record in records
        if main.tag == "main" and not best.first < record.first < best.last
    ]
    return _ContentSlot(main, weights[best], excluded_records)


def _is_single_article_site(
    tokens: Sequence[Token],
    matches: dict[int, TemplateToken],
    main_slot: _ContentSlot,
    fallback: Element,
) -> bool:
    """Check whether the site's pages are near-duplicates of one page, so that its template includes the article.

    ``fallback`` is the article element selected without the template, and ``main_slot`` is the slot selected with it.
    """
    members = [
        (tokens[pos], member)
        for pos, member in matches.items()
        if fallback.first <= pos < fallback.last
    ]
    text_weight = sum(member.weight for token, member in members if token.text)
    container_weight = sum(
        member.weight
        for member in {member for token, member in members if not token.text}
    )
    is_clear_choice = (
        fallback is main_slot.element
        or fallback.tag in _CONTENT_TAGS
        or main_slot.weight < _ARTICLE_CHARS
    )
    return 2 * text_weight > container_weight and is_clear_choice


def extract_article_text(tokens: Sequence[Token], template: Template = ()) -> str:
    """Return the main slot's text blocks and the preceding headline, excluding boilerplate and template text."""
    matches = fit_template(tokens, template)
    elements = [
        token.element for pos, token in enumerate(tokens) if token.element.first == pos
    ]
    boilerplate = _find_boilerplate(tokens, elements)
    container_of = _find_innermost_containers(
        [element for element in elements if element not in boilerplate]
    )
    if has_template_prose := any(
        tokens[pos].prose and tokens[pos].element in container_of for pos in matches
    ):
        matches = _drop_duplicated_texts(tokens, container_of, matches)
    main_slot = _find_main_slot(tokens, container_of, matches)
    if main_slot is None:
        return extract_article_text(tokens) if matches else ""
    if has_template_prose and _is_single_article_site(
        tokens, matches, main_slot, _find_main_slot(tokens, container_of, {}).element
    ):
        return extract_article_text(tokens)

    main = main_slot.element
    excluded = set(main_slot.records)
    excluded.update(element for element in elements if element.parent in excluded)
    blocks = {
        pos: token
        for pos, token in enumerate(tokens[: main.last])
        if token.text and pos not in matches and token.element not in excluded
        if token.element not in boilerplate
        or (token.element.tag == "h1" and main.parent and pos > main.first)
    }
    headline = [token for pos, token in blocks.items() if pos < main.first][-1:]
    body = [token for pos, token in blocks.items() if pos > main.first]
    if main.tag != "article":
        # Links before any prose or heading are navigation. Later links, such as sources, are part of the article.
        body = dropwhile(
            lambda token: token.element.tag[0] not in "ph"
            and 4 * token.prose <= len(token.text),
            body,
        )
    return "\n".join(
        token.text
        for token in (
            *(token for token in headline if token.element.tag == "h1"),
            *body,
        )
    )

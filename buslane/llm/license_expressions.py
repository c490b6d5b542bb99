"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum


class LicenseTerms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    COPYLEFT = 4
    UNKNOWN = 5
    LIMITED_USE = 6
    PROPRIETARY = 7


# License terms by family label. An identifier maps to the label that is its longest prefix.
FAMILIES = {
    **dict.fromkeys(("cc0", "public-domain", "unlicense"), LicenseTerms.PUBLIC_DOMAIN),
    **dict.fromkeys(
        ("0bsd", "apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"),
        LicenseTerms.PERMISSIVE,
    ),
    **dict.fromkeys(("cddl", "epl", "lgpl", "mpl"), LicenseTerms.WEAK_COPYLEFT),
    **dict.fromkeys(("agpl", "cc-by-sa", "eupl", "gfdl", "gpl"), LicenseTerms.COPYLEFT),
    "unknown": LicenseTerms.UNKNOWN,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), LicenseTerms.LIMITED_USE),
    "proprietary": LicenseTerms.PROPRIETARY,
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


@dataclass(frozen=True)
class LicenseGrant:
    """The license families in an expression and the least restrictive terms that satisfy it."""

    labels: frozenset[str]
    terms: LicenseTerms


def get_license_family(identifier: str) -> str:
    parts = identifier.lower().rstrip("+.-").split("-")
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next((label for label in prefixes if label in FAMILIES), "unknown")


def evaluate(text: str, start: int = 0) -> LicenseGrant:
    """Evaluate the expression at offset ``start`` of lowercase ``text``, ignoring trailing text.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive one. ``WITH`` adds an
    exception, which relaxes copyleft to weak copyleft. A malformed expression returns the families
    it mentions with unknown terms.
    """
    tokens = list(_tokenize(text, start))
    try:
        return _evaluate_postfix(_to_postfix(tokens))
    except (IndexError, ValueError):
        families = {
            get_license_family(token) for token in tokens if _is_identifier(token)
        }
        return LicenseGrant(frozenset({*families, "unknown"}), LicenseTerms.UNKNOWN)


def _is_identifier(token: str) -> bool:
    return token not in _PRECEDENCE and token not in ("(", ")")


def _tokenize(text: str, pos: int) -> Iterator[str]:
    """Yield tokens until the line ends or an operand is not followed by an operator or ``)``."""
    after_operand = False
    while match := _TOKEN.match(text, pos):
        token, pos = match[1], match.end()
        if after_operand and token != ")" and token not in _PRECEDENCE:
            return
        after_operand = token == ")" or _is_identifier(token)
        yield token


def _to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with Dijkstra's shunting-yard algorithm."""
    operator_stack: list[str] = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    if "(" in operator_stack:
        raise ValueError("a parenthesis is never closed")
    yield from reversed(operator_stack)


def _evaluate_postfix(postfix: Iterable[str]) -> LicenseGrant:
    stack: list[LicenseGrant] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = get_license_family(token)
            stack.append(LicenseGrant(frozenset({label}), FAMILIES[label]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            relaxed = (
                LicenseTerms.WEAK_COPYLEFT
                if left.terms == LicenseTerms.COPYLEFT
                else left.terms
            )
            stack.append(LicenseGrant(left.labels, relaxed))
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseGrant(
                    left.labels | right.labels, combine(left.terms, right.terms)
                )
            )
    (grant,) = stack
    return grant

"""Trigrams that every match of a regular expression must contain."""

from __future__ import annotations

from itertools import product
from re import _parser as parser  # the syntax trees that Python's own compiler works on

#: An expression that can begin in more ways than this is cut into parts that are looked at alone.
MOST = 200
MARKS = {"LITERAL", "IN", "SUBPATTERN", "BRANCH", "MAX_REPEAT"}


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def texts_of(op: object, value: object) -> set[str] | None:
    """All lower-case texts that a part of an expression matches, or None if they are too many to list."""
    name = str(op)
    if name not in MARKS:
        return None
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        found = [texts_of(*part) for part in value]
        return None if None in found else set().union(*found)
    if name == "SUBPATTERN":
        return joined(value[-1])
    if name == "BRANCH":
        found = [joined(way) for way in value[1]]
        return None if None in found else set().union(*found)
    least, most, part = value
    once = joined(part) if most == 1 else None
    return None if once is None else once | ({""} if least == 0 else set())


def joined(parts: list) -> set[str] | None:
    """All texts of consecutive parts, or None."""
    whole = {""}
    for op, value in parts:
        found = texts_of(op, value)
        if found is None or len(found) * len(whole) > MOST:
            return None
        whole = {a + b for a, b in product(whole, found)}
    return whole


def required(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which each match of ``pattern`` contains one whole set.

    None if a match need not contain any trigram, so that only a full scan finds
    all of them.
    """
    stretches: list[set[str]] = [{""}]
    for op, value in parser.parse(pattern):
        found = texts_of(op, value)
        if found is None:
            stretches.append({""})
        elif len(found) * len(stretches[-1]) > MOST:
            stretches.append(found)
        else:
            stretches[-1] = {a + b for a, b in product(stretches[-1], found)}
    ways = {frozenset()}
    for texts in stretches:
        wider = {a | trigrams(b) for a, b in product(ways, texts)}
        ways = wider if len(wider) <= MOST else ways
    least = [way for way in ways if not any(other < way for other in ways)]
    return None if frozenset() in least else sorted(least, key=sorted)

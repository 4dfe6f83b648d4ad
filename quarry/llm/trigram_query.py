"""Which three-letter strings must a text contain for a regular expression to match it?"""

from __future__ import annotations

import re._parser as parser
from itertools import product

#: Strings a part of an expression may stand for, before it counts as unknown.
MOST = 64

Clauses = frozenset[frozenset[str]]
ANY: Clauses = frozenset([frozenset()])


def trigram_clauses(pattern: str) -> Clauses:
    """Alternative sets of lower-case trigrams; every match's text holds all of at least one set.

    An empty set among them means that some matches need no trigram, so that
    every text has to be scanned.
    """
    return _minimal(_sequence(parser.parse(pattern)))


def _strings(node) -> set[str] | None:
    """All strings that a part can match, in lower case, if they are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) in ("LITERAL", "RANGE") for k, _ in value):
        spans = [(v, v) if str(k) == "LITERAL" else v for k, v in value]
        return {chr(c).lower() for a, b in spans for c in range(a, b + 1)} if sum(b - a + 1 for a, b in spans) <= 8 else None
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        options = [_joined(b) for b in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[1] <= 3:
        own = _joined(value[2])
        return None if own is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(own, repeat=n)}
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(found) * len(own) > MOST:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def _sequence(nodes) -> Clauses:
    """Clauses of parts in a row: trigrams of each stretch of known strings, and those inside unknown parts."""
    clauses, known = ANY, {""}
    for node in [*nodes, None]:
        own = _strings(node) if node else None
        if own is not None and len(known) * len(own) <= MOST:
            known = {a + b for a, b in product(known, own)}
            continue
        clauses = _both(clauses, frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known))
        known = own or {""}
        if node and own is None:
            clauses = _both(clauses, _inside(node))
    return clauses


def _inside(node) -> Clauses:
    kind, value = str(node[0]), node[1]
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        return frozenset().union(*[_sequence(b) for b in value[1]])
    if kind == "MAX_REPEAT" and value[0] > 0:
        return _sequence(value[2])
    return ANY


def _both(a: Clauses, b: Clauses) -> Clauses:
    return _minimal(frozenset(x | y for x, y in product(a, b)))


def _minimal(clauses: Clauses) -> Clauses:
    return frozenset(c for c in clauses if not any(other < c for other in clauses))

"""Parsed parts of a Java regex, and their simplification for search.

A search only tests whether a text contains a match, so repetitions beyond the minimum are redundant
at either end of a pattern: ``.*graph.*`` matches the same texts as ``graph``, and ``(a+)+b`` the
same as ``ab``. The JVM would try those repetitions at every position of every text, taking
quadratic time or worse and one stack frame per repetition of a group.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

Branch = Sequence[str]
# Lists of literal strings. A match contains at least one literal from each list, ignoring case.
RequiredLiterals = Sequence[Sequence[str]]

ANY_CHARACTER = r"[\s\S]"
ANY_EXCEPT_NEWLINE = r"[^\n]"
LINE_START = rf"(?<!{ANY_EXCEPT_NEWLINE})"
# Openers of groups that are neither lookarounds nor atomic.
PLAIN_OPENERS = ("(", "(?:")
NEGATIVE_OPENERS = ("(?!", "(?<!")
FROM_START, FROM_END = 1, -1

# Matches a hexadecimal code point escape, excluding surrogates.
_CODE_POINT_ESCAPE_RE = re.compile(r"\\x\{(?!d[89a-f]..\})(\w+)\}")


class Character(str):
    """A part that matches exactly one character."""


class Unrepeatable(str):
    """A part that cannot take a quantifier."""


class InlineFlags(Unrepeatable):
    """An inline flag modifier, such as ``(?i)``."""


class Repeat(Unrepeatable):
    """A quantified ``part`` that can backtrack to its minimum repetition count, ``least``."""

    def __new__(cls, part: str, min_count: int, quantifier: str) -> Repeat:
        repeat = super().__new__(cls, part + quantifier)
        repeat.part, repeat.least = part, min_count
        return repeat


class AlternationGroup(str):
    """A fully parsed group: its ``opener`` and the parts of each of its ``branches``."""

    def __new__(cls, opener: str, branches: Sequence[Branch]) -> AlternationGroup:
        group = super().__new__(cls, f"{opener}{build_alternation(branches)})")
        group.opener, group.branches = opener, branches
        return group


def build_alternation(branches: Sequence[Branch]) -> str:
    """Join branches into an alternation, or a character class if each is a single character.

    Java recurses on each repetition of an alternation, but not of a character class.
    """
    alternatives = ["".join(branch) for branch in branches]
    if len(alternatives) > 1 and all(
        list(map(type, branch)) == [Character] for branch in branches
    ):
        return f"[{''.join(alternatives)}]"
    return "|".join(alternatives)


def shortened(branch: Branch) -> Branch:
    """Simplify a top-level branch without changing which texts contain a match.

    The pattern must have no backreferences. Lookaheads such as ``(?=.*a)(?=.*b)`` are anchored to
    the start of the line, since they match there if they match anywhere in it.
    """
    parts = _trim_branch(_trim_branch(branch, FROM_START), FROM_END)
    non_flags = [part for part in parts if not isinstance(part, InlineFlags)]
    return (
        [LINE_START, *parts]
        if non_flags and all(map(_is_wildcard_lookahead, non_flags))
        else parts
    )


def _trim_branch(branch: Branch, direction: int) -> Branch:
    parts = list(branch[::direction])
    for index, part in enumerate(parts):
        parts[index] = _minimize_edge_part(part, direction)
        if parts[index] and not isinstance(part, InlineFlags):
            break
    return [part for part in parts[::direction] if part]


def _minimize_edge_part(part: str, direction: int) -> str:
    """Return the minimal form of a leading or trailing part, or an empty string if optional."""
    if isinstance(part, Repeat):
        if part.least > 1:
            return f"{part.part}{{{part.least}}}"
        return _minimize_edge_part(part.part, direction) if part.least else ""
    if isinstance(part, AlternationGroup) and part.opener in PLAIN_OPENERS:
        branches = [_trim_branch(branch, direction) for branch in part.branches]
        return AlternationGroup(part.opener, branches) if all(branches) else ""
    return part


def _is_wildcard_lookahead(part: str) -> bool:
    is_lookahead = isinstance(part, AlternationGroup) and part.opener == "(?="
    return is_lookahead and all(
        branch and _is_unbounded_wildcard(branch[0]) for branch in part.branches
    )


def _is_unbounded_wildcard(part: str) -> bool:
    is_unbounded = isinstance(part, Repeat) and part.rstrip("?").endswith(",}")
    return is_unbounded and part.part in (ANY_CHARACTER, ANY_EXCEPT_NEWLINE)


def extract_required_literals(branches: Sequence[Branch]) -> RequiredLiterals:
    """Return the literals that a match must contain.

    A single branch keeps all its literal lists. Multiple branches produce one list that combines
    the most selective list from each branch.
    """
    per_branch = [_extract_branch_literals(branch) for branch in branches]
    if len(per_branch) == 1:
        return per_branch[0]
    if not all(per_branch):
        return []
    most_selective = (
        max(required, key=lambda literals: min(map(len, literals)))
        for required in per_branch
    )
    return [[literal for literals in most_selective for literal in literals]]


def _extract_branch_literals(branch: Branch) -> RequiredLiterals:
    group_literals, literal_runs = [], [""]
    for part in branch:
        atom = part.part if isinstance(part, Repeat) and part.least else part
        char = _get_literal_char(atom)
        literal_runs[-1] += char
        if atom is not part or not char:
            literal_runs.append(char)
        if isinstance(atom, AlternationGroup) and atom.opener not in NEGATIVE_OPENERS:
            group_literals += extract_required_literals(atom.branches)
    return group_literals + [[run] for run in literal_runs if run]


def _get_literal_char(part: str) -> str:
    """Return the literal character that a part represents, or an empty string if there is none."""
    if escape_match := _CODE_POINT_ESCAPE_RE.fullmatch(part):
        return chr(int(escape_match[1], 16))
    return str(part) if isinstance(part, Character) and len(part) == 1 else ""

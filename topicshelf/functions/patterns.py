"""Translation of Perl-style regular expressions to Java syntax, so that matching runs in the JVM.

The dialects differ in escapes, properties, flags, literal braces, group naming and numbering, and
the syntax they reject. Subroutine calls and backtracking control verbs have no Java equivalent and
are rejected. Case folding is per character, so ``ss`` does not match ``ß``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from topicshelf.errors import InvalidRequestError
from topicshelf.functions.character_classes import (
    BRACKET_CLASS_PATTERN,
    ESCAPE_PATTERN,
    character,
    literal,
)
from topicshelf.functions.pattern_parts import (
    ANY_CHARACTER,
    ANY_EXCEPT_NEWLINE,
    Character,
    AlternationGroup,
    RequiredLiterals,
    Repeat,
    InlineFlags,
    Unrepeatable,
    build_alternation,
    extract_required_literals,
    shortened,
)

# Ignore case and use Unicode classes; only a line feed ends a line, as in Perl.
SEARCH_FLAGS = "(?iUd)"
# Perl's alphabetic group openers, such as ``(*atomic:``, mapped to their symbolic forms.
GROUP_OPENER_ALIASES = {
    "atomic": "(?>",
    "pla": "(?=",
    "positive_lookahead": "(?=",
    "nla": "(?!",
    "negative_lookahead": "(?!",
    "plb": "(?<=",
    "positive_lookbehind": "(?<=",
    "nlb": "(?<!",
    "negative_lookbehind": "(?<!",
}
MAX_REPEATS = 65_534
# Limit nesting because both pattern simplification and the JVM recurse into groups.
MAX_DEPTH = 200
# Each condition is emitted twice, so without a limit nested ones would grow exponentially.
MAX_CONDITION_CHARS = 10_000
NEVER_MATCH_PATTERN = "(?!)"
# Key prefix for the empty marker group appended to a capture group to record that it matched.
REFERENCE_MARKER = "?"

_GROUP_NAME_PATTERN = r"[A-Za-z_]\w*"
_BRACE_QUANTIFIER_PATTERN = r"\{[ \t]*(?:\d+[ \t]*(?:,[ \t]*\d*)?|,[ \t]*\d+)[ \t]*\}"
_TOKEN_RE = re.compile(
    rf"""(?P<comment>\(\?\#[^)]*\))
       | \\Q(?P<quoted>.*?)(?:\\E|\Z)
       | (?P<reference>\\k<{_GROUP_NAME_PATTERN}>|\\k'{_GROUP_NAME_PATTERN}'|\\[kg]\{{\ *{_GROUP_NAME_PATTERN}\ *\}}|\(\?P={_GROUP_NAME_PATTERN}\)
                      |\\g-?[1-9]\d*|\\g\{{\ *-?[1-9]\d*\ *\}}|\\[1-9]\d*)
       | (?P<quantifier>(?:[*+?]|{_BRACE_QUANTIFIER_PATTERN})[?+]?)
       | (?P<anchor>[$^]|\\[AzZGRX]|\\[bB](?!\{{))
       | (?P<keep>\\K)
       | (?P<failure>\(\*F(?:AIL)?\))
       | (?P<dot>\.|\\N(?={_BRACE_QUANTIFIER_PATTERN}|(?!\{{)))
       | \(\?(?P<flags>(?:\^[alupimnsx]*|[adlupimnsx]*(?:-[pimnsx]*)?)[:)])
       | \(\?(?P<condition>\((?:[1-9]\d*|<{_GROUP_NAME_PATTERN}>|'{_GROUP_NAME_PATTERN}')\)|(?=\(\?<?[=!]))
       | (?P<capture>\(\?P?<{_GROUP_NAME_PATTERN}>|\(\?'{_GROUP_NAME_PATTERN}'|\((?![?*]))
       | (?P<opener>\(\?(?:[=!>|]|<[=!])|\(\*(?:{"|".join(GROUP_OPENER_ALIASES)}):)
       | (?P<branch>\|)
       | (?P<closer>\))
       | (?P<character>{BRACKET_CLASS_PATTERN}|(?!\\[bBgk]){ESCAPE_PATTERN}|[^\[(\\])""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_FREE_SPACING_RE = re.compile(r"(?:[\s\x85\u200e\u200f\u2028\u2029]|#.*)*", re.ASCII)
_OCTAL_RE = re.compile(r"(\\[0-7]{1,3})(\d*)")
_BACKREFERENCE_RE = re.compile(rf"\\k<([{REFERENCE_MARKER}]?)(-?\w+)>")


def to_java(pattern: str) -> str:
    """Translate ``pattern`` to an equivalent case-insensitive Java pattern.

    Invalid syntax raises ``InvalidRequestError``, but some errors, such as an unknown Unicode
    script, are only detected by Java.
    """
    return SEARCH_FLAGS + _parse_pattern(pattern).finish(shorten=False)


def to_java_search(pattern: str) -> str:
    """Translate a valid ``pattern`` to a Java pattern that finds the same texts more cheaply."""
    return SEARCH_FLAGS + _parse_pattern(pattern).finish(shorten=True)


def get_required_literals(pattern: str) -> RequiredLiterals:
    """Return the literals that a text must contain to match a valid ``pattern``."""
    return extract_required_literals(_parse_pattern(pattern).open[0].branches)


def _parse_pattern(pattern: str) -> _Rewriter:
    rewriter = _Rewriter(marks_groups="(?(" in pattern)
    pos = 0
    while (pos := rewriter.skip_free_space(pattern, pos)) < len(pattern):
        token = _TOKEN_RE.match(pattern, pos)
        if not token:
            raise InvalidRequestError(
                f"unfinished or unsupported syntax at {pattern[pos:]}"
            )
        rewriter.take(token.lastgroup, token[token.lastgroup])
        pos = token.end()
    return rewriter


@dataclass
class _Group:
    """Parser state for an open group.

    In a branch reset group, each branch restarts capture numbering from ``groups_before``.
    ``keys`` holds a capture group's number and name, or the group key that a conditional tests.
    """

    opener: str
    flags: set[str]
    groups_before: int = 0
    keys: tuple[str, ...] = ()
    most_groups: int = 0
    branches: list[list[str]] = field(default_factory=lambda: [[]])

    def conditional(self) -> str:
        """Rewrite a conditional as two branches guarded by the condition and its negation."""
        if len(self.branches) > 2:
            raise InvalidRequestError("a condition has more than two branches")
        condition = (
            rf"\k<{REFERENCE_MARKER}{self.keys[0]}>"
            if self.keys
            else self.branches[0].pop(0)
        )
        if len(condition) > MAX_CONDITION_CHARS:
            raise InvalidRequestError("a condition is too long")
        then_branch, else_branch, *_ = map("".join, [*self.branches, []])
        without_captures = re.sub(r"\((?!\?)", "(?:", condition)
        return f"(?:{condition}{then_branch}|(?!{without_captures}){else_branch})"


class _Rewriter:
    """Builds a Java pattern from Perl regex tokens, using a stack of open groups."""

    def __init__(self, marks_groups: bool) -> None:
        self.marks_groups = marks_groups
        self.open = [_Group("", {"i"})]
        self.perl_groups = self.java_groups = 0
        # One Perl group number or name may map to several Java groups.
        self.targets: dict[str, list[int]] = defaultdict(list)

    @property
    def parts(self) -> list[str]:
        return self.open[-1].branches[-1]

    def skip_free_space(self, pattern: str, pos: int) -> int:
        return (
            _FREE_SPACING_RE.match(pattern, pos).end()
            if "x" in self.open[-1].flags
            else pos
        )

    def take(self, token_type: str, text: str) -> None:
        group = self.open[-1]
        match token_type:
            case "character":
                self.parts.append(Character(character(text)))
            case "quoted":
                self.parts.extend(Character(literal(ord(char))) for char in text)
            case "dot":
                is_dotall = text == "." and "s" in group.flags
                self.parts.append(
                    Character(ANY_CHARACTER if is_dotall else ANY_EXCEPT_NEWLINE)
                )
            case "anchor":
                # In multiline mode, Java's ^ does not match an empty string.
                self.parts.append(
                    r"(?:\A|^)" if text == "^" and "m" in group.flags else text
                )
            case "keep" | "failure":
                self.parts.append(
                    NEVER_MATCH_PATTERN if token_type == "failure" else "(?:)"
                )
            case "reference":
                self._refer(text)
            case "quantifier" if text.startswith("{") and not self._follows_a_part():
                bounds, closing_brace, modifier = text.partition("}")
                self.take("quoted", bounds + closing_brace)
                if modifier:
                    self._repeat(modifier)
            case "quantifier":
                self._repeat(text)
            case "flags":
                self._switch(text)
            case "capture":
                self._capture(name=text[:-1].removeprefix("(?P").lstrip("(?<'"))
            case "condition":
                self._open("(?(", *re.findall(r"\w+", text))
            case "opener":
                self._open(GROUP_OPENER_ALIASES.get(text[2:-1], text))
            case "branch":
                group.branches.append([])
                if group.opener == "(?|":
                    group.most_groups = max(group.most_groups, self.perl_groups)
                    self.perl_groups = group.groups_before
            case "closer":
                self._close()

    def finish(self, shorten: bool) -> str:
        """Return the Java pattern, simplified if ``shorten`` is set and it has no backreferences.

        Backreferences are resolved last because they may refer to later groups.
        """

        def resolve_reference(reference: re.Match) -> str:
            marker, key = reference.groups()
            if key not in self.targets and not (marker and key.isdigit()):
                raise InvalidRequestError(f"there is no group {key}")
            alternatives = "|".join(
                rf"\{number}" for number in self.targets[marker + key]
            )
            return f"(?:{alternatives or NEVER_MATCH_PATTERN})"

        if len(self.open) > 1:
            raise InvalidRequestError("a group is not closed")
        branches = self.open[0].branches
        full_pattern, num_references = _BACKREFERENCE_RE.subn(
            resolve_reference, build_alternation(branches)
        )
        return (
            build_alternation(list(map(shortened, branches)))
            if shorten and not num_references
            else full_pattern
        )

    def _open(self, opener: str, *keys: str) -> None:
        if len(self.open) > MAX_DEPTH:
            raise InvalidRequestError(f"at most {MAX_DEPTH} groups can be nested")
        self.open.append(
            _Group(opener, set(self.open[-1].flags), self.perl_groups, keys)
        )

    def _capture(self, name: str) -> None:
        if name or "n" not in self.open[-1].flags:
            self.perl_groups += 1
            self._open("(", str(self.perl_groups), name)
            self._number(self.open[-1].keys)
        else:
            self._open("(?:")

    def _number(self, keys: Iterable[str]) -> None:
        self.java_groups += 1
        for key in keys:
            self.targets[key].append(self.java_groups)

    def _close(self) -> None:
        if len(self.open) == 1:
            raise InvalidRequestError("a parenthesis closes no group")
        group = self.open.pop()
        self.perl_groups = max(self.perl_groups, group.most_groups)
        if group.opener == "(?(":
            self.parts.append(group.conditional())
        elif group.opener == "(" and self.marks_groups:
            self._number(REFERENCE_MARKER + key for key in group.keys)
            self.parts.append(f"((?:{build_alternation(group.branches)})())")
        else:
            self.parts.append(
                AlternationGroup(group.opener.replace("|", ":"), group.branches)
            )

    def _switch(self, text: str) -> None:
        """Apply inline flags: pass case, multiline and ASCII modes to Java and emulate the rest."""
        if text.endswith(":"):
            self._open("(?:")
        group, (enabled, _, disabled) = self.open[-1], text[:-1].partition("-")
        overridden = {"a"} if set(enabled) & set("dlu") else set()
        previous_flags, group.flags = group.flags, (
            set() if "^" in enabled else group.flags - overridden
        )
        group.flags = (group.flags | set(enabled)) - set(disabled)
        if (previous_flags ^ group.flags) & set("ima") or text.endswith(")"):
            java_flags = {
                "i": "i" in group.flags,
                "m": "m" in group.flags,
                "U": "a" not in group.flags,
            }
            modifiers = (
                f"(?{flag})" if is_on else f"(?-{flag})"
                for flag, is_on in java_flags.items()
            )
            self.parts.append(InlineFlags(f"{''.join(modifiers)}(?u)"))

    def _refer(self, text: str) -> None:
        """Append a backreference, or a character if the escape is octal.

        A number of 10 or more is read as octal if it exceeds the number of groups opened so far.
        """
        key = re.search(r"-?\w+", re.sub(r"^(\\[gk]?|\(\?P=)", "", text))[0]
        octal = _OCTAL_RE.fullmatch(text)
        if octal and int(key) > max(self.perl_groups, 9):
            self.take("character", octal[1])
            self.take("quoted", octal[2])
        else:
            absolute_key = (
                self.perl_groups + 1 + int(key) if key.startswith("-") else key
            )
            self.parts.append(rf"\k<{absolute_key}>")

    def _follows_a_part(self) -> bool:
        return bool(self.parts) and not isinstance(self.parts[-1], InlineFlags)

    def _repeat(self, text: str) -> None:
        if not self.parts or isinstance(self.parts[-1], Unrepeatable):
            raise InvalidRequestError(f"{text} has nothing to repeat")
        min_count, max_count, modifier = _parse_quantifier(text)
        lookarounds = [
            group.opener for group in self.open if group.opener.endswith(("=", "!"))
        ]
        if max_count is None and lookarounds and "<" in lookarounds[-1]:
            raise InvalidRequestError("a look-behind must be of limited length")
        part = self.parts.pop()
        bounds = (
            f"{{{min_count},{'' if max_count is None else max(min_count, max_count)}}}"
        )
        if max_count is not None and min_count > max_count:
            self.parts.append(Unrepeatable(part + bounds + NEVER_MATCH_PATTERN))
        elif modifier == "+":
            self.parts.append(Unrepeatable(part + bounds + modifier))
        else:
            self.parts.append(Repeat(part, min_count, bounds + modifier))


def _parse_quantifier(quantifier: str) -> tuple[int, int | None, str]:
    """Return the minimum count, maximum count (None if unbounded) and lazy/possessive modifier."""
    if not quantifier.startswith("{"):
        return (
            int(quantifier[0] == "+"),
            1 if quantifier[0] == "?" else None,
            quantifier[1:],
        )
    bounds, _, modifier = quantifier[1:].partition("}")
    limits = [int(bound) if bound.strip() else None for bound in bounds.split(",")]
    if max(limit or 0 for limit in limits) > MAX_REPEATS:
        raise InvalidRequestError(f"at most {MAX_REPEATS} repeats can be counted")
    return limits[0] or 0, limits[-1], modifier

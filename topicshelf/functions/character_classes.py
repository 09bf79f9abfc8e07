"""Translate Perl regex escapes, Unicode properties and character classes to Java syntax."""

from __future__ import annotations

import re
import sys
import unicodedata

from topicshelf.errors import InvalidRequestError

# POSIX classes as Java character class members. Perl treats ASCII symbols as punctuation.
POSIX_CLASSES = {
    "alnum": r"\p{Alnum}",
    "alpha": r"\p{Alpha}",
    "ascii": r"\p{ASCII}",
    "blank": r"\p{Blank}",
    "cntrl": r"\p{Cntrl}",
    "digit": r"\p{Digit}",
    "graph": r"\p{Graph}",
    "lower": r"\p{Lower}",
    "print": r"\p{Print}",
    "punct": r"\p{Punct}$+<=>\^`|~",
    "space": r"\p{Space}",
    "upper": r"\p{Upper}",
    "word": r"\w",
    "xdigit": "0-9A-Fa-f",
}
# Unicode general categories, as pairs of abbreviation and long name.
GENERAL_CATEGORIES = """
    L Letter, LC Cased_Letter, Lu Uppercase_Letter, Ll Lowercase_Letter, Lt Titlecase_Letter,
    Lm Modifier_Letter, Lo Other_Letter, M Mark, Mn Nonspacing_Mark, Mc Spacing_Mark,
    Me Enclosing_Mark, N Number, Nd Decimal_Number, Nl Letter_Number, No Other_Number,
    P Punctuation, Pc Connector_Punctuation, Pd Dash_Punctuation, Ps Open_Punctuation,
    Pe Close_Punctuation, Pi Initial_Punctuation, Pf Final_Punctuation, Po Other_Punctuation,
    S Symbol, Sm Math_Symbol, Sc Currency_Symbol, Sk Modifier_Symbol, So Other_Symbol,
    Z Separator, Zs Space_Separator, Zl Line_Separator, Zp Paragraph_Separator,
    C Other, Cc Control, Cf Format, Cs Surrogate, Co Private_Use, Cn Unassigned
"""
# Unicode binary properties supported by Java.
BINARY_PROPERTIES = """
    Alphabetic Assigned Ideographic Join_Control Lowercase Noncharacter_Code_Point Titlecase
    Uppercase White_Space
"""
# Additional Perl property names and their Java equivalents.
PERL_PROPERTIES = {
    "all": r"\s\S",
    "any": r"\s\S",
    "hexdigit": POSIX_CLASSES["xdigit"],
    "horizspace": r"\h",
    "l&": r"\p{LC}",
    "punct": r"\p{P}",
    "vertspace": r"\v",
}
CONTROL_ESCAPES = {"a": 7, "b": 8, "t": 9, "n": 10, "f": 12, "r": 13, "e": 27}

ESCAPE_PATTERN = (
    r"\\(?:[xoNpP]\{[^}]*\}?|x[\da-fA-F]{0,2}|u[\da-fA-F]{4}|[0-7]{1,3}|[cpP].|.|\Z)"
)
BRACKET_CLASS_PATTERN = (
    r"\[(?:\^|(?!\^))(?:\]|(?!\]))(?:\[:\^?[a-z]+:\]|\\c.|\\[^c]|[^\]\\])*\]"
)
_CLASS_MEMBER_RE = re.compile(
    rf"\[:\^?[a-z]{{3,}}:\]|{ESCAPE_PATTERN}|.", re.DOTALL | re.ASCII
)


def literal(code: int) -> str:
    """Convert a code point to a literal that is safe anywhere in a Java regex."""
    if not 0 <= code <= sys.maxunicode:
        raise InvalidRequestError("a character lies beyond Unicode")
    return chr(code) if chr(code).isalpha() else rf"\x{{{code:x}}}"


def character(written: str) -> str:
    """Translate a single character, escape sequence or bracketed class to Java syntax."""
    if written[0] == "[" and len(written) > 1:
        return _translate_bracket_class(written[1:-1])
    parsed = _parse_class_member(written)
    return literal(parsed) if isinstance(parsed, int) else parsed


def _translate_bracket_class(body: str) -> str:
    """Translate a bracketed class body. A hyphen forms a range only between two single characters."""
    negation = "^" * body.startswith("^")
    tokens = _CLASS_MEMBER_RE.findall(body.removeprefix("^"))
    members = list(map(_parse_class_member, tokens))
    parts = []
    pos = 0
    while pos < len(members):
        bounds = members[pos : pos + 3 : 2]
        if tokens[pos + 1 : pos + 2] == ["-"] and [type(bound) for bound in bounds] == [
            int,
            int,
        ]:
            parts.append("-".join(map(literal, bounds)))
            pos += 3
        else:
            parts.append(
                literal(bounds[0]) if isinstance(bounds[0], int) else bounds[0]
            )
            pos += 1
    return f"[{negation}{''.join(parts)}]"


def _parse_class_member(written: str) -> int | str:
    """Parse a token into a code point if it is a single character, or else a Java character class."""
    if written.startswith("[:"):
        name = written.strip("[:^]")
        if name not in POSIX_CLASSES:
            raise InvalidRequestError(f"{written} is no POSIX class")
        return f"[{'^' * ('^' in written)}{POSIX_CLASSES[name]}]"
    if not written.startswith("\\"):
        return ord(written)
    try:
        return _parse_escape(written[1], written[2:])
    except (LookupError, TypeError, ValueError):
        raise InvalidRequestError(f"{written} names no characters") from None


def _parse_escape(letter: str, suffix: str) -> int | str:
    if suffix.startswith("{") != suffix.endswith("}") or letter == "C":
        raise ValueError(letter)
    argument = suffix.strip("{ \t}")
    match letter:
        case "d" | "D" | "h" | "H" | "s" | "S" | "v" | "V" | "w" | "W":
            return f"\\{letter}"
        case "p" | "P":
            return _translate_property(argument, is_negated=letter == "P")
        case "x" | "u" if suffix or letter == "x":
            return int(argument or "0", 16)
        case "o":
            return int(argument, 8)
        case "N" if argument.startswith("U+"):
            return int(argument[2:], 16)
        case "N":
            return ord(unicodedata.lookup(argument))
        case "c":
            return ord(suffix.upper().encode("ascii")) ^ 64
        case digit if digit in "01234567":
            return int(letter + suffix, 8)
    return CONTROL_ESCAPES.get(letter, ord(letter))


def _normalize_property_name(name: str) -> str:
    return re.sub(r"[\s_-]", "", name).lower()


def _build_property_map() -> dict[str, str]:
    posix_aliases = {
        f"{prefix}{name}": name for name in POSIX_CLASSES for prefix in ("", "xposix")
    }
    categories = [entry.split() for entry in GENERAL_CATEGORIES.split(",")]
    return {
        **{alias: POSIX_CLASSES[name] for alias, name in posix_aliases.items()},
        **{
            f"posix{name}": rf"[{members}]&&\p{{ASCII}}"
            for name, members in POSIX_CLASSES.items()
        },
        **{
            _normalize_property_name(name): rf"\p{{{names[0]}}}"
            for names in categories
            for name in names
        },
        **{
            _normalize_property_name(name): rf"\p{{Is{name}}}"
            for name in BINARY_PROPERTIES.split()
        },
        **PERL_PROPERTIES,
    }


_PROPERTIES = _build_property_map()


def _translate_property(argument: str, is_negated: bool) -> str:
    """Translate a Unicode property to a Java character class.

    Names are matched loosely, ignoring case and separators. Unrecognized names are passed through
    to Java as a script or block.
    """
    *key, value = re.split("[=:]", argument.removeprefix("^"), maxsplit=1)
    kind = _normalize_property_name("".join(key)).removeprefix("is")
    name = _normalize_property_name(value)
    snake_case_name = "_".join(
        re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[^\s_-]", value)
    ).lower()
    is_negated ^= argument.startswith("^")
    if kind in ("sc", "script", "scx", "scriptextensions"):
        members = rf"\p{{sc={snake_case_name}}}"
    elif kind in ("blk", "block"):
        members = rf"\p{{blk={snake_case_name}}}"
    elif kind in ("gc", "category", "generalcategory"):
        members = _PROPERTIES[name]
    elif kind:
        members = _PROPERTIES[kind]
        is_negated ^= ("y", "n", "yes", "no", "t", "f", "true", "false").index(
            name
        ) % 2 == 1
    elif name.removeprefix("is") in _PROPERTIES:
        members = _PROPERTIES[name.removeprefix("is")]
    elif name.startswith("in") and not name.startswith(("inherited", "inscriptional")):
        members = rf"\p{{blk={snake_case_name[2:].lstrip('_')}}}"
    else:
        members = rf"\p{{sc={snake_case_name.removeprefix('is').lstrip('_')}}}"
    return f"[{'^' * is_negated}{members}]"

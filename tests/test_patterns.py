"""Tests that regexes translated for the JVM have the same validity and matches as in Perl."""

import random
import shutil
import subprocess
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_like

from tests.builders import table
from tests.comparison import collect_sorted_tuples
from topicshelf.functions.patterns import get_required_literals, to_java, to_java_search
from topicshelf.operators.search import is_valid_pattern

LATIN = ["aa", "ab", "AB", "a b", "a\nb", "a-b", "bb\n", "é"]
TEXTS = ["", *LATIN, "αβ", "中", "٣", "1+1", "\b", "{2}"]
# Maps each pattern to the texts it matches, or to None if the pattern is invalid.
CASES = {
    r"\p{Greek}": ["αβ"],
    r"\p{Han}": ["中"],
    r"\p{Latin}": LATIN,
    r"\p{Is_Greek}|\p{Script: Hani}": ["αβ", "中"],
    r"\p{InArabic}|\p{Block=Greek}": ["αβ", "٣"],
    r"^\P{^Other Letter}": ["中"],
    r"[^\P{gc=Nd}\p{PosixDigit}]": ["٣"],
    r"^\p{Alphabetic=No}\pS": ["1+1"],
    r"\p{InLatin1Supplement}|\p{InCJKUnifiedIdeographs}|\p{OldItalic}": ["é", "中"],
    r"\p{Unheard}": None,
    r"\p{javaLowerCase}": None,
    r"a\Nb": ["a b", "a-b"],
    r"(?s)a.b": ["a b", "a\nb", "a-b"],
    r"(?s)^a\N{2}": ["a b", "a-b"],
    r"\N{U+E9}|\N{GREEK SMALL LETTER BETA}": ["é", "αβ"],
    r"[\N]": None,
    r"\141\o{142}": ["ab", "AB"],
    r"\x8": ["\b"],
    r"\10": ["\b"],
    r"[\b]": ["\b"],
    r"a\cjb": ["a\nb"],
    r"\y|\-": ["a-b"],
    r"[\d-z]b": ["a-b"],
    r"[b-a]": None,
    r"[b-a]*b": None,
    r"a\p{Unheard}?": None,
    r"(a)\g{-1}": ["aa"],
    r"(b)(x)?\g-2": ["bb\n"],
    r"(a)\2": None,
    r"(a)\g{-2}": None,
    r"(a)\k<other>": None,
    r"^(?:\k<later>$|(?<later>a)(?!$))+$": ["aa"],
    r"(?:(?<same>a)|(?<same>b))\k<same>": ["aa", "bb\n"],
    r"(?|(a)|(b))\1": ["aa", "bb\n"],
    r"(?|(a)|(b))\2": None,
    r"(?n)(a)\1": None,
    r"^(a)?(?(1)-|b)b": ["a-b", "bb\n"],
    r"^(?<open>\{)?\d(?(<open>)\})$": ["٣", "{2}"],
    r"^(?(?=a)aa|\d)": ["aa", "٣", "1+1"],
    r"(a)(?(1)a|b|c)": None,
    r"(?(<other>)a)": None,
    r"(?^)AB": ["AB"],
    r"(?-i:a)B": ["ab"],
    r"(?a)\d": ["1+1", "{2}"],
    r"(?m)^$": [""],
    r"(?m)^b$": ["a\nb"],
    "(?x) a [ ] b # a remark\n $": ["a b"],
    r"(?U)a": None,
    r"(*plb:a)b|(*FAIL)": ["ab", "AB"],
    r"(?<=a*)b": None,
    r"{2}": ["{2}"],
    r"^a{ 2, 3 }|b{2,1}": ["aa"],
    r"a{2}{3}": None,
    r"*a": None,
    r"a)": None,
    "a\\": None,
}
# Lookahead conditionals are excluded because Perl's optimiser treats them as a required prefix.
PATTERN_TOKENS = r"""
    a a b b A é . ^ $ | | ( ( ) ) ) (?: (?= (?! (?<= (?> (?| (?<n> * + ? *? {2} {,2} - & [ ] [^a]
    [a-c] [[:alpha:]] \1 \2 \141 \g{-1} \k<n> \N \d \W \s \b \z \p{Greek} \pL (?-i) (?x) (?s) (?m)
    (a)? (?(1) (?(?<=a)b
""".split()
# Reads hex-encoded texts, then patterns, and prints 1 (match) or 0 for each pair.
PERL_SCRIPT = r"""
    my ($texts, $patterns) = map {
        chomp; [map { my $text = pack "H*", $_; utf8::decode($text); $text } split /,/, $_, -1]
    } <STDIN>;
    for my $pattern (@$patterns) {
        print eval { join "", map { $_ =~ /(?u)$pattern/i ? 1 : 0 } @$texts } // "invalid", "\n";
    }
"""


def match_with_spark(spark, patterns, texts=TEXTS, translate=to_java_search):
    valid_patterns = [
        (pattern, translate(pattern))
        for pattern in patterns
        if is_valid_pattern(spark, pattern)
    ]
    matching_texts = F.filter(lit(texts), lambda text: regexp_like(text, "java"))
    matches_df = table(spark, "pattern string, java string", valid_patterns).select(
        "pattern", matching_texts
    )
    return dict.fromkeys(patterns) | dict(collect_sorted_tuples(matches_df))


def match_with_perl(patterns):
    lines = "\n".join(
        ",".join(text.encode().hex() for text in strings)
        for strings in (TEXTS, patterns)
    )
    stdout = subprocess.check_output(
        ["perl", "-e", PERL_SCRIPT], input=lines.encode(), timeout=20
    )
    return {
        pattern: (
            None
            if digits == "invalid"
            else [t for t, d in zip(TEXTS, digits) if d == "1"]
        )
        for pattern, digits in zip(patterns, stdout.decode().split(), strict=True)
    }


def test_translates_properties_escapes_backreferences_flags_and_quantifiers(spark):
    assert match_with_spark(spark, CASES) == CASES


@pytest.mark.skipif(not shutil.which("perl"), reason="Perl is not installed")
def test_spark_matches_perl_on_fixed_and_random_patterns(spark):
    rng = random.Random(0)
    random_patterns = (
        "".join(rng.choices(PATTERN_TOKENS, k=rng.randint(1, 7))) for _ in range(4000)
    )
    patterns = sorted({*CASES, *random_patterns})
    assert match_with_spark(spark, patterns) == match_with_perl(patterns)


@pytest.mark.parametrize(
    ("pattern", "needed"),
    [
        (".*graph.*", "graph"),
        ("(.*)(.*?)graph(s|)", "graph"),
        ("(?s).*a.*b.+", "(?s)a.*b."),
        ("(a+)+b|c{2,9}", "(a)b|c{2,2}"),
        (r"(\w+\s)+end(,\s\w+)*", r"(\w\s)end"),
    ],
)
def test_search_strips_redundant_leading_and_trailing_quantifiers(pattern, needed):
    assert to_java_search(pattern) == to_java(needed).replace("{2,2}", "{2}")


@pytest.mark.parametrize(
    "pattern", ["^a*b*$", "a*+b", "(?>a*)b", r"(a+)b\1", "(?=.?a)(?=.*b)"]
)
def test_search_preserves_quantifiers_that_affect_matching(pattern):
    assert to_java_search(pattern) == to_java(pattern)


def generate_nested_pattern(rng, depth):
    def generate_term():
        if depth and rng.random() < 0.4:
            group_prefix = rng.choice(
                ["(", "(", "(?:", "(?s:", "(?>", "(?!", "(?=", "(?=.*", "(?=.+"]
            )
            atom = f"{group_prefix}{generate_nested_pattern(rng, depth - 1)})"
        else:
            atom = rng.choice(["a", "a", "b", "b", ".", r"\n", r"\b", "^", "$"])
        return atom + rng.choice(
            ["", "", "", "*", "+", "?", "+?", "*+", "{2,}", "{1,2}"]
        )

    branches = range(rng.choice([1, 1, 1, 2]))
    return "|".join(
        "".join(generate_term() for _ in range(rng.randint(1, 3))) for _ in branches
    )


def test_simplification_preserves_results_and_matches_contain_required_literals(spark):
    rng = random.Random(1)
    fragments = [
        "(?=.*a)",
        "(?=.+b)",
        "(?=.*?ab|.*ba)",
        "(?=.?b)",
        "(?!.*aa)",
        "(?s)",
        "b",
        "",
    ]
    patterns = {generate_nested_pattern(rng, 2) for _ in range(3000)}
    patterns |= set(map("".join, product(fragments, repeat=3)))
    texts = [
        "".join(letters)
        for size in range(6)
        for letters in product("ab\n", repeat=size)
    ]
    expected = match_with_spark(spark, patterns, texts, to_java)
    assert match_with_spark(spark, patterns, texts) == expected
    for pattern, matches in expected.items():
        for alternatives, text in (
            product(get_required_literals(pattern), matches) if matches else ()
        ):
            assert any(literal in text for literal in alternatives), pattern


@pytest.mark.parametrize("pattern", ["(a(?1)?b)", "a(*SKIP)b", r"\b{wb}"])
def test_rejects_patterns_unsupported_by_jvm(spark, pattern):
    assert not is_valid_pattern(spark, pattern)


def test_rejects_pathological_patterns_without_raising(spark):
    assert not is_valid_pattern(spark, f"a{{{'9' * 5000}}}")
    assert not is_valid_pattern(spark, "(?(?=" * 60 + "a" + ")b)" * 60)
    assert not is_valid_pattern(spark, "(" * 5000 + "a" + ")" * 5000)
    assert is_valid_pattern(spark, "(" * 200 + "a" + ")+" * 200)

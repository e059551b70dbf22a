"""Tests for text functions, checked against examples and Python's built-in string methods."""

import re
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.text import (
    WHITE_SPACE,
    clean_company_name,
    title_case,
    trim_whitespace,
    strip_legal_suffix,
    words,
)
from tests.support import evaluate_expression

ALPHABET = (
    "aaZZ  .,'-4!~\x00\x7féÖßǆŉİЖж霧🚨\N{COMBINING ACUTE ACCENT}" + WHITE_SPACE[::3]
)
texts = st.lists(st.text(ALPHABET, max_size=8), min_size=100, max_size=100)


@given(texts)
def test_trim_whitespace_matches_python(spark, values):
    values += [f"{space}a{space}" for space in WHITE_SPACE]
    assert evaluate_expression(spark, trim_whitespace("text"), values) == [
        value.strip() for value in values
    ]


@given(texts)
def test_title_case_matches_python(spark, values):
    values += ["ΟΔΟΣ ΣΑΣ", "o'neil-smith"]
    assert evaluate_expression(spark, title_case("text"), values) == [
        value.title() for value in values
    ]


def test_company_names_are_normalized(spark):
    expected = {
        "  orva \t mills ": "Orva Mills",
        "ORVA\N{NO-BREAK SPACE}MILLS LTD.": "Orva Mills Ltd.",
        "ORVA MILLS LTD.": "Orva Mills Ltd.",
        "o'neil-smith": "O'Neil-Smith",
        "u.s.steel": "U.S.Steel",
        "4quorl": "4Quorl",
        "orva,,": "Orva",
        "ORVA ,": "Orva",
        "orva, ,": "Orva,",
        ",": None,
        " ": None,
        None: None,
    }
    assert evaluate_expression(spark, clean_company_name("text"), expected) == list(
        expected.values()
    )


def test_only_normalized_names_are_left_unchanged(spark):
    names = ["".join(characters) for characters in product("Ab .,'-4", repeat=4)]
    expected = [
        " ".join(name.split()).rstrip(",").strip().title() or None for name in names
    ]
    assert evaluate_expression(spark, clean_company_name("text"), names) == expected


def test_long_names_are_normalized_without_truncation(spark):
    normalized_name = "Ab " * 50_000 + "C"
    assert evaluate_expression(
        spark, clean_company_name("text"), [normalized_name.lower(), normalized_name]
    ) == [normalized_name, normalized_name]


def test_legal_suffixes_are_stripped_repeatedly_without_emptying_name(spark):
    def strip_suffixes(name):
        stripped = re.sub(r",? (Pvt\.? )?Ltd\.?$", "", name).strip()
        return strip_suffixes(stripped) if stripped and stripped != name else name

    tokens = ["X", "X,", ",", "Pvt", "Pvt.", "Pvt,", "Ltd", "Ltd.", "Ltd,"]
    names = [
        " ".join(parts)
        for size in (1, 2, 3, 4)
        for parts in product(tokens, repeat=size)
    ]
    assert evaluate_expression(spark, strip_legal_suffix("text"), names) == [
        strip_suffixes(name) for name in names
    ]


def test_words_extracts_alphanumeric_tokens(spark):
    assert evaluate_expression(
        spark, words("text"), ["Café_No.7, ЖУК!", "?", None]
    ) == [["café", "no", "7", "жук"], [], []]

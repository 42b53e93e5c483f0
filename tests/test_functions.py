"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, lit

from sluicebox.functions import arrays, numbers, text
from sluicebox.functions.hashing import seeded_hash


@pytest.fixture
def apply(table):
    def evaluate(column_fn, data_type, values):
        df = table([(value,) for value in values], f"x {data_type}").select(
            column_fn(col("x"))
        )
        return [row[0] for row in df.collect()]

    return evaluate


def test_parse_amount_accepts_only_finite_decimals(apply):
    valid = {"1,20,000": 120000, " 6.5e+04 ": 65000, "-.5": -0.5, "+7.": 7}
    assert apply(numbers.parse_amount, "string", valid) == list(valid.values())
    invalid = ["45k", "72 000", "1.250.000", "1f", "0x1p3", "1e999", "NaN"]
    invalid += ["5\n", "\t5", "", None]
    assert apply(numbers.parse_amount, "string", invalid) == [None] * len(invalid)


def test_has_amount_requires_nonzero_ascii_digit(apply):
    actual = apply(
        numbers.has_amount, "string", ["0.5", "-5", "45k", "0.00", "NA", "\u0665"]
    )
    assert actual == [True, True, True, False, False, False]


def test_annualize_ignores_period_case_but_not_whitespace(apply):
    periods = ["WEEKLY", "Monthly", "weekly ", "NA", None]
    assert apply(lambda p: numbers.annualize(lit(2), p), "string", periods) == [
        104,
        24,
        2,
        2,
        2,
    ]


def test_truncate_int_clamps_to_int32_range(apply):
    values = [2.9, -2.9, 1e15, -math.inf, None]
    assert apply(numbers.truncate_int, "double", values) == [
        2,
        -2,
        2**31 - 1,
        -(2**31),
        None,
    ]


def test_ceil_cents_rounds_up_without_overflow(apply):
    actual = apply(numbers.ceil_cents, "double", [22400.333, -1.239, 2.67e101, None])
    assert actual == [22400.34, -1.23, pytest.approx(2.67e101), None]


def test_tokenize_keeps_leading_and_inner_empty_tokens(apply):
    tokens = apply(text.tokenize, "string", [" a  B  ", "a\tb", "   ", ""])
    assert tokens == [["", "a", "", "B"], ["a\tb"], [], []]


def test_keywords_match_whole_words_ignoring_ascii_case(apply):
    posts = ["#TV tv-Books", "tv2 e_books", "boo\u212as"]
    posts += ["\U0001d49ctv tv\U0001d49c", "\U0001f600tv"]
    matches = apply(
        lambda post: text.matched_keywords(post, ["tv", "books"]), "string", posts
    )
    assert matches == [["books", "tv"], [], [], [], ["tv"]]


def test_hashtags_require_letter_and_leading_boundary(apply):
    posts = ["#a#b ##c", "&#x a#y #12 #1_é", "\U0001d49c#no \U0001f600#yes", None]
    assert apply(text.extract_hashtags, "string", posts) == [
        ["a", "c"],
        ["1_é"],
        ["yes"],
        None,
    ]


def test_text_length_counts_utf16_code_units(apply):
    assert apply(text.text_length, "string", ["#A \U0001f600", "é", "", None]) == [
        5,
        1,
        0,
        None,
    ]


def test_seeded_hash_is_portable(apply):
    assert apply(lambda key: seeded_hash(69, key), "string", ["anime"]) == [
        72762458443248307
    ]


def test_set_and_vector_functions(apply):
    pair = lit(["10", "2"])
    sets = [["2"], ["a", "2"], []]
    assert apply(lambda s: arrays.is_subset(s, pair), "array<string>", sets) == [
        True,
        False,
        True,
    ]
    unions = apply(lambda s: arrays.itemset_union(s, pair), "array<string>", sets)
    formatted = apply(arrays.format_itemset, "array<string>", unions)
    assert formatted == ["(10, 2)", "(10, 2, a)", "(10, 2)"]
    point = lit([1.0, 1.0])
    distances = apply(
        lambda v: arrays.squared_distance(v, point), "array<double>", [[4.0, 5.0]]
    )
    assert distances == [25]

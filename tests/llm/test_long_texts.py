"""Odd texts of ten megabytes pass in seconds. All texts and values are made up for these tests."""

import time

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.language import classify
from ledgerlake.llm.pseudonyms import Cipher, replace_values
from ledgerlake.llm.text import n_words

LONG = 10_000_000


@pytest.mark.parametrize("text", ["ab1" * (LONG // 3), "a.b-" * (LONG // 4), "7" * LONG, " " * LONG, "x" * (LONG // 5) + "@example.com", "password=" + "0f" * (LONG // 10)])
def test_pseudonyms_take_time_in_proportion_to_the_text(text):
    start = time.monotonic()
    hidden = replace_values(text + " 4337166598464399", Cipher("key"))
    assert time.monotonic() - start < 60
    assert len(hidden) == len(text) + 17 and not hidden.endswith("4337166598464399")
    assert (hidden[: len(text)] != text) == ("=" in text or "@" in text)


def test_long_values_return():
    text = "a long.name+" * 20 + "x@mail.example.com, password=" + "0f" * 90
    hidden = replace_values(text, Cipher("key"))
    assert hidden != text and replace_values(hidden, Cipher("key", reverse=True)) == text


def test_words_are_counted_in_proportion_to_the_text(spark):
    texts = ["a" + " " * LONG + "b", "", None, " \t", "a b", " a\x0bb\u00a0c "]
    start = time.monotonic()
    counted = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string").select("id", n_words(F.col("text")))
    assert [n for _, n in sorted(map(tuple, counted.collect()))] == [2, 0, 0, 0, 2, 2]
    assert time.monotonic() - start < 60


def test_numerals_are_no_letters():
    assert classify("\u00b2 \u00bd \u2167", {"xx": None}, 0.01)[0] == "und"

"""The grammar that weighs insults and threats by their clause."""

import math
import random

import pytest

from ledgerlake.llm.toxicity import FORWARDS, SYMBOLS, Lexicon, clause_score, within


def test_surroundings_change_the_weight_of_an_insult():
    # "blarg" stands for an insult.
    lexicon = Lexicon({"blarg": (20, 0)}, 40, 400)
    plain = clause_score("that is a blarg".split(), lexicon)[0]
    assert plain == pytest.approx(lexicon.weight("blarg")) and plain > 0
    for clause, factor in {
        "that is not a blarg": 0.4, "it isn't a blarg": 0.4, "someone wrote that it was a blarg": 0.5,
        "you are a blarg": 1.3, "a blarg like you": 1.3, "you are not a blarg": 0.4 * 1.3, "you blarg you": 1.3 * 1.3,
        "not that it matters but a blarg": 1, "don pedro blarg": 1,
    }.items():
        assert clause_score(clause.split(), lexicon)[0] == pytest.approx(plain * factor), clause
    assert clause_score("we will burn wood".split(), lexicon) == (0, set())
    assert clause_score("we will burn you".split(), lexicon)[0] == pytest.approx(1.3)
    assert clause_score([], lexicon) == (0, set())


def test_composed_machine_equals_its_parts():
    draw = random.Random(2)
    parts = within(3, "N", 0.4), within(7, "S", 0.5), within(4, "Y", 1.3)
    for _ in range(300):
        symbols = "".join(draw.choice(SYMBOLS) for _ in range(draw.randrange(30)))
        each = zip(*(part.weights(symbols) for part in parts), strict=True)
        assert FORWARDS.weights(symbols) == pytest.approx([math.prod(factors) for factors in each])

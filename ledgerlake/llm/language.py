"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a
zstandard dictionary of raw sample text; a text is packed with each, piece by piece
so that the dictionary keeps mattering in long texts, and the smallest total wins.
Where the runner-up is nearly as small, the answer is marked as unsure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_PIECE = 4000  # characters packed at a time


def plain(text: str | None) -> str:
    """Lower-case words between single spaces: marks, digits and layout say little about language."""
    return " ".join(_WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, the most frequent language first: it wins where a short text is a tie."""

    samples: dict[str, bytes]
    margin: float = 0.01

    def packers(self) -> dict[str, zstandard.ZstdCompressor]:
        found = {}
        for language, sample in self.samples.items():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            found[language] = zstandard.ZstdCompressor(
                level=3, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        return found

    def identify(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1) and ``sure``.

        ``und`` with score 0 for null and texts without a letter. The score is the
        share of the winner when every byte saved halves a language's odds.
        """
        model = self

        @F.pandas_udf("lang string, score double, sure boolean")
        def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            packers = model.packers()
            for texts in batches:
                yield pd.DataFrame([classify(t, packers, model.margin) for t in texts], columns=["lang", "score", "sure"])

        return identified(text)


def classify(text: str | None, packers: dict, margin: float) -> tuple[str, float, bool]:
    """The language, its score, and whether the runner-up is clearly larger."""
    body = plain(text)
    # Runs of word characters may be mere numerals such as ² and Ⅷ.
    if not packers or not any(map(str.isalpha, body)):
        return UNKNOWN, 0.0, False
    pieces = [f" {body[i : i + _PIECE]} ".encode() for i in range(0, len(body), _PIECE)]
    sizes = {language: sum(len(p.compress(x)) for x in pieces) for language, p in packers.items()}
    best, *others = sorted(sizes, key=sizes.get)
    score = 1 / sum(2.0 ** max(-60, sizes[best] - s) for s in sizes.values())
    return best, score, not others or sizes[others[0]] - sizes[best] > margin * sizes[best]


def _passage(text: str, characters: int) -> Column:
    """``characters`` of a text from a place that its hash chooses; all of a shorter text."""
    places = F.greatest(F.length(text) - characters + 1, F.lit(1))
    return F.substring(text, (F.pmod(F.xxhash64(text), places) + 1).cast("int"), F.lit(characters))


def fit_languages(
    documents: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 200, characters: int = 1000
) -> LanguageModel:
    """Dictionaries from ``per_language`` documents of each language, ``characters`` of each; null languages are left out."""
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    known = documents.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), _passage(text, characters).alias("text"), F.xxhash64(text).alias("draw")
    )
    chosen = materialize(known.withColumn("at", order).where(F.col("at") <= per_language))
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {r["lang"]: [] for r in frequent}
    for row in chosen.orderBy("lang", "at").collect():
        samples[row["lang"]].append(plain(row["text"]))
    return LanguageModel({language: " ".join(texts).encode() for language, texts in samples.items()})

"""Toxicity scores from a weighted finite-state grammar over clauses.

The lexicon reads the words of a clause and writes one symbol for each: an insult,
a threat, a target (the one spoken to or about), a negation, a verb of speech, or
anything else. Small weighted transducers over those symbols know one thing each:
after a negation, or a verb of speech, an insult or threat counts less, near a
target more. Composed, they are one machine that weighs a clause in a single pass;
a second one reads it backwards for targets that follow. A document is scored by
its matched clauses, not by single words.

Threats, targets, negations and verbs of speech are short lists. Insults differ
by language and fashion, so they are learned: word beginnings that labelled toxic
documents use far more often than clean ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.staging import materialize

THREATS = "kill hurt beat destroy burn shoot stab tuer frapper brûler töten schlagen verbrennen matar golpear quemar"
TARGETS = "you your yourself u he she they them tu toi vous ton votre du dich dein ihr euch tú te usted ustedes vosotros"
NEGATIONS = "not never isn't aren't wasn't don't nobody jamais nicht kein keine niemals nunca jamás"
SPEECH = "said says called wrote quoted reported claimed disait appelait écrivait sagte nannte schrieb dijo llamó escribió"
_SYMBOLS = {w: s for s, words in (("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("S", SPEECH)) for w in words.split()}


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state; gives the next state, the symbol passed on and a factor. State 0 begins."""

    steps: dict[tuple[int, str], tuple[int, str, float]]

    def weights(self, symbols: str) -> list[float]:
        """The factor given at each symbol."""
        state, found = 0, []
        for symbol in symbols:
            state, _, factor = self.steps[state, symbol]
            found.append(factor)
        return found

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one passes on, and their factors multiply."""
        numbers, steps, open_pairs = {(0, 0): 0}, {}, [(0, 0)]
        while open_pairs:
            a, b = pair = open_pairs.pop()
            for symbol in SYMBOLS:
                next_a, passed, first = self.steps[a, symbol]
                next_b, out, second = other.steps[b, passed]
                if (next_a, next_b) not in numbers:
                    numbers[next_a, next_b] = len(numbers)
                    open_pairs.append((next_a, next_b))
                steps[numbers[pair], symbol] = numbers[next_a, next_b], out, first * second
        return Transducer(steps)


def within(reach: int, cause: str, factor: float) -> Transducer:
    """Insults and threats up to ``reach`` words after ``cause`` get ``factor``; the state is how far it still reaches."""
    return Transducer({
        (left, symbol): (reach if symbol == cause else max(left - 1, 0), symbol, factor if left and symbol in "IT" else 1.0)
        for left in range(reach + 1)
        for symbol in SYMBOLS
    })


#: Insult, threat, target, negation, verb of speech, anything else.
SYMBOLS = "ITYNS."
#: "not an idiot", "he said that the idiot", "you are an idiot".
FORWARDS = within(3, "N", 0.4).then(within(7, "S", 0.5)).then(within(4, "Y", 1.3))
#: "idiot, you", "will hurt you".
BACKWARDS = within(3, "Y", 1.3)
FEATURES = ("strongest", "total", "density", "matches", "distinct")

_WORD = re.compile(r"[^\W\d_]+(?:'t\b)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_STEM_LENGTHS = range(3, 11)


def _folded(text: str | None) -> str:
    return (text or "").lower().replace("’", "'")


@dataclass
class Lexicon:
    """Insults as word beginnings, with how many toxic and clean documents used each."""

    stems: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    least: int = 3
    _seen: dict = field(default_factory=dict, repr=False)

    def weight(self, stem: str, without: int | None = None) -> float:
        """How much likelier toxic documents use it, as a logarithm; ``without`` one document of that label."""
        a, b = self.stems[stem]
        toxic, clean = self.toxic - (without == 1), self.clean - (without == 0)
        a, b = a - (without == 1), b - (without == 0)
        if a < self.least:
            return 0.0
        return max(0.0, math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1)))

    def read(self, word: str) -> tuple[str, str]:
        """The word's symbol, and its stem if it is an insult."""
        if word not in self._seen:
            if len(self._seen) > 200_000:
                self._seen.clear()
            found = [word[:n] for n in _STEM_LENGTHS if n <= len(word) and word[:n] in self.stems]
            self._seen[word] = ("I", max(found, key=self.weight)) if found else (_SYMBOLS.get(word, "."), "")
        return self._seen[word]


def clause_score(words: list[str], lexicon: Lexicon, without: int | None = None) -> tuple[float, set[str]]:
    """The weight of all insults and threats in one clause, and which insults they are."""
    read = [lexicon.read(w) for w in words]
    symbols = "".join(s for s, _ in read)
    score, stems = 0.0, set()
    if "I" not in symbols and not ("T" in symbols and "Y" in symbols):
        return score, stems
    factors = zip(FORWARDS.weights(symbols), reversed(BACKWARDS.weights(symbols[::-1])), strict=True)
    for (symbol, stem), (before, after) in zip(read, factors, strict=True):
        if symbol == "I":
            weight = lexicon.weight(stem, without)
            stems |= {stem} if weight else set()
        elif symbol == "T" and "Y" in symbols:
            weight = 1.0
        else:
            continue
        score += weight * before * after
    return score, stems


def features(text: str | None, lexicon: Lexicon, without: int | None = None) -> list[float]:
    """The document's values for :data:`FEATURES`, all 0 for an empty text."""
    text = _folded(text)
    words = _WORD.findall(text)
    if all(lexicon.read(w)[0] not in "IT" for w in words):
        return [0.0] * len(FEATURES)
    scored = [clause_score(_WORD.findall(c), lexicon, without) for c in _CLAUSE_END.split(text)]
    scores = [s for s, _ in scored if s]
    total = sum(scores)
    distinct = len(set().union(*(stems for _, stems in scored)))
    return [
        max(scores, default=0.0), math.log1p(total), math.log1p(1000 * total / (len(words) + 50)),
        math.log1p(len(scores)), math.log1p(distinct),
    ]


@dataclass
class ToxicityModel:
    """The lexicon, and how much each of :data:`FEATURES` counts."""

    lexicon: Lexicon
    coefficients: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """0 to 1, higher for likelier toxic texts; null and empty texts score as texts without a match."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                values = (features(t, model.lexicon) for t in texts)
                logits = [model.intercept + sum(c * x for c, x in zip(model.coefficients, v, strict=True)) for v in values]
                yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) for z in logits])

        return scored(text)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
    sample: int = 6000, stems: int = 20_000,
) -> ToxicityModel:
    """Learn insults and weights from at most ``sample`` labelled documents of either label.

    Sampled documents also count for those of their label left out, so that a score
    means the same whatever share of either label is sampled.
    ``stems`` bounds the lexicon, keeping the insults that most documents use.
    Without any toxic and clean document to learn from, every text scores alike.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(
        F.col(id).alias("_id"), F.col(label).cast("int").alias("label")
    ).distinct()
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("_id"), "_id").limit(sample) for v in (0, 1)]
    # At most 2 * sample ids and labels, so this table is safe to send to all tasks.
    chosen = F.broadcast(materialize(chosen[0].unionByName(chosen[1])))
    training = materialize(
        documents.select(F.col(id).alias("_id"), F.col(text).alias("text")).join(chosen, "_id").select("text", "label")
    )
    counts = {r[0]: r[1] for r in training.groupBy("label").count().collect()}
    labelled = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    lexicon = _learn_insults(training, counts.get(1, 0), counts.get(0, 0), stems)
    if not counts.get(1) or not counts.get(0):
        return ToxicityModel(lexicon, [0.0] * len(FEATURES), 0.0)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document's own label must not speak for the words it uses, or the weights would trust rare words.
        for batch in batches:
            rows = [features(t, lexicon, y) for t, y in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            columns = [pa.array([r[k] for r in rows], pa.float64()) for k in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], [*FEATURES, "label"])

    table = training.mapInArrow(featured, ", ".join(f"{f} double" for f in FEATURES) + ", label int")
    stands_for = [max(1.0, labelled[v] / sample) for v in (0, 1)]
    table = table.withColumn("weight", F.when(F.col("label") == 0, stands_for[0]).otherwise(stands_for[1]))
    table = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table))
    fitted = LogisticRegression(maxIter=50, regParam=0.002, weightCol="weight").fit(table)
    return ToxicityModel(lexicon, [float(c) for c in fitted.coefficients], float(fitted.intercept))


def _learn_insults(training: DataFrame, toxic: int, clean: int, most: int) -> Lexicon:
    """Word beginnings at least ten times as frequent in toxic documents as in clean ones."""

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(_WORD.findall(_folded(text)))
                found = list({w[:n] for w in words for n in _STEM_LENGTHS if n <= len(w)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["stem", "label"]
                )

    used = (
        training.mapInArrow(beginnings, "stem string, label int")
        .groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    telling = (F.col("toxic") + 0.5) / (toxic + 1) >= 10 * (F.col("clean") + 0.5) / (clean + 1)
    rows = used.where((F.col("toxic") >= 3) & telling).orderBy(F.desc("toxic"), "stem").limit(most).collect()
    return Lexicon({r["stem"]: (r["toxic"], r["clean"]) for r in rows}, toxic, clean)

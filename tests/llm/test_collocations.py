"""Mined phrases against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import collocations as module
from ledgerlake.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, f int, phrase string"


def plain(rows, top, least):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        replaced = {
            p[k : k + size] for p, a in found.items() for size in range(2, len(p)) for k in range(len(p) - size + 1)
            if 100 * a >= 80 * f[p[k : k + size]]
        }
        ranked = []
        for p in found.keys() - replaced:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows(seed=1, docs=300):
    draw = random.Random(seed)
    words = [f"w{k}é" for k in range(60)]
    fixed = [" ".join(draw.choices(words, k=draw.randrange(2, 6))) for _ in range(40)]
    rows = []
    for k in range(docs):
        parts = [draw.choice(fixed) if draw.random() < 0.5 else draw.choice(words[: 1 + k % 60]).upper() for _ in range(60)]
        text = "".join(p + draw.choice([" ", " ", "\t", " ", ", ", "\n", ". "]) for p in parts)
        rows.append((k, text, draw.choice(["xx", "xx", "yy", None]), 1, "p"))
    return rows + [(1, None, "xx", 1, "p"), (1, "", "zz", 1, "p"), (1, " ,, \t", "zz", 1, "p"), (2, "a a a a a a a a a", "zz", 1, "p")] + rows[:5] * 2


@pytest.mark.parametrize("top, least", [(2000, 30), (2, 5), (7, 2)])
def test_phrases_equal_plain_counting(spark, top, least):
    # With few wanted phrases the first rounds open only the best pairs.
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA), top=top, least=least).collect()
    assert sorted(map(tuple, got)) == plain(rows, top, least)


def test_texts_longer_than_a_window(spark, monkeypatch):
    monkeypatch.setattr(module, "_WINDOW", 64)
    text = ("one two three, " * 3 + "x " * 100 + ".") * 3
    joined = [bytes(part) for part in module._windows(module.pa.array([text, "end"], module.pa.large_string()))]
    assert b"".join(joined).decode() == text + "\nend" and len(joined) > 3
    assert all(part[-1:] in b",.\n" for part in joined[:-1])


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []

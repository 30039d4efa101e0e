"""The divergence audit against a direct computation over small documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from revscope.llm import source_divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def brute(rows, min_documents: int):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source in rows]
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in docs:
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    found = set()
    for lang in {d[0] for d in docs}:
        terms = [t for t, n in seen[lang].items() if n >= min_documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in terms), o) for o in groups if o != s)
            over = sorted((whole[t] - own[s][t], t.encode()) for t in terms if groups[s][t] and own[s][t] > whole[t])
            found |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)}
            found |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(over[:50], 1)}
    return found


@pytest.mark.parametrize("source_block, term_block", [(32, 4096), (3, 7)])
def test_divergence_matches_brute_force(spark, monkeypatch, source_block, term_block):
    monkeypatch.setattr(D, "MIN_DOCUMENTS", 4)
    monkeypatch.setattr(D, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(D, "TERM_BLOCK", term_block)
    rng = random.Random(3)
    words = [*(f"{a}{b}" for a in "abcdefg" for b in "uvwxyzé"), "Über", "UPPER", "ſ", "x1y"]
    rows = [
        (i, " ".join(rng.choices(words[rng.randrange(20) :], k=rng.randrange(40))), rng.choice(["en", "de", None]), rng.choice([*"pqrstuvw", None]))
        for i in range(300)
    ]
    rows += [(1, None, "xx", "a"), (2, "rare words only", "xx", "b"), (3, "", "yy", "a"), (None, None, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "t", "v") for r in rows], SCHEMA)
    found = D.source_divergence(docs).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(rows, 4)
    assert D.source_divergence(docs.limit(0)).count() == 0

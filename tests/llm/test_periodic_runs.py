"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import random

from revscope.llm.periodic_runs import find_periodic_runs, run_digests


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs, by trying every period and dropping those that a divisor explains."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                stretch = words[start : start + length]
                if not any(all(stretch[i] == stretch[i + q] for i in range(length - q)) for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abé") for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return "".join(w + rng.choice([" ", "\n", "  \t"]) for w in words)


def test_runs_match_brute_force(documents):
    rng = random.Random(1)
    texts = [periodic_text(rng) for _ in range(400)]
    texts += [None, "", " \n", "x", "a " * 5000, "one two three four " * 700 + "end", " ".join(map(str, range(30000)))]
    found = {r.doc_id: r for r in find_periodic_runs(documents(list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) < 1000:
            expected = brute_runs(words)
        else:
            expected = {"a": [(0, 5000, 1)], "one": [(0, 2800, 4)]}.get(words[0], [])
        assert [tuple(r) for r in found[i].runs] == expected, text
        assert found[i].collapsed == collapse(words, expected)


def test_digest_takes_the_longest_run_and_keeps_repeated_rows(documents):
    text = "x y x y x y x y z a a a a a a a a"
    rows = run_digests(find_periodic_runs(documents([(1, text), (1, text), (None, None)]))).collect()
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (1, 2, 0, 8, 2, 4000), (1, 2, 0, 8, 2, 4000), (None, 0, None, None, None, None)
    ]
    assert run_digests(find_periodic_runs(documents([]))).count() == 0

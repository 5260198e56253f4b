import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import source_divergence as sd

SCHEMA = "lang string, source string, text string, term string, n int"


def by_hand(rows, top):
    """The same report from plain loops over every term and pair of sources."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        every = Counter()
        for s in sources:
            every.update(counts[lang, s])

        def p(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: p(counts[lang, s]) for s in sources}
        q = p(every)
        for s in sources:
            pairs = [(-sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((share[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def corpus(sources, seed=3):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "été", "漢字", "x" * 30, "don't", "a-b", "Ärger", "ÄRGER", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    rows = []
    for i in range(150):
        size = int(rng.integers(0, 60))
        picked = (rng.zipf(1.3, size) + int(rng.integers(0, 5))) % len(words)
        rows.append((("en", "de", None)[i % 3], f"s{rng.integers(sources)}", " ".join(words[j] for j in picked) + "the " * (300 * (i % 40 == 0)), "x", 1))
    return rows + [("en", None, "the été été", "x", 1), ("en", "quiet", None, "x", 1), ("fr", "a", "only here", "x", 1), ("fr", "b", "", "x", 1), ("xx", "alone", "a a a", "x", 1), rows[0]]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_loops_over_all_terms_and_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:  # several chunks of sources and blocks of terms
        monkeypatch.setattr(sd, "BLOCK_SOURCES", 3)
        monkeypatch.setattr(sd, "BLOCK_TERMS", 40)
    rows = corpus(8)
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=25)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 25)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts():
    assert sd.shares(np.array([10**15]), 10**16, 10**6).tolist() == [1 + 10**9 * (10**15 + 1) // (10**16 + 10**6)]

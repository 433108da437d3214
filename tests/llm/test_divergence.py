"""Word use by source against plain Python, and the perfect hashes beneath it, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dutyframe.llm import divergence
from dutyframe.llm.divergence import recount, smoothed_share, source_divergence, term_shards
from dutyframe.llm.perfect_hash import build

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top):
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(fold(text))
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        own = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}
        share = lambda c, t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))
        for s, c in own.items():
            pairs = [(o, sum(abs(share(c, t) - share(d, t)) for t in kept)) for o, d in own.items() if o != s]
            terms = [(t, share(c, t) - share(whole, t)) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1) if part == "pair" or k <= top]
    return sorted(out)


def made_up_rows(n=400):
    draw = random.Random(5)
    words = [a + b for a in ("ka", "Lo", "é", "ß", "東", "𝄞", "mi") for b in ("n", "RO", "ü", "", "zz")]
    rows = [(draw.choice(["", " ", "\x00", "1"]).join(draw.choices(words, k=draw.randint(0, 9))) + " - " + " ".join(draw.choices(words[:9], k=9)),
             draw.choice(["x", "x", "y"]), f"s{draw.randint(0, 4)}") for _ in range(n)]
    return rows + [(None, "x", "silent"), ("", None, None), ("solo", None, "a"), ("solo", None, "b"), ("KAN " * 5000, "y", "long"), ("123 _", "x", "s0")] + [rows[0]] * 90


@pytest.mark.parametrize(("min_docs", "top"), [(30, 50), (1, 3)])
def test_audit_equals_plain_python(spark, min_docs, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, value int, term string").repartition(6)
    got = source_divergence(docs, min_docs=min_docs, top=top).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, min_docs, top)


def test_vocabulary_is_counted_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 4)
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string, source string").na.fill("")
    shards = term_shards(divergence.frequent_terms(docs, 5))
    assert shards.count() > 5
    once, often = recount(docs, shards), recount(docs, shards, table_bytes=200, counter_bytes=100)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, often.collect()))


def test_every_key_has_a_slot_of_its_own():
    for n in (1, 2, 3, 50, 3000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
        assert sorted(build(keys)[1]) == list(range(n))
    assert build(np.array([7, 7], np.uint64)) is None


def test_shares_are_exact():
    counts = np.array([0, 1, 10**14, 12345678901234], np.int64)
    assert smoothed_share(counts, 3 * 10**14, 7).tolist() == [1 + 10**9 * (int(c) + 5) // (3 * 10**14 + 35) for c in counts]


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
    few = source_divergence(spark.createDataFrame([("a b", "x", "p"), ("c", "x", "q")], "text string, lang string, source string")).collect()
    assert {(r.source, r.item, r.value, r["rank"]) for r in few} == {("p", "q", 0, 1), ("q", "p", 0, 1)}

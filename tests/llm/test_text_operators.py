"""Operators that read texts, against plain Python versions on made-up rows."""

import base64
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from dutyframe.llm.byte_bpe import PATTERN, BytePairEncoding, decode_tokens, encode_texts
from dutyframe.llm.decontaminate import MASKS, contaminated
from dutyframe.llm.jobs import vocabulary
from dutyframe.llm.ngram_join import jaccard_components
from dutyframe.llm.secrets import evidence, find_secrets, fit_secret_model, infer_alphabet, randomness, redact_secrets
from dutyframe.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, note string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(["ta", "ri", "mo", "ne", "su", "la"], k=rng.randint(1, 4))) for _ in range(n)]


def components_by_pairs(docs: dict[int, str | None], size: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in docs}


@pytest.mark.parametrize(("most", "size", "percent"), [(2000, 4, 85), (16, 4, 85), (2000, 5, 80)])
def test_near_copies_match_all_pairs(spark, most, size, percent):
    """Chains of edits around the threshold, copies, short and blank texts; a small ``most`` splits the groups."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "one two three", "one two three four five", "É a b c d", "é a b c d"]
    for _ in range(6):
        base = prose(rng, rng.choice([12, 40, 150]))
        for edits in [0, 0, *[rng.randint(1, 6) for _ in range(22)]]:
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"]) * rng.randint(1, 9)
            texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    for n in range(5, 14):  # short texts, and the same with one more word at an end
        words = [f"{w}{n}" for w in prose(rng, n)]
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(["more", *words])]
    docs = dict(enumerate(texts))
    got = jaccard_components(spark.createDataFrame([(i, t, "n") for i, t in docs.items()], DOCS), size=size, percent=percent, most=most).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == components_by_pairs(docs, size, percent)


def test_join_of_an_empty_table_and_of_repeated_rows(spark):
    assert jaccard_components(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, "a b c d e", "y"), (None, "a b c d e", "z")]
    assert sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, DOCS)).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_passages_are_found_with_some_words_replaced(spark):
    rng = random.Random(1)
    item = prose(rng, 40)
    changed = [w if k % 7 else "changed" for k, w in enumerate(item)]
    docs = [(1, " ".join(prose(rng, 50) + item + prose(rng, 30)), ""), (2, ", ".join(w.upper() for w in changed), ""), (3, " ".join(item[:10]), ""),
            (4, " ".join(prose(rng, 400)), ""), (5, None, ""), (6, "", ""), (None, " ".join(item), "")]
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in contaminated(spark.createDataFrame(docs, DOCS), items).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    start, length, equal = got[1, 7]
    assert start <= 50 and length >= 40 and equal >= 40
    assert got[2, 7][2] == 34
    assert contaminated(spark.createDataFrame([], DOCS), items).count() == 0
    assert contaminated(spark.createDataFrame(docs, DOCS), items.limit(0)).count() == 0


def test_short_passages_are_found_with_words_replaced_at_both_ends(spark):
    """The passages and the words put into them are made up for the test."""
    rng, docs, items, want = random.Random(8), [], [], {}
    for n in range(12, 26):
        item = [f"{w}{n}" for w in prose(rng, n)]
        items.append((n, " ".join(item)))
        for k, places in enumerate([[0], [n - 1], [0, n - 1], [1, n - 2], [*range(n // 10), *range(n - n // 10, n)], rng.sample(range(n), n // 5)]):
            changed = ["other" if i in places else w for i, w in enumerate(item)]
            docs.append((100 * n + k, " ".join([*["before"] * 30, *changed, *["after"] * 30]), ""))
            want[100 * n + k] = n
        docs.append((100 * n + 50, " ".join(["before"] * 30 + item[: n // 2] + ["after"] * 30), ""))
        if n // 2 >= 10:
            want[100 * n + 50] = n
    got = {r[0]: tuple(r[1:]) for r in contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {i: r[0] for i, r in got.items()} == want
    assert all(length >= 12 and 100 * equal >= 80 * length for _, _, length, equal in got.values())
    assert got[1202][1:] == (30, 12, 10)


def test_passages_after_a_stray_phrase_near_the_beginning_of_a_text(spark):
    rng = random.Random(9)
    first, second = ([f"{w}{k}" for w in prose(rng, 25)] for k in (1, 2))
    docs = spark.createDataFrame([(1, " ".join([*first[:6], *["between"] * 50, *first, *second]), "")], DOCS)
    items = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "item_id long, text string")
    assert sorted(map(tuple, contaminated(docs, items).collect())) == [(1, 1, 56, 25, 25), (1, 2, 81, 25, 25)]


def longest_overlap(words: list[str], item: list[str], least: int = 12, percent: int = 80) -> tuple[int, int] | None:
    """Length and equal words of the best run over all ways to lay ``item`` on ``words``."""
    found = []
    for shift in range(1 - len(item), len(words)):
        low, high = max(0, shift), min(len(words), shift + len(item))
        equal = [words[i] == item[i - shift] for i in range(low, high)]
        for i in range(len(equal)):
            for n in range(min(least, len(item)), len(equal) - i + 1):
                same = sum(equal[i : i + n])
                if 100 * same >= percent * n:
                    found.append((n, same))
    return max(found, default=None)


def test_overlaps_equal_those_of_all_alignments(spark):
    rng = random.Random(12)
    items = {i: prose(rng, rng.choice([6, 9, 14, 30, 45])) for i in range(12)}
    docs = {}
    for d in range(60):
        words = prose(rng, rng.randint(0, 20))
        for i in rng.sample(range(12), rng.randint(0, 3)):
            low = rng.randint(0, len(items[i]) // 3)
            words += [w if rng.random() > 0.12 else "other" for w in items[i][low : len(items[i]) - rng.randint(0, 5)]] + prose(rng, rng.randint(0, 9))
        docs[d] = words
    want = {(d, i): best for d, words in docs.items() for i, item in items.items() if (best := longest_overlap(words, item))}
    rows = [(d, " ".join(words), None) for d, words in docs.items()]
    got = contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r[0], r[1]): (r[3], r[4]) for r in got.collect()} == want
    assert len(want) > 40


def test_a_long_passage_with_a_replaced_middle_is_one_overlap(spark):
    rng = random.Random(13)
    item = [f"{w}{i}" for i, w in enumerate(prose(rng, 400))]
    text = " ".join(["before"] * 7 + item[:195] + ["other"] * 10 + item[205:] + ["after"] * 5)
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in contaminated(spark.createDataFrame([(1, text, None)], DOCS), items).collect()] == [(1, 1, 7, 400, 390)]


@pytest.mark.parametrize(("n", "replaced"), [(6, 1), (7, 1), (8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (15, 3), (20, 4)])
def test_a_seed_stays_intact_wherever_words_are_replaced(n, replaced):
    kept = [{at + k for k, c in enumerate(mask) if c == "1"} for mask in MASKS for at in range(n - len(mask) + 1)]
    assert all(any(seed.isdisjoint(places) for seed in kept) for places in combinations(range(n), replaced))


def test_toxicity_on_held_out_rows(spark):
    """The insults are made up."""
    rng, rows = random.Random(2), []
    for i in range(900):
        toxic = i % 4 == 0
        rows.append((i, " ".join(rng.sample(prose(rng, 60) + (["zorb", "Glimp", "zorb"] if toxic else []), 60 if not toxic else 63)), "", float(toxic)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(1000, None, ""), (1001, "", "")], DOCS)
    labels = spark.createDataFrame([(r[0], int(r[3])) for r in rows] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id < 600"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs.withColumn("toxicity", F.lit("old")), model).collect()}
    assert all((scores[r[0]] >= 0.5) == (r[3] == 1) for r in rows if r[0] >= 600)
    assert scores[1000] == scores[1001] < 0.5
    nothing = fit_toxicity(docs, labels.limit(0))
    assert all(r.toxicity < 0.5 for r in score_toxicity(docs, nothing).collect())


def test_secrets_by_format_and_by_randomness(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    key = base64.b64encode(rng.randbytes(33)).decode()
    texts = [f"é {key} end", 'Password = "abcdef012345"', "token: short secret=abc.def-ghi_jkl", "AKIA0123456789ABCD AKIA0123", "0123456789abcdef 0123456789abcde", None, "",
             "an-ordinary-but-very-long-hyphenated-word " * 3, "12345678901234567890123", "ſecret=abcdefghijklmnop"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)] + [(100 + i, " ".join(prose(rng, 200)), "") for i in range(20)], DOCS)
    model = fit_secret_model(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs, model).collect()}
    assert found[0] == [("random", 2, 46)] and found[1] == [("assign", 0, 24)] and found[2] == [("assign", 13, 35)]
    assert found[3] == [("access", 0, 18)] and found[4] == [("hex", 0, 16)]
    assert found[8] == [("hex", 0, 23)] and not any(found[i] for i in found if i > 4 and i != 8)
    clean = {r.doc_id: r for r in redact_secrets(docs, model).collect()}
    assert clean[0].text == "é [secret] end" and clean[0].note == "n"
    assert all(clean[i].text == t for i, t in enumerate(texts) if i > 4 and i != 8)
    assert fit_secret_model(docs.limit(0)).least == {}


def test_random_keys_beside_names_and_in_paths(spark):
    """All keys here are made up for the test."""
    rng = random.Random(10)
    plain, padded = "".join(rng.choices("ABCDEFGHabcdefghijkmnpqrstuvwxyz0123456789", k=40)), base64.b64encode(rng.randbytes(31)).decode()
    dashed = base64.urlsafe_b64encode(rng.randbytes(33)).decode()
    around = [("AWS_KEY=", padded, ""), ("https://site.example/get?sig=", plain, "&page=2"), ("A_LONG_NAME_OF_A_SETTING=", plain, "\n"),
              ("https://site.example/all-files/of_users/", plain, "/my-first-page"), ("see/the_other/", dashed, "/page"), ("auth=", padded, " ok")]
    docs = spark.createDataFrame([(i, "".join(t), "") for i, t in enumerate(around)] + [(100 + i, " ".join(prose(rng, 200)), "") for i in range(20)], DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs, fit_secret_model(docs)).collect()}
    assert [found[i] for i in range(len(around))] == [[("random", len(a), len(a + key))] for a, key, _ in around]
    assert not any(found[i] for i in found if i >= 100)


def test_randomness_battery():
    rng = random.Random(4)
    rejected = sum(min(randomness("".join(rng.choices("0123456789abcdef", k=64)), "0123456789abcdef")) < 0.001 for _ in range(500))
    assert rejected <= 8
    assert min(randomness("0123456789abcdef" * 4, "0123456789abcdef")) < 0.001
    assert infer_alphabet("20240101120000000000") is None and infer_alphabet("deadbeef0") == "0123456789abcdef"
    assert evidence("a" * 30, np.full(256, -6.0)) is None


@pytest.fixture(scope="module")
def encoding(spark):
    return vocabulary(spark, os.environ["TOKENIZER_DIR"])


def test_token_ids_equal_those_of_the_library(spark, encoding):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoding.ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["", None, " ", "\n\n  x", "it's we'll don't", "<|endoftext|>", "a\x1cb \x85\xa0c​d", "数学と物理 🙂🙂🏽", "a" * 3000, "ab" * 700 + "é" * 400, "\0\0"]
    texts += ["".join(rng.choices("abcdeé 1.'\n\tZß漢", k=rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], DOCS).withColumn("tokens", F.lit("old"))
    for r in decode_tokens(encode_texts(docs, encoding), encoding).collect():
        text = texts[r.doc_id] or ""
        assert r.tokens == own.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_merge_order_when_a_new_pair_has_a_lower_rank():
    """A made-up vocabulary in which a merge opens up one that ranks before it."""
    ranks = {bytes([b]): 300 + b for b in b"abc"} | {b"abab": 0, b"ab": 5, b"ba": 3, b"bab": 7, b"aba": 4}
    small, library = BytePairEncoding(ranks, "(?s).+"), tiktoken.Encoding("own", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 24)))
        want = library.encode_ordinary(text)
        assert small.encode([text])[0].tolist() == want and small.merge_long(text.encode()).tolist() == want or text.encode() in ranks

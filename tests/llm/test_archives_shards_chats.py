"""Archives, shards, fingerprints, chats and site quality on made-up rows."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dutyframe.llm.chat_snapshots import format_chats
from dutyframe.llm.shard_shuffle import communication_matrix, shuffle_into_shards
from dutyframe.llm.site_quality import score_quality
from dutyframe.llm.spotsigs import alike_fingerprints, compare_texts, fingerprint_text, likeness, signatures
from dutyframe.llm.warc_zstd import parse_record, read_archive, read_archives, record, write_archives


def test_archives_give_back_every_page(spark, tmp_path):
    body = b"<p>" + b"same " * 40
    pages = [(1, "http://a/ b\n", b"\x00\xff" * 99), (5, None, body), (3, "http://c", body), (9, "http://d", body), (4, "u", None), (6, "u", b""), (7, "u", b"short"), (8, "u", b"short"), (None, "u", b"x")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary"), str(tmp_path / "archives"), archive_bytes=300)
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert set(got) == {1, 3, 4, 5, 6, 7, 8, 9}
    for page, _, payload in pages[:-1]:
        payload, r = payload or b"", got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page in (5, 9) else ("response", None))
        assert r.payload == (None if page in (5, 9) else payload)


def test_rows_that_repeat_an_id_keep_their_own_payloads(spark, tmp_path):
    body, other = b"<p>" + b"same " * 40, b"<p>" + b"other " * 40
    pages = [(1, "u", body), (2, "u", body), (2, "u", body), (2, "u", other), (3, "u", other)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary"), str(tmp_path / "archives"))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest) for r in read_archives(spark, str(tmp_path / "archives")).collect()]
    a, b = hashlib.sha256(body).hexdigest(), hashlib.sha256(other).hexdigest()
    assert sorted(got, key=str) == sorted([(1, "response", None, a), (2, "revisit", 1, a), (2, "revisit", 1, a), (2, "response", None, b), (3, "revisit", 2, b)], key=str)


def test_archives_of_an_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, payload binary"), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).count() == 0


def test_damaged_records_and_archives_are_refused():
    """The records are corrupted on purpose."""
    good = record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert parse_record(good)["payload"] == b"body"
    for bad in (good[:-1], good.replace(b"body", b"boby"), good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            parse_record(bad)
    with pytest.raises(ValueError):
        list(read_archive(b"not a frame"))


def test_shards_have_exact_sizes_and_a_uniform_order(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "'old' AS shard")
    got = shuffle_into_shards(rows, 8, seed=1, part_rows=20).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert sorted(r.doc_id for r in got) == list(range(1003))
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {125, 126}
    assert abs(np.corrcoef([r.doc_id for r in got], [r.shard * 126 + r.slot for r in got])[0, 1]) < 0.12
    assert shuffle_into_shards(rows.limit(0), 8).count() == 0


def test_communication_matrix_has_both_sums():
    sent, received = np.array([5, 0, 7, 20]), np.array([10, 11, 11])
    draws = np.array([communication_matrix(sent, received, seed) for seed in range(400)])
    assert (draws.sum(2) == sent).all() and (draws.sum(1) == received).all()
    assert np.abs(draws.mean(0) - np.outer(sent, received) / 32).max() < 0.3


def test_fingerprints(spark):
    texts = pa.array(["the cat sat on the mat", "The cat, sat on the MAT", "", None, "word", "!!", "a b"])
    own = signatures(texts)
    assert own[0].tolist() == own[1].tolist() and not len(own[2]) and not len(own[3]) and len(own[4]) == len(own[5]) == 1
    assert likeness(np.array([1, 2, 3]), np.array([2, 3, 4])) == 0.5 and likeness(np.array([1]), np.arange(1, 9), percent=50) == 0.0
    rows = spark.createDataFrame([(1, "the red house is big", "the red house is small", "old")], "id long, text string, other string, near string")
    r = compare_texts(rows, "text", {"other": "near"}).first()
    assert r.id == 1 and 0 <= r.near < 1 and r.text_print != r.other_print


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_alike_fingerprints_equal_all_pairs(spark, percent):
    """Sets of 1 to 80 signatures around the threshold, with repeated rows and one signature that most have."""
    rng = np.random.default_rng(3)
    sets = [np.array([7], np.uint32)]
    for _ in range(40):
        base = rng.choice(5000, rng.choice([2, 5, 20, 80]), replace=False)
        for _ in range(6):
            cut = base[rng.random(len(base)) > 0.1]
            sets.append(np.unique(np.append(cut, [7, *rng.choice(5000, rng.integers(0, 3))])).astype(np.uint32))
    prints = {fingerprint_text(s): s for s in sets}
    rows = [(p,) for p in [*prints, *prints, "", None]]
    want = {(a, b): len(np.intersect1d(prints[a], prints[b])) / len(np.union1d(prints[a], prints[b])) for a, b in combinations(sorted(prints), 2)}
    want = {pair: near for pair, near in want.items() if near >= percent / 100 - 1e-12}
    got = alike_fingerprints(spark.createDataFrame(rows, "print string"), "print", percent).collect()
    assert {(r.a, r.b): r.likeness for r in got} == want and len(got) == len(want)
    assert len(want) > 60 or percent == 100


def test_few_anchors_still_give_several_chains():
    words = [f"word{i}" for i in range(40)]
    plain, edited, repeated = signatures(pa.array([" ".join(words), " ".join(words[:30] + ["new"] * 10), "again " * 50]))
    assert likeness(plain, edited) > 0.5
    assert len(repeated) == 4  # three, two, one or no words follow


def test_no_fingerprints_give_no_pairs(spark):
    assert alike_fingerprints(spark.createDataFrame([], "print string"), "print").count() == 0


def test_snapshots_of_a_conversation_collapse(spark):
    """The chat turns are made up."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]
    rows = [(conv, k, *t) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for k, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (6, 3, None, "hi"), (None, 0, "user", "hi")]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {c: r.n_turns for c, r in got.items()} == {2: 4, 5: 2, 6: 1}
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"


def test_site_rates_shrink_towards_the_corpus(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        host = "bad" if i % 3 == 0 else "good"
        good = rng.random() < (0.1 if host == "bad" else 0.95)
        rows.append((i, " ".join(rng.choice(["river", "stone", "cloud", "meadow"]) + "aeiou"[k % 5] for k in range(40)) if good else "$$ || ## " * 20, host, "p"))
        if i % 2:
            labels.append((i, int(good)))
    rows += [(1000, None, None, None), (1001, rows[1][1], "rare", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    got = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), "host", "path").collect()}
    assert all(got[i].keep == (not rows[i][1].startswith("$$")) for i in range(600))
    assert got[0].host_rate < got[1001].host_rate < got[1].host_rate and 1000 in got

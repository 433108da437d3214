"""Queries over the given tables against plain Python over the same rows."""

import os
import re
from html import unescape

import numpy as np
import pytest

from dutyframe.llm import jobs
from dutyframe.sources.tables import read_table

from .test_divergence import plain_divergence


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_source_divergence_of_all_documents(spark, root):
    rows = [tuple(r) for r in read_table(spark, root, "documents", ["text", "lang", "source"]).collect()]
    got = jobs.divergence_audit(spark, root).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, 30, 50)


def test_articles_of_all_pages(spark, root):
    """The given pages mark their article, so its text can be cut out directly."""
    def article(html):
        found = re.search(r"<article>(.*?)</article>", html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", found[1]) if found else []
        return "\n".join(t for t in (" ".join(unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in blocks) if t)

    pages = {r.page_id: (r.url, article(r.html)) for r in read_table(spark, root, "pages").collect()}
    got = jobs.page_articles(spark, root).collect()
    assert len(got) == len(pages) and {r.page_id: (r.url, r.text) for r in got} == pages
    assert all(r.n_chars == len(r.text) for r in got)


def test_embeddings_are_whitened(spark, root):
    rows = jobs.whitened_embeddings(spark, root).collect()
    ids = sorted({r.vec_id for r in rows})
    vectors = {r.vec_id: r.embedding for r in read_table(spark, root, "embeddings").collect() if r.embedding is not None}
    assert ids == sorted(i for i, v in vectors.items() if None not in v and np.isfinite(v).all())
    white = np.zeros((len(ids), 8))
    for r in rows:
        white[ids.index(r.vec_id), r.component - 1] = r.whitened
    assert np.abs(white.T @ white / len(ids) - np.eye(8)).max() < 1e-9
    x = np.array([np.floor(np.array(vectors[i], float) * 1024).astype(np.int64) + 100_000 for i in ids])
    deviation = ((len(ids) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.deviation) for r in rows} == set(zip(ids, deviation.tolist()))

"""Queries over the document tables: ``(spark, root) -> DataFrame``, root holding ``<name>.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.llm.byte_bpe import BytePairEncoding, decode_tokens, encode_texts, load_ranks
from dutyframe.llm.chat_snapshots import format_chats
from dutyframe.llm.decontaminate import contaminated
from dutyframe.llm.divergence import source_divergence
from dutyframe.llm.ngram_join import jaccard_components
from dutyframe.llm.page_wrappers import extract_articles
from dutyframe.llm.secrets import find_secrets, fit_secret_model
from dutyframe.llm.shard_shuffle import shuffle_into_shards
from dutyframe.llm.site_quality import score_quality
from dutyframe.llm.toxicity import fit_toxicity, score_toxicity
from dutyframe.llm.warc_zstd import read_archives, write_archives
from dutyframe.llm.whitening import whiten
from dutyframe.session import shared_dir
from dutyframe.sources.tables import read_table


def vocabulary(spark: SparkSession, folder: str | None = None) -> BytePairEncoding:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return BytePairEncoding(load_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest, marked held_out, can judge it."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs, labels = read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "toxic"])
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(fold != 0)), column="score", returned=["doc_id"])
    return scores.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85 % of their four-word n-grams, directly or through others, under one component id."""
    return jaccard_components(read_table(spark, root, "documents", ["doc_id", "text"]), size=4, percent=85)


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, also with some words replaced, with the item and the place."""
    return contaminated(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of secrets in every document, with counts by known format and a digest of those."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = find_secrets(docs, fit_secret_model(docs), returned=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    encoding = vocabulary(spark)
    tokens = encode_texts(read_table(spark, root, "documents", ["doc_id", "text"]), encoding, returned=["doc_id"])
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return decode_tokens(tokens, encoding).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, as one training text."""
    return format_chats(read_table(spark, root, "conversations"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as compressed web archives into the shared folder, and list the records read back."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without what its site puts around it."""
    return extract_articles(read_table(spark, root, "pages", ["page_id", "url", "html"]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from its text and from what is known of its source and of that source's language section."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source", "lang"])
    return score_quality(docs, read_table(spark, root, "labels", ["doc_id", "quality"]), host="source", path="lang")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the eight strongest principal components, whitened, in long form."""
    found = whiten(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are in word use, and the terms that set each source apart."""
    return source_divergence(read_table(spark, root, "documents", ["text", "lang", "source"]), min_docs=30, top=50)

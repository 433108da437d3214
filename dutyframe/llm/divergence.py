"""How the word use of each source differs from that of its language and of the other sources.

A first pass finds the terms that enough documents of a language hold.  Minimal perfect
hashes of these terms are broadcast in shards, and a second pass over the texts only adds to
dense counters, one for each source and term.  Sources are then compared shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyframe.llm.perfect_hash import TermTable, build, byte_values, shard_of
from dutyframe.llm.text_arrays import LETTERS, blocks, column_bytes, span_hashes, word_owners, word_spans
from dutyframe.session import durable

UNIT = 1_000_000_000
PRIOR = 5
#: Terms in a shard, on average.
SHARD_TERMS = 2048
#: Characters that are no letters: the ASCII range but for A-Z and a-z.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_SHARD = "lang string, shard int, shards int, terms array<string>, displacements binary"
_COUNTS = "lang string, source string, shard int, counts binary, total long"
_PARTS = "source string, part string, item string, value long"


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Rows (lang, term) of all terms that at least ``min_docs`` documents of the language hold."""
    words = F.array_distinct(F.split(F.translate("text", UPPER, LOWER), BREAKS))
    return docs.select("lang", F.explode(words).alias("term")).where("term <> ''").groupBy("lang", "term").count().where(F.col("count") >= min_docs).drop("count")


def _hashed(terms: pa.Array, values: np.ndarray) -> np.ndarray:
    raw, bounds = column_bytes(terms)
    return span_hashes(raw, bounds[:-1], bounds[1:], values)


def term_shards(vocabulary: DataFrame, seed: int = 0) -> DataFrame:
    """One row for each shard of each language: its terms in slot order and the displacements that lead there."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shard = shard_of(_hashed(b["term"], values), b["shards"].to_numpy())
            yield pa.RecordBatch.from_arrays([b["lang"], b["term"], b["shards"], pa.array(shard, pa.int32())], names=["lang", "term", "shards", "shard"])

    def hashed(table: pa.Table) -> pa.Table:
        terms = table["term"].combine_chunks()
        found = build(_hashed(terms, values))
        row = {"lang": table["lang"][0], "shard": table["shard"][0], "shards": table["shards"][0], "terms": None, "displacements": None}
        if found:
            row |= {"terms": terms.take(pa.array(np.argsort(found[1]))).to_pylist(), "displacements": found[0].tobytes()}
        return pa.Table.from_pylist([{k: v.as_py() if isinstance(v, pa.Scalar) else v for k, v in row.items()}], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("shards", pa.int32()), ("terms", pa.list_(pa.string())), ("displacements", pa.binary())])
    sizes = vocabulary.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    sized = vocabulary.join(sizes, "lang").select("lang", "term", "shards")
    while True:
        values = byte_values(seed)
        shards = durable(sized.mapInArrow(dealt, "lang string, term string, shards int, shard int").groupBy("lang", "shard").applyInArrow(hashed, _SHARD))
        if shards.where("displacements is null").isEmpty():
            return shards.withColumn("seed", F.lit(seed))
        seed += 1  # two terms have the same 64-bit hash: hash all anew


def _table(rows: list, languages: dict[str, int], shards: dict[str, int], seed: int) -> TermTable:
    """The shards among ``rows`` as arrays; all others of the same languages count as not held."""
    number = np.array([shards[lang] for lang in languages], np.int64)
    first = np.cumsum(number) - number
    held = {int(first[languages[r["lang"]]]) + r["shard"]: r for r in rows}
    ordered = [held[k] for k in sorted(held)]
    sizes = np.zeros(number.sum(), np.int64)
    sizes[sorted(held)] = [len(r["terms"]) for r in ordered]
    terms = [t.encode() for r in ordered for t in r["terms"]]
    return TermTable(first, number, sizes, np.concatenate([np.frombuffer(r["displacements"], np.uint32) for r in ordered]),
                     np.frombuffer(b"".join(terms), np.uint8), np.cumsum([len(t) for t in terms]), byte_values(seed))


def recount(docs: DataFrame, shards: DataFrame, table_bytes: int = 128 << 20, counter_bytes: int = 64 << 20) -> DataFrame:
    """Rows (lang, source, shard, counts, total): occurrences of each stored term, in slot order.

    At most ``table_bytes`` of terms are broadcast at once; a larger vocabulary is
    counted in several passes.  A task hands on its counters when they reach ``counter_bytes``.
    """
    spark, passes = docs.sparkSession, []
    sizes = shards.select("lang", "shard", "shards", "seed", (F.length(F.array_join("terms", "")) * 4 + F.size("terms") * 16).alias("bytes")).orderBy("lang", "shard").collect()
    number, languages = {r["lang"]: r["shards"] for r in sizes}, {}
    for r in sizes:
        languages.setdefault(r["lang"], len(languages))
    groups, left = [], 0
    for r in sizes:
        if r["bytes"] > left:
            groups.append([])
            left = table_bytes
        groups[-1].append((r["lang"], r["shard"]))
        left -= r["bytes"]

    def counter(shared):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, known, counts = shared.value, {}, []
            last = table.first_shard + table.shards
            names = list(languages)

            def full() -> Iterator[pa.RecordBatch]:
                for (lang, source), row in known.items():
                    k = languages[lang]
                    for shard in range(table.first_shard[k], last[k]):
                        part = counts[row][table.first_slot[shard] - table.first_slot[table.first_shard[k]] :][: table.sizes[shard]]
                        if part.any():
                            yield pa.RecordBatch.from_pydict({"lang": [names[k]], "source": [source], "shard": pa.array([shard - table.first_shard[k]], pa.int32()),
                                                              "counts": [part.tobytes()], "total": [int(part.sum())]})
                known.clear(), counts.clear()

            for block in blocks(batches, "text"):
                raw, bounds = column_bytes(block["text"])
                if not len(raw):
                    continue
                langs, rows = np.zeros(block.num_rows, np.int64), np.zeros(block.num_rows, np.int64)
                for i, pair in enumerate(zip(block["lang"].to_pylist(), block["source"].to_pylist())):
                    langs[i] = k = languages[pair[0]]
                    if pair not in known:
                        known[pair] = len(counts)
                        counts.append(np.zeros(table.first_slot[last[k]] - table.first_slot[table.first_shard[k]], np.int64))
                    rows[i] = known[pair]
                starts, ends = word_spans(raw, bounds, LETTERS)
                owner = word_owners(np.searchsorted(starts, bounds))
                words, slots = table.slots(raw, starts, ends, langs[owner])
                slots = slots - table.first_slot[table.first_shard[langs[owner[words]]]]
                group = rows[owner[words]]
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(len(counts) + 1))
                for row in np.unique(group):
                    np.add.at(counts[row], slots[order[cuts[row] : cuts[row + 1]]], 1)
                if sum(c.nbytes for c in counts) > counter_bytes:
                    yield from full()
            yield from full()
        return work

    texts = docs.where(F.col("lang").isin(list(languages))).select("lang", "source", "text")
    for group in groups:
        wanted = spark.createDataFrame(group, "lang string, shard int")
        rows = shards.join(F.broadcast(wanted), ["lang", "shard"]).collect()
        shared = spark.sparkContext.broadcast(_table(rows, languages, number, sizes[0]["seed"]))
        passes.append(durable(texts.mapInArrow(counter(shared), _COUNTS)))
        shared.unpersist()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, first = 0, None
        for b in batches:
            first = first or b.slice(0, 1)
            counts = counts + sum(np.frombuffer(c.as_buffer(), np.int64) for c in b["counts"])
        yield pa.RecordBatch.from_arrays([first["lang"], first["source"], first["shard"], pa.array([counts.tobytes()]), pa.array([int(counts.sum())])],
                                         names=["lang", "source", "shard", "counts", "total"])

    union = passes[0]
    for more in passes[1:]:
        union = union.unionByName(more)
    return durable(union.groupBy("lang", "source", "shard").applyInArrow(added, _COUNTS))


def smoothed_share(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * terms)), digit by digit and therefore exact."""
    rest, below = counts.astype(np.int64) + PRIOR, total + PRIOR * terms
    share, rest = np.divmod(rest, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        share = share * 1000 + digits
    return share + 1


def _compare(top: int):
    """Compare all sources of a language over the terms of one shard."""

    def work(shard: pa.Table, rows: pa.Table) -> pa.Table:
        terms = shard["terms"][0].as_py()
        sources, totals, size = rows["source"].to_pylist(), rows["n"].to_pylist(), rows["terms_in_lang"][0].as_py()
        counts = np.stack([np.frombuffer(c, np.int64) if c else np.zeros(len(terms), np.int64) for c in rows["counts"].to_pylist()])
        shares = np.stack([smoothed_share(c, n, size) for c, n in zip(counts, totals)])
        whole = smoothed_share(counts.sum(axis=0), sum(totals), size)
        by_name = np.zeros(len(terms), np.int64)
        by_name[sorted(range(len(terms)), key=lambda i: terms[i].encode())] = np.arange(len(terms))
        found = {"source": [], "part": [], "item": [], "value": []}

        def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
            found["source"] += [source] * len(items)
            found["part"] += [part] * len(items)
            found["item"] += items
            found["value"] += values.tolist()

        for i, source in enumerate(sources):
            others = [k for k in range(len(sources)) if k != i]
            add(source, "pair", [sources[k] for k in others], np.array([np.abs(shares[k] - shares[i]).sum() for k in others], np.int64))
            more = shares[i] - whole
            used = np.flatnonzero((counts[i] > 0) & (more > 0))
            best = used[np.lexsort((by_name[used], -more[used]))][:top]
            add(source, "term", [terms[k] for k in best], more[best])
        lang = shard["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(found["item"]), pa.string()), "source": pa.array(found["source"], pa.string()), "part": pa.array(found["part"], pa.string()),
                         "item": pa.array(found["item"], pa.string()), "value": pa.array(found["value"], pa.int64())})

    return work


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that say how sources differ in word use.

    Terms are runs of letters, A-Z in lower case; a language keeps those that at least
    ``min_docs`` of its documents hold.  A term's share in a source or a language is
    1 + floor(10**9 * (count + 5) / (count of all kept terms + 5 * kept terms)).  Part ``pair`` has
    the sum of absolute differences to each other source of the language; part ``term`` the
    ``top`` terms that the source uses more than its language, by the difference.  Equal
    values rank by item in byte order.

    Null texts, languages and sources count as empty.  A source without kept terms takes part with
    equal shares; where a language keeps no term, all pairs have the value 0.  Repeated rows
    count as often as they occur; an empty table gives no rows.
    """
    plain = lambda name, column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
    docs = docs.select(plain("lang", lang), plain("source", source), plain("text", text))
    groups = durable(docs.select("lang", "source").distinct())
    shards = term_shards(durable(frequent_terms(docs, min_docs)))
    pairs = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    parts = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    if not shards.isEmpty():
        counts = recount(docs, shards)
        totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("n"))
        sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms_in_lang"))
        known = groups.join(sizes, "lang").join(totals, ["lang", "source"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
        rows = known.join(shards.select("lang", "shard"), "lang").join(counts.drop("total"), ["lang", "source", "shard"], "left")
        compared = shards.select("lang", "shard", "terms").groupBy("lang", "shard").cogroup(rows.groupBy("lang", "shard")).applyInArrow(_compare(top), f"lang string, {_PARTS}")
        parts = parts.join(sizes, "lang", "left_anti").unionByName(compared)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))

"""Document quality from the text and from its site, by hierarchical empirical Bayes.

A naive Bayes classifier over binned text measures gives each document's own evidence.
The rate of good documents of each site, and of each path in it, is estimated from all
documents and shrunk: a path towards its site, a site towards the corpus.  How strongly
depends on how much the rates vary, so sparse sites keep close to the prior.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyframe.session import durable

BINS = 24


def text_measures(text: Column) -> dict[str, Column]:
    """Measures of the whole text as bins 0 to ``BINS``."""
    words = F.split(F.trim(text), r"\s+")
    length, count = F.length(text) + 1, F.size(words)
    binned = lambda x: F.least(F.lit(BINS), F.floor(x * BINS)).cast("int")
    return {
        "symbols": binned(F.sqrt(F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / length)),
        "capitals": binned(F.sqrt(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / length)),
        # longer texts repeat more words; in logarithms the share hardly depends on length
        "distinct": binned(F.log(F.size(F.array_distinct(words)) + F.lit(1.0)) / F.log(count + F.lit(1.0))),
        "word_length": binned(F.log2(length / count) / 6),
    }


def evidence_table(labelled: DataFrame, names: list[str]) -> dict[str, list[float]]:
    """Log-likelihood ratio of good against bad documents for each bin of each measure, smoothed."""
    rows = labelled.select("good", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in names])).alias("m"))
    counts = {(r[0], r[1], r[2]): r[3] for r in rows.groupBy("m.name", "m.bin", "good").count().collect()}
    total = {g: sum(n for (name, _, good), n in counts.items() if good == g and name == names[0]) for g in (0, 1)}
    part = lambda name, b, g: (counts.get((name, b, g), 0) + 0.5) / (total[g] + 0.5 * (BINS + 1))
    return {name: [log(part(name, b, 1) / part(name, b, 0)) for b in range(BINS + 1)] for name in names}


def _shrunk(total: Column, n: Column, weight: float, towards: Column) -> Column:
    return (total + F.lit(weight) * towards) / (n + F.lit(weight))


def prior_weight(groups: DataFrame, mean: float, least: float = 2.0, most: float = 10_000.0) -> float:
    """How many documents the prior counts as, from the spread of rates between groups (n, total).

    The spread beyond what groups of their size show by chance is that of a beta
    distribution; without any, groups are taken to be alike.
    """
    own = groups.where("n > 1").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("s"), F.count("*").alias("k")).first()
    if not own["n"]:
        return most
    between = own["s"] / own["n"] - mean * (1 - mean) * own["k"] / own["n"]
    return min(most, max(least, mean * (1 - mean) / between - 1)) if between > 0 else most


def score_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, id_column: str = "doc_id", text: str = "text",
                  label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Rows (id, evidence, host_rate, path_rate, quality, keep) for each document.

    ``evidence`` is the text's log-likelihood ratio, the rates are the posterior means of the
    site and the path, and ``quality`` combines the path's rate with the evidence.  A
    document does not count towards the rate it is judged by.  Null texts are empty; null
    hosts and paths form a group of their own; labels other than 0 and 1 are ignored, and of
    repeated labels the lowest counts.  Without labels every document gets the same evidence.
    """
    measures = text_measures(F.coalesce(F.col(text), F.lit("")))
    names = list(measures)
    rows = durable(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                               F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), *[c.alias(n) for n, c in measures.items()]))
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.min(label).cast("int").alias("good"))
    labelled = rows.join(known, "id")
    table = evidence_table(labelled, names)
    counts = {r[0]: r[1] for r in labelled.groupBy("good").count().collect()}
    mean = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    part = lambda n: F.get(F.array(*[F.lit(v) for v in table[n]]), F.col(n))
    sigmoid = lambda x: 1 / (1 + F.exp(-x))
    logit = lambda p: F.log(p / (1 - p))
    rows = rows.withColumn("evidence", reduce(lambda a, b: a + b, [part(n) for n in names]))
    rows = rows.withColumn("p", sigmoid(F.col("evidence") + log(mean / (1 - mean))))
    paths = durable(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("total")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total"))
    for_host = prior_weight(hosts.select(F.col("host_n").alias("n"), F.col("host_total").alias("total")), mean)
    for_path = prior_weight(paths, mean)
    rates = paths.join(hosts, "host")
    host_rate = _shrunk(F.col("host_total") - F.col("p"), F.col("host_n") - 1, for_host, F.lit(mean))
    path_rate = _shrunk(F.col("total") - F.col("p"), F.col("n") - 1, for_path, F.col("host_rate"))
    return (
        rows.join(rates, ["host", "path"]).withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
        .withColumn("quality", sigmoid(F.col("evidence") + logit(F.col("path_rate"))))
        .select(F.col("id").alias(id_column), "evidence", "host_rate", "path_rate", "quality", (F.col("quality") >= threshold).alias("keep"))
    )

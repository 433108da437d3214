"""Secrets in texts: known formats, and strings that pass as random.

Known formats are found by pattern.  Any other long run of code characters is a
candidate: its encoding is inferred from its characters, and it counts as random if
a battery of tests does not reject uniform symbols of that encoding (chi-squared
frequencies of symbols and of character types, runs around the middle symbol, serial correlation).

How surprising such a string would be as ordinary text is measured against the
character frequencies of the whole corpus.  Longer strings give stronger evidence by
chance alone, so false discoveries are controlled within each length class.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import erfc, log, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.text_arrays import blocks, column_bytes

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: A run may end in padding; any other "=" stands between a name and its value.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{14,}(?:=+(?![A-Za-z0-9+/_=-]))?")
_LEAST_RUN = 20
#: Parts of paths and of joined names; "/", "-" and "_" can also belong to a key, so each way to split counts.
_PIECES = tuple(map(re.compile, (r"[^/]+", r"[^_-]+", r"[^/+_-]+")))
#: Patterns that hold wherever one of those above does; they pick the texts to look into.
_HINTS = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", r"AKIA[A-Z0-9]{14}", r"[0-9a-f]{16}", r"[A-Za-z0-9+/_=-]{20}")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings of random bytes, smallest alphabet first.
ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS,
             _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_")


@dataclass
class SecretModel:
    """Log2 frequency of each byte in the corpus, and the least evidence in bits by length class."""

    log_rates: np.ndarray
    least: dict[int, float]


def infer_alphabet(run: str) -> str | None:
    """The smallest known alphabet with all characters of ``run``; plain numbers have none."""
    symbols = set(run.rstrip("="))
    if not symbols or symbols <= set(_DIGITS):
        return None
    return next((a for a in ALPHABETS if symbols <= set(a)), None)


def chi_squared_p(counts: np.ndarray, expected: np.ndarray) -> float:
    """Upper tail of the chi-squared statistic, by the cube-root approximation."""
    k = len(counts) - 1
    chi = float(((counts - expected) ** 2 / expected).sum())
    return erfc(((chi / k) ** (1 / 3) - (1 - 2 / (9 * k))) / sqrt(2 / (9 * k)) / sqrt(2)) / 2


def randomness(run: str, alphabet: str) -> tuple[float, float, float, float]:
    """p-values of the frequency, character-type, runs and serial-correlation tests for uniform symbols.

    The second test compares digits, capitals, small letters and signs; on short strings it
    tells words from random symbols better than single frequencies do.
    """
    x = np.array([alphabet.index(c) for c in run.rstrip("=")])
    n, k = len(x), len(alphabet)
    kinds = np.array([0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3 for c in alphabet])
    share = np.bincount(kinds, minlength=4)
    types = np.bincount(kinds[x], minlength=4)[share > 0]
    p_types = chi_squared_p(types, share[share > 0] * n / k)
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean, spread = 1 + 2 * a * b / n, 2 * a * b * (2 * a * b - n) / (n * n * (n - 1)) if n > 1 else 0
    p_runs = erfc(abs(runs - mean) / sqrt(2 * spread)) if spread > 0 else 2.0 ** (1 - n)
    centred = x - x.mean()
    power = float((centred**2).sum())
    p_serial = erfc(abs((centred[1:] * centred[:-1]).sum() / power * sqrt(n)) / sqrt(2)) if power else 0.0
    return chi_squared_p(np.bincount(x, minlength=k), np.full(k, n / k)), p_types, p_runs, p_serial


def length_class(run: str) -> int:
    return int(2 * log2(len(run)))


def evidence(run: str, log_rates: np.ndarray, level: float = 0.001) -> float | None:
    """Bits of evidence that ``run`` is random rather than text; None if a test rejects it.

    This is the log2 likelihood ratio of uniform symbols against corpus characters, less
    the choice of encoding.  As text, a ratio of 2**b or more has probability 2**-b at most.
    """
    alphabet = infer_alphabet(run)
    if alphabet is None or min(randomness(run, alphabet)) < level:
        return None
    codes = np.frombuffer(run.rstrip("=").encode(), np.uint8)
    return float(-len(codes) * log2(len(alphabet)) - log_rates[codes].sum() - log2(len(ALPHABETS)))


def candidates(run: str, log_rates: np.ndarray) -> list[tuple[int, int, float | None]]:
    """(start, end, evidence) of ``run`` and, if it is not random as a whole, of its long pieces between separators.

    Of random pieces that overlap, only the one with the most evidence keeps it.
    """
    whole = evidence(run, log_rates)
    if whole is not None:
        return [(0, len(run), whole)]
    spans = {m.span() for pattern in _PIECES for m in pattern.finditer(run) if m.end() - m.start() >= _LEAST_RUN} - {(0, len(run))}
    tested = [(start, end, evidence(run[start:end], log_rates)) for start, end in sorted(spans)]
    out, taken = [(0, len(run), None)], []
    for start, end, bits in sorted(tested, key=lambda t: -1.0 if t[2] is None else t[2], reverse=True):
        free = bits is not None and all(end <= low or high <= start for low, high in taken)
        taken += [(start, end)] if free else []
        out.append((start, end, bits if free else None))
    return out


def least_evidence(bits: dict[int, int], total: int, rate: float) -> float:
    """The smallest evidence to accept so that at most ``rate`` of what is accepted is expected to be text.

    ``bits`` counts candidates by whole bits of evidence, ``total`` counts all, rejected
    ones included.  k candidates may be accepted at e bits if 2**e >= total / (k * rate).
    """
    best, k = float("inf"), 0
    for b in sorted(bits, reverse=True):
        k += bits[b]
        if b * log(2) >= log(total / (k * rate)):
            best = b
    return best


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate runs, and a row of byte counts per block."""
    for part in blocks(batches, "text"):
        raw, _ = column_bytes(part["text"])
        texts = part["text"].filter(pc.fill_null(pc.match_substring_regex(part["text"], _HINTS[3]), False)).to_pylist()
        runs = [m for t in texts for m in _RUN.findall(t) if len(m) >= _LEAST_RUN]
        counts = np.bincount(raw, minlength=256).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([*runs, None], pa.string()), pa.array([*[None] * len(runs), counts.tolist()], pa.list_(pa.int64()))], names=["run", "counts"])


def fit_secret_model(docs: DataFrame, text: str = "text", rate: float = 0.01) -> SecretModel:
    """Corpus character frequencies and the evidence to ask for in each length class, over all texts."""
    found = docs.select(F.col(text).alias("text")).mapInArrow(_survey, "run string, counts array<long>")
    totals = found.where("run IS NULL").select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).toPandas()
    counts = np.ones(256)
    counts[totals["pos"].to_numpy(np.int64)] += totals["n"].to_numpy(np.float64)
    counts[[9, 10, 11, 12, 13, 32]] = 1
    log_rates = np.log2(counts / counts.sum())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tested = [(length_class(r[start:end]), bits) for r in batch["run"].to_pylist() for start, end, bits in candidates(r, log_rates)]
            yield pa.RecordBatch.from_pydict({"class": pa.array([c for c, _ in tested], pa.int64()), "bits": pa.array([None if b is None else min(int(b // 1), 1000) for _, b in tested], pa.int64())})

    table = found.where("run IS NOT NULL").select("run").mapInArrow(measure, "class long, bits long").groupBy("class", "bits").count().collect()
    least = {}
    for kind in {r["class"] for r in table}:
        rows = [r for r in table if r["class"] == kind]
        least[kind] = least_evidence({r["bits"]: r["count"] for r in rows if r["bits"] is not None}, sum(r["count"] for r in rows), rate)
    return SecretModel(log_rates, least)


def spans_of(text: str, model: SecretModel) -> list[tuple[int, int, int]]:
    """All (start, end, kind number) of a text in code points, in order; random runs keep clear of known formats."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)] + [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    known = sorted(found)
    starts, reach = [k[0] for k in known], [-1, *accumulate((k[1] for k in known), max)]
    for m in _RUN.finditer(text):
        for a, b, bits in candidates(m[0], model.log_rates) if len(m[0]) >= _LEAST_RUN else ():
            start, end = m.start() + a, m.start() + b
            if bits is not None and reach[bisect_left(starts, end)] <= start and bits >= model.least.get(length_class(m[0][a:b]), float("inf")):
                found.append((start, end, 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with each stretch of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def _per_text(column: pa.Array, model: SecretModel) -> tuple[list, list]:
    """Positions of the texts that may hold secrets, and their (text, spans)."""
    may = np.zeros(len(column), bool)
    for hint in _HINTS:
        may |= pc.fill_null(pc.match_substring_regex(column, hint), False).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(may)
    texts = column.take(pa.array(at)).to_pylist()
    return at.tolist(), [(t, spans_of(t, model)) for t in texts]


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", column: str = "secrets", returned: list[str] | None = None) -> DataFrame:
    """Add ``column``, an array of (kind, start, end) in code points, end exclusive; empty for null texts.

    ``returned`` names the input columns to pass on (default: all); one called like ``column`` is replaced.
    """
    keep = [c for c in (docs.columns if returned is None else returned) if c != column]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("__text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    empty = F.from_json(F.lit("[]"), "array<struct<kind:string,start:bigint,end:bigint>>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "__text"):
            out = [[] for _ in range(part.num_rows)]
            for i, (_, spans) in zip(*_per_text(part["__text"], model), strict=True):
                out[i] = [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(out, pa.list_(span))], names=[*keep, column])

    return source.mapInArrow(find, source.select(*[F.col(f"`{c}`") for c in keep], empty.alias(column)).schema)


def redact_secrets(docs: DataFrame, model: SecretModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts, nulls included, stay as they are."""
    place = docs.columns.index(text)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text):
            new = part[text].to_pylist()
            for i, (old, spans) in zip(*_per_text(part[text], model), strict=True):
                new[i] = redacted(old, spans, mark)
            yield part.set_column(place, part.schema.field(place), pa.array(new, part.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)

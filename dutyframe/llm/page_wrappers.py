"""Main text of web pages by wrappers: one union-free regular expression for the pages of a host.

The trees of a host's pages are aligned one after another.  What only some pages have becomes
optional, what repeats a repeated group, and texts become slots, so the expression
describes all pages.  What the slots hold over all pages tells the article from its surroundings;
each page is then read through the wrapper of its host.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.html_tree import Node, parse
from dutyframe.session import durable

GROUP = "()"
#: A longer list of different siblings becomes a repeated group of optional parts.
MOST_SIBLINGS = 24
#: A text that never changes is part of the template once pages with so many headlines have it.
HEADLINES = 5
#: Wrappers merged by one task at a time.
FAN_IN = 64
CONTAINERS = set("div section td th table tbody tr center ul ol li dl dd blockquote main article".split())


def _shape(node: Node) -> tuple:
    return node.label, *[k.label for k in node.kids or ()]


def _join_data(a, b):
    """Leaf data of a page are block numbers; those of a wrapper are characters, link characters, texts and headlines."""
    if a and isinstance(a[-1], list):
        return [a[0] + b[0], a[1] + b[1], sorted({*a[2], *b[2]})[:2], sorted({*a[3], *b[3]})[:HEADLINES]]
    return a + b


def merge(a: Node, b: Node, within: bool = False) -> Node:
    """One node for both; ``within`` says that they are siblings of one page."""
    seen = max(a.seen, b.seen) if within else a.seen + b.seen
    many = a.many or b.many or within
    if a.label == "#":
        return Node("#", data=_join_data(a.data, b.data), many=many, seen=seen)
    if a.label == GROUP:
        return Node(GROUP, _by_label(a.kids + b.kids, within), many=True, seen=seen)
    return Node(a.label, merge_lists(a.kids, b.kids, within), many=many, seen=seen)


def _by_label(nodes: list[Node], within: bool = True) -> list[Node]:
    """One node for each label, in order of first appearance; groups among them are opened."""
    found: dict[str, Node] = {}
    for node in nodes:
        for part in node.kids if node.label == GROUP else [node]:
            found[part.label] = merge(found[part.label], part, within) if part.label in found else part
    return list(found.values())


def _grouped(nodes: list[Node], labels: set[str]) -> list[Node]:
    """Turn the stretch between the first and the last of ``labels`` into one repeated group."""
    at = [i for i, n in enumerate(nodes) if n.label in labels or n.label == GROUP]
    if not at:
        return nodes
    inside = nodes[at[0] : at[-1] + 1]
    return nodes[: at[0]] + [Node(GROUP, _by_label(inside), many=True, seen=max(n.seen for n in inside))] + nodes[at[-1] + 1 :]


def fold(nodes: list[Node]) -> list[Node]:
    """Siblings of one page with their repeats joined, at every depth."""
    out: list[Node] = []
    for node in nodes:
        if node.kids:
            node.kids = fold(node.kids)
        if out and _shape(out[-1]) == _shape(node):
            out[-1] = merge(out[-1], node, within=True)
        else:
            out.append(node)
    if len(out) > 4:
        shapes = [_shape(n) for n in out]
        again = {s[0] for s in shapes if shapes.count(s) > 2}
        if again or len(out) > MOST_SIBLINGS:
            out = _grouped(out, again or {n.label for n in out})
    return out


def pairs(a: list[Node], b: list[Node]) -> list[tuple[Node | None, Node | None]]:
    """Align two lists of siblings in order; equal labels match, preferably with equal parts."""
    if [n.label for n in a] == [n.label for n in b]:
        return list(zip(a, b))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1])
            if a[i].label == b[j].label:
                best[i][j] = max(best[i][j], best[i + 1][j + 1] + 2 + (_shape(a[i]) == _shape(b[j])))
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].label == b[j].label and best[i][j] == best[i + 1][j + 1] + 2 + (_shape(a[i]) == _shape(b[j])):
            out.append((a[i], b[j]))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            out.append((a[i], None))
            i += 1
        else:
            out.append((None, b[j]))
            j += 1
    return out + [(n, None) for n in a[i:]] + [(None, n) for n in b[j:]]


def merge_lists(a: list[Node], b: list[Node], within: bool = False) -> list[Node]:
    """The siblings of both lists: matches merged, the others optional in their places."""
    labels = {k.label for n in a + b if n.label == GROUP for k in n.kids}
    if labels:
        a, b = _grouped(a, labels), _grouped(b, labels)
    out = [merge(x, y, within) if x and y else x or y for x, y in pairs(a, b)]
    return _grouped(out, {n.label for n in out}) if len(out) > MOST_SIBLINGS else out


def page_wrapper(html: str) -> Node:
    """The wrapper of a single page."""
    root, blocks = parse(html)
    headline = ""

    def describe(node: Node, inside: str) -> None:
        nonlocal headline
        for kid in node.kids or ():
            if kid.label == "#" and inside.startswith("h1") and not headline:
                headline = blocks[kid.data[0]][0]
            describe(kid, kid.label)

    describe(root, "")
    mark = crc32((headline or max((t for t, _ in blocks), key=len, default="")).encode("utf-8", "replace"))

    def measure(node: Node) -> None:
        for kid in node.kids or ():
            if kid.label == "#":
                text, links = blocks[kid.data[0]]
                kid.data = [len(text), links, [crc32(text.encode("utf-8", "replace"))], [mark]]
            measure(kid)

    measure(root)
    root.kids = fold(root.kids)
    return root


def dump(node: Node) -> list:
    return [node.label, int(node.many), node.seen, node.data if node.label == "#" else [dump(k) for k in node.kids]]


def load(plain: list) -> Node:
    name, many, seen, rest = plain
    return Node(name, None, rest, bool(many), seen) if name == "#" else Node(name, [load(k) for k in rest], None, bool(many), seen)


def expression(node: Node, pages: int | None = None) -> str:
    """The wrapper as text: ``#`` is a slot, ``?`` marks optional, ``+`` repeated and ``*`` optional repeated parts."""
    kids = " ".join(expression(k, node.seen) for k in node.kids or ())
    if pages is None:
        return kids
    sign = ("*" if node.many else "?") if node.seen < pages else "+" if node.many else ""
    return (node.label if node.label == "#" else f"({kids})" if node.label == GROUP else f"<{node.label}>({kids})") + sign


def _prose(node: Node) -> int:
    """Characters outside links in parts that are not marked as side parts."""
    if node.label.endswith("!"):
        return 0
    return node.data[0] - node.data[1] if node.label == "#" else sum(map(_prose, node.kids))


def _any(node: Node, test) -> bool:
    return test(node) or any(_any(k, test) for k in node.kids or ())


def choose_slots(root: Node) -> list:
    """The wrapper as nested lists [label, parts], a slot being [``#``, whether it belongs to the article].

    The article is what lies in main elements, and the page's headline beside them.  Where a host
    marks none, it is the innermost part that still holds most of the text.  Side parts inside it go,
    and texts that never change from page to page.
    """
    all_prose = lambda n: (n.data[0] - n.data[1]) if n.label == "#" else sum(map(all_prose, n.kids))
    whole, heading = all_prose(root), lambda n: n.label.split(".")[0].rstrip("!*") in ("h1",)

    def unmark(node: Node) -> None:
        """A part with the headline and most of the text is no side part, whatever its class says."""
        for kid in node.kids or ():
            if kid.label.endswith("!") and kid.label.split(".")[0] in CONTAINERS and (
                    _any(kid, lambda n: n.label.endswith("*")) or (_any(kid, heading) and all_prose(kid) * 2 > whole)):
                opened.add(id(kid))
            unmark(kid)

    opened: set[int] = set()
    unmark(root)
    side = lambda n: n.label.endswith("!") and id(n) not in opened
    prose = lambda n: 0 if side(n) else (n.data[0] - n.data[1]) if n.label == "#" else sum(map(prose, n.kids))

    def mains(node: Node) -> list[Node]:
        """Innermost kind of main element with text: articles, else main parts."""
        found = [m for k in node.kids or () if not side(k) for m in mains(k)]
        return found or ([node] if node.label.endswith("*") and prose(node) else [])

    region = mains(root)
    if not region:
        node = root
        while node.kids:
            best = max(node.kids, key=prose)
            if best.label != GROUP and best.label.split(".")[0].rstrip("!") not in CONTAINERS or not best.kids or best.many or prose(best) * 10 < prose(node) * 6:
                break
            node = best
        region = [node]
    chosen = {id(n) for n in region}

    def mark(node: Node, inside: bool, title: bool, header: bool, dropped: bool) -> list:
        tag = node.label.split(".")[0].rstrip("!*")
        inside, title = inside or id(node) in chosen, title or heading(node)
        dropped = dropped or side(node) or (tag == "header" and not inside)
        if node.label == "#":
            constant = len(node.data[2]) == 1 and len(node.data[3]) >= HEADLINES and not header
            return ["#", int((inside or title) and not constant and not dropped)]
        header = header or tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        return [node.label, [mark(k, inside, title, header, dropped) for k in node.kids]]

    return mark(root, False, False, False, False)


def load_slots(plain: list) -> Node:
    name, rest = plain
    return Node(name, None, rest) if name == "#" else Node(name, [load_slots(k) for k in rest])


def read_page(html: str, slots: Node) -> str:
    """The article of one page, read through the wrapper of its host."""
    root, blocks = parse(html)
    kept: list[int] = []

    def walk(page: list[Node], wrapper: list[Node]) -> None:
        groups = [n for n in wrapper if n.label == GROUP]
        if groups:
            page = _grouped(page, {k.label for g in groups for k in g.kids})
        for here, known in pairs(page, wrapper):
            if not here:
                continue
            # a part out of place is read as another part of its kind, if there is one
            known = known or next((n for n in [*wrapper, *[k for g in groups for k in g.kids]] if n.label == here.label), None)
            if here.label == GROUP:
                walk(here.kids, known.kids if known else [k for n in wrapper for k in (n.kids if n.label == GROUP else [n])])
            elif known and here.label == "#":
                kept.extend(here.data if known.data else ())
            elif known:
                walk(here.kids, known.kids)

    walk(fold(root.kids), slots.kids)
    return "\n".join(blocks[k][0] for k in sorted(kept))


def host_wrappers(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Rows (host, pages, wrapper, expression): one wrapper for each host, from all of its pages.

    Every task first aligns its own pages; the few wrappers that leave it are merged in a
    tree, so no task gets a host's pages, however many they are.
    """

    def rows(found: list[tuple]) -> pa.RecordBatch:
        hosts, parts, wrappers = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(parts, pa.int32()), pa.array(wrappers, pa.string())], names=["host", "part", "wrapper"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        part = 0
        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else part
            for name, text in zip(batch["host"].to_pylist(), batch["html"]):
                new = page_wrapper(text.as_py())
                found[name] = merge(found[name], new) if name in found else new
            if len(found) > 2000:
                yield rows([(h, part, json.dumps(dump(w))) for h, w in found.items()])
                found.clear()
        if found:
            yield rows([(h, part, json.dumps(dump(w))) for h, w in found.items()])

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(zip(table["part"].to_pylist(), table["wrapper"].to_pylist()))
        whole = load(json.loads(parts[0][1]))
        for _, other in parts[1:]:
            whole = merge(whole, load(json.loads(other)))
        return pa.Table.from_batches([rows([(table["host"][0].as_py(), parts[0][0] // FAN_IN, json.dumps(dump(whole)))])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            trees = [load(json.loads(w)) for w in b["wrapper"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["host"], pa.array([t.seen for t in trees], pa.int64()), pa.array([json.dumps(choose_slots(t)) for t in trees], pa.string()),
                                              pa.array([expression(t) for t in trees], pa.string())], names=["host", "pages", "wrapper", "expression"])

    schema = "host string, part int, wrapper string"
    texts = pages.select(F.col(host).alias("host"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"), F.spark_partition_id().alias("part"))
    found = durable(texts.mapInArrow(align, schema))
    last = found.agg(F.max("part")).first()[0] or 0
    while True:
        found = found.groupBy("host", F.floor(F.col("part") / FAN_IN).alias("to")).applyInArrow(join, schema)
        last //= FAN_IN
        if not last:
            return durable(found.mapInArrow(finish, "host string, pages long, wrapper string, expression string"))


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", returned: tuple[str, ...] = ("page_id", "url"), broadcast_bytes: int = 32 << 20) -> DataFrame:
    """The ``returned`` columns of every page with its main text and that text's length in code points (``text``, ``n_chars``).

    Each block of the article is one line; character references are decoded, and runs of white
    space are one space.  Null and empty pages, and pages without an article, give an empty text.
    Pages whose address is null or names no host share one wrapper.  Repeated rows stay.
    The wrappers are broadcast up to ``broadcast_bytes``; beyond, pages are joined with them by host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(*[F.col(c).alias(f"r{i}") for i, c in enumerate(returned)], host.alias("host"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    wrappers = host_wrappers(rows).select("host", "wrapper")
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    joined = rows.join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers, "host", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Node] = {}
        for b in batches:
            texts = []
            for page, wrapper in zip(b["html"], b["wrapper"].to_pylist()):
                if wrapper not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[wrapper] = load_slots(json.loads(wrapper))
                texts.append(read_page(page.as_py(), known[wrapper]))
            yield pa.RecordBatch.from_arrays([*[b[f"r{i}"] for i in range(len(returned))], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=[*[f"r{i}" for i in range(len(returned))], "text", "n_chars"])

    kinds = ", ".join(f"r{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(returned))
    return joined.drop("host").mapInArrow(work, f"{kinds}, text string, n_chars long").toDF(*returned, "text", "n_chars")

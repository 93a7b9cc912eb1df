"""Main text of web pages by wrappers: regular expressions without unions, inferred for each host.

Pages of one host come from few templates. Aligning their streams of tags and texts shows
where they differ. Differing texts become text slots. Where one page has more tags than
another, they become a repeated group if they go on like their neighbours, else they are
optional. The result, nested as the tags are, describes all pages of the host. For example
``nav(ul(li(#)+)) article(h1(#) p(#)+ ul?(li(#)+)) footer(#)``.

Its slots keep counts over all pages: texts, characters, how many of these are in links, and
whether the text is always the same. They tell the article from menus and notices, also on
hosts that do not name their blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vecloom.llm.markup import ELEMENT, GROUP, SLOT, Page
from vecloom.llm.workers import map_arrow
from vecloom.session import ship_package

FAN_IN = 64
HELD = 1000
LONGEST = 200  # a level with more items becomes one repeated group
BROADCAST_MB = 32
HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
CONTAINERS = {"html", "body", "div", "section", "center", "table", "tbody", "tr", "td"}


def _members(item: list) -> frozenset[str]:
    return frozenset(i[0] for i in item[3]) if item[2] == GROUP else frozenset((item[0],))


def _units(items: list[list], groups: list[frozenset[str]]) -> list[tuple[str, list[list]]]:
    """``items`` as (label, items), with each run of members of a group as one unit."""
    units = [(i[0], [i]) for i in items]
    for group in groups:
        name, out, run = "(" + " ".join(sorted(group)) + ")", [], []
        for unit in [*units, None]:
            if unit and all(_members(i) <= group for i in unit[1]):
                run += unit[1]
                continue
            if run:
                out.append((name, run))
                run = []
            if unit:
                out.append(unit)
        units = out
    return units


def _groups(items: list[list]) -> list[frozenset[str]]:
    return [_members(i) for i in items if i[2] == GROUP]


def _matches(a: list[str], b: list[str]) -> list[tuple[int, int, int]]:
    """Runs (start in a, start in b, length) of equal labels in order, ended by an empty run."""
    low, most = 0, min(len(a), len(b))
    while low < most and a[low] == b[low]:
        low += 1
    high = 0
    while high < most - low and a[-1 - high] == b[-1 - high]:
        high += 1
    middle = SequenceMatcher(None, a[low: len(a) - high], b[low: len(b) - high], False).get_matching_blocks() if low + high < most else []
    return [(0, 0, low), *((i + low, j + low, n) for i, j, n in middle), (len(a) - high, len(b) - high, high), (len(a), len(b), 0)]


def _repeat(labels: list[str], start: int, end: int) -> list[str] | None:
    """The labels that ``labels[start:end]`` repeats, if they also stand right before or after it."""
    part = labels[start:end]
    period = next(k for k in range(1, len(part) + 1) if part[k:] == part[:-k])
    if labels[max(0, start - period): start] == part[:period] or labels[end: end + period] == part[-period:]:
        return part[:period]
    return None


def merge(a: list[list], b: list[list]) -> list[list]:
    """The items of one level that describe both ``a`` and ``b``."""
    groups = [*_groups(a), *(g for g in _groups(b) if g not in _groups(a))]
    while True:
        units = [_units(items, groups) for items in (a, b)]
        labels = [[label for label, _ in u] for u in units]
        matches = _matches(*labels)
        found = None
        at = [0, 0]
        for i, j, n in matches:
            for side, to in ((0, i), (1, j)):
                if to > at[side] and not found:
                    found = _repeat(labels[side], at[side], to)
                    found = found and frozenset(m for name in found for m in name.strip("()").split(" "))
            at = [i + n, j + n]
        if not found or found in groups:
            break
        groups.append(found)
    out, at = [], [0, 0]
    for i, j, n in matches:
        out += [[*_joined(unit)[:1], 1, *_joined(unit)[2:]] for side, to in ((0, i), (1, j)) for unit in units[side][at[side]: to]]
        out += [_joined((units[0][i + k][0], units[0][i + k][1] + units[1][j + k][1])) for k in range(n)]
        at = [i + n, j + n]
    if len(out) > LONGEST:
        everything = frozenset().union(*map(_members, out))
        out = [_joined(u) for u in _units(out, [everything])]
    return out


def _joined(unit: tuple[str, list[list]]) -> list:
    """One item for all items of a unit."""
    name, items = unit
    if not name.startswith("("):
        first = items[0]
        for other in items[1:]:
            body = merge(first[3], other[3]) if first[2] == ELEMENT else _added(first[3], other[3])
            first = [name, first[1] | other[1], first[2], body]
        return first
    by_label: dict[str, list[list]] = {}
    for item in items:
        for part in item[3] if item[2] == GROUP else (item,):
            by_label.setdefault(part[0], []).append(part)
    return [name, int(all(i[1] for i in items)), GROUP, [_joined((part, same)) for part, same in by_label.items()]]


def _added(a: list[int], b: list[int]) -> list[int]:
    return [a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] if a[3] == b[3] else 0]


def expression(items: list[list]) -> str:
    """A wrapper as a regular expression over tags, with # for texts."""
    parts = []
    for name, optional, kind, body in items:
        inner = expression(body) if kind != SLOT else ""
        if kind == GROUP:
            parts.append((inner if len(body) == 1 else f"({inner})") + ("*" if optional else "+"))
        else:
            parts.append(name + (f"({inner})" if inner else "") + "?" * optional)
    return " ".join(parts)


def judged(items: list[list]) -> list[list]:
    """The wrapper with, for each slot, whether it is part of the article."""
    slots = list(_slots(items, (), False))
    good = [s for s in slots if not s[2]]
    total = sum(s[1][1] for s in good)
    varied = any(s[1][3] == 0 for s in slots)

    # Tags that name the article count if they hold a fair share of what is no menu, notice and so on.
    for marks in ({"article", "article*"}, {"main", "main*"}, {"div*", "section*", "td*"}):
        inside = {id(s[1]) for s in good if marks & set(s[0])}
        if inside and 3 * sum(s[1][1] for s in good if id(s[1]) in inside) >= total:
            return _marked(items, inside)

    # Otherwise go down to the container with most of the text that is neither links nor always the same.
    good = [s for s in good if 2 * s[1][2] <= s[1][1] and not (varied and s[1][3] and s[1][0] > 2) and "header" not in s[0]]
    depth = 0
    while True:
        share: dict[tuple, int] = {}
        for path, body, _, where in good:
            if len(path) > depth and path[depth].rstrip("*") in CONTAINERS:
                share[where[:depth + 1]] = share.get(where[:depth + 1], 0) + body[1]
        most = max(share, key=share.get, default=None)
        if most is None or 10 * share[most] < 7 * sum(s[1][1] for s in good):
            return _marked(items, {id(s[1]) for s in good})
        good = [s for s in good if s[3][:depth + 1] == most]
        depth += 1


def _slots(items: list[list], path: tuple[str, ...], junk: bool, where: tuple[int, ...] = ()) -> Iterator[tuple]:
    """(labels above, body, whether it lies in a block that is no part of an article, places above) of every text slot."""
    for at, (name, _, kind, body) in enumerate(items):
        if kind == SLOT:
            yield path, body, junk, where
        else:
            group = kind == GROUP
            outside = name.startswith("header") and not {"article", "article*"} & set(path)
            yield from _slots(body, path if group else (*path, name), junk or name.endswith("!") or outside, where if group else (*where, at))


def _marked(items: list[list], inside: set[int]) -> list[list]:
    return [[name, optional, kind, int(id(body) in inside) if kind == SLOT else _marked(body, inside)] for name, optional, kind, body in items]


def chosen(items: list[list], wrapper: list[list]) -> Iterator[int]:
    """Numbers of the texts of a page's ``items`` that its wrapper takes for the article."""
    units = _units(items, _groups(wrapper))
    labels = [i[0] if i[2] != GROUP else "(" + " ".join(sorted(_members(i))) + ")" for i in wrapper]
    by_label = {}
    for i in wrapper:
        for part in i[3] if i[2] == GROUP else (i,):
            by_label.setdefault(part[0], part)
    mate = {i + k: wrapper[j + k] for i, j, n in _matches([u[0] for u in units], labels) for k in range(n)}
    for at, (_, parts) in enumerate(units):
        have = mate.get(at)
        own = {p[0]: p for p in have[3]} if have and have[2] == GROUP else {have[0]: have} if have else {}
        for item in parts:
            match = own.get(item[0]) or by_label.get(item[0])
            if match and item[2] == SLOT:
                if match[3]:
                    yield item[3][4]
            elif match:
                yield from chosen(item[3], match[3])


def infer(pages: DataFrame) -> DataFrame:
    """(host, wrapper): one judged wrapper for each host of ``pages`` (host, html), as JSON.

    Each task aligns its pages of a host. The partial wrappers are then merged in rounds of
    ``FAN_IN``, so that no task meets more than that many, however many pages a host has.
    """
    ship_package(pages.sparkSession)

    def run(batches):
        have: dict[str, list[list]] = {}
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                items = Page(source or "").items
                have[host] = merge(have[host], items) if host in have else items
            if len(have) > HELD:
                yield _rows(have)
                have = {}
        yield _rows(have)

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        wrapper = None
        for _, text in sorted(zip(table.column("part").to_pylist(), table.column("wrapper").to_pylist())):
            wrapper = json.loads(text) if wrapper is None else merge(wrapper, json.loads(text))
        return pa.table({"host": [key[0].as_py()], "part": pa.array([key[1].as_py()], pa.int64()), "wrapper": [json.dumps(wrapper)]})

    found = map_arrow(pages.select("host", "html"), run, "host string, wrapper string").withColumn("part", F.spark_partition_id().cast("bigint")).checkpoint()
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        found = found.select("host", F.expr(f"part div {FAN_IN}").alias("part"), "wrapper").groupBy("host", "part").applyInArrow(join, "host string, part bigint, wrapper string")
        parts = -(-parts // FAN_IN)
        if parts == 1:
            break
    def judge(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([json.dumps(judged(json.loads(w))) for w in batch.column(1).to_pylist()], pa.string())], ["host", "wrapper"])

    return map_arrow(found.select("host", "wrapper"), judge, "host string, wrapper string")


def _rows(have: dict[str, list[list]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(have), pa.string()), pa.array([json.dumps(w) for w in have.values()], pa.string())], ["host", "wrapper"])


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``main_text``: the article's blocks, one a line, with single spaces.

    Character references are decoded. Pages without an article, empty and null ones have an
    empty text. Pages whose url is null or has no host share one wrapper. Repeated rows are
    kept, and so are other columns, but for one named ``main_text``, which is replaced.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.regexp_extract(F.lower("url"), HOST, 1), F.lit(""))
    wrappers = infer(pages.select(host.alias("host"), "html")).checkpoint()
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[0] or 0
    small = F.broadcast(wrappers) if size <= BROADCAST_MB << 20 else wrappers

    names = [c for c in pages.columns if c != "main_text"]
    rows = pages.select(F.struct(*names).alias("_row"), host.alias("host")).join(small, "host").select("_row", "wrapper", F.col("_row.html").alias("_html"))
    schema = rows.select(F.col("_row")).withColumn("main_text", F.lit("")).schema

    def run(batches):
        text, wrapper = None, []
        for batch in batches:
            out = []
            for source, found in zip(batch.column("_html").to_pylist(), batch.column("wrapper").to_pylist()):
                if found != text:
                    text, wrapper = found, json.loads(found)
                page = Page(source or "")
                out.append("\n".join(page.texts[n] for n in sorted(chosen(page.items, wrapper))))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(out, pa.string())], ["_row", "main_text"])

    ship_package(spark)
    return rows.mapInArrow(run, schema).select("_row.*", "main_text")

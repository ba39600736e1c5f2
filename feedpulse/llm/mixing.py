"""Mixing sources to target weights.

Documents may belong to several sources.  They are aggregated by membership
pattern, and a minimum-cost flow routes the words of each pattern to the quotas
of its sources.  A first pass over a document costs nothing and every further
pass costs more than the one before, so documents repeat only where a quota
needs it.  Whole documents are then selected in a seeded order.

A source without overlaps has nothing to route: its quota is simply filled, in a
DataFrame, however many such sources there are.  The flow runs on the driver over the
``FLOW_PATTERNS`` overlapping patterns with the most words and the sources they touch.
Documents of further overlapping patterns count for one of their sources, chosen by
the pattern's hash, so all documents take part.

Null texts have no words.  A null source is a source of its own, the last.
Repeated rows count and are taken like any other; rows with one id share their
place in the seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.numbering import numbered
from feedpulse.session import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
PASSES = 2
SEED = 17
FLOW_PATTERNS = 10_000
_BUCKETS = 4096
_START = object()  # None is a source


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add ``target`` to stored sources (source, size): ``share`` of all words by weight, at most ``passes`` times the source.

    Weights repeat over the sources in code point order, null last.  What a source
    can't take is shared among the others by weight: each round raises the words for
    one unit of weight, until no further source is full.
    """
    ranked = numbered(sources.withColumn("last", F.col("source").isNull()), [], ["last", "source"])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    ranked = stored(ranked.select("source", "size", weight.alias("weight"), (F.col("size") * passes).alias("most")), "weights")
    level, filled = 0.0, -1
    while True:
        full = F.col("most") < level * F.col("weight")
        sums = ranked.agg(
            F.count_if(full).alias("full"), F.sum(F.when(full, F.col("most"))).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open"), F.sum("size").alias("all")
        ).first()
        if sums.full == filled or not sums.open:
            break
        filled, level = sums.full, (share * sums["all"] - (sums.taken or 0)) / sums.open
    return ranked.select("source", "size", F.when(full, F.col("most")).otherwise(level * F.col("weight")).cast("double").alias("target"))


def route(patterns: dict[tuple, int], target: dict, passes: int = PASSES) -> dict[tuple, int]:
    """The words taken of each pattern, by minimum-cost flow.

    Pass ``k`` over a pattern costs ``k``.  Passes are opened in the order of
    their cost, and each time the flow is raised as far as it goes along paths
    that may move words between sources; for costs on the first arc alone, this
    gives the least total cost.  Patterns are taken in order, so the result does not
    depend on how they were collected.
    """
    patterns = dict(sorted(patterns.items(), key=lambda p: [(s is None, s or "") for s in p[0]]))
    room = {s: int(t) for s, t in target.items()}
    sent = {p: dict.fromkeys(p, 0) for p in patterns}
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    for _ in range(passes):
        for pattern, size in patterns.items():
            left = size
            while left:
                came, queue, end = {s: (pattern, _START) for s in pattern}, deque(pattern), _START
                while queue and end is _START:
                    s = queue.popleft()
                    if room[s]:
                        end = s
                        break
                    for p in holders[s]:
                        if sent[p][s]:
                            for other in p:
                                if other not in came:
                                    came[other] = (p, s)
                                    queue.append(other)
                if end is _START:
                    break
                path, s = [], end
                while s is not _START:
                    path.append((*came[s], s))
                    s = came[s][1]
                amount = min([left, room[end], *(sent[p][a] for p, a, _ in path if a is not _START)])
                for p, a, b in path:
                    sent[p][b] += amount
                    if a is not _START:
                        sent[p][a] -= amount
                room[end] -= amount
                left -= amount
    return {p: sum(by.values()) for p, by in sent.items()}


def _cut(rows: DataFrame, by: list[str], place: str, fill: float = 0) -> DataFrame:
    """The last place in the seeded order that is needed, and what is wanted of it.

    ``fill`` is the share of the place's words that must be wanted.
    """
    sums = rows.groupBy(*by, "want", place).agg(F.sum("size").alias("words"))
    before = F.expr(f"sum(words) OVER (PARTITION BY {', '.join(by)} ORDER BY {place}) - words")
    cut = sums.select(*by, "want", "words", place, before.alias("before")).where(F.col("before") + fill * F.col("words") < F.col("want"))
    return cut.groupBy(*by).agg(F.max(place).alias(f"{place}_cut"), F.min_by(F.expr("want - before"), -F.col(place)).alias("rest"))


def _plan(patterns: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """The words taken of each pattern: ``sources``, ``size`` and ``taken``."""
    single = patterns.where("size(sources) = 1").withColumn("source", F.col("sources")[0])
    quota = targets.select(F.col("source").alias("of"), F.floor("target").alias("room"))
    filled = single.join(quota, F.col("source").eqNullSafe(F.col("of"))).select("source", "sources", "size", "room")
    shared = patterns.where("size(sources) > 1").collect()
    if not shared:
        return filled.select("sources", "size", F.least("room", F.col("size") * passes).alias("taken"))
    kind = patterns.schema["sources"].dataType.elementType
    touched = sorted({s for r in shared for s in r.sources}, key=lambda s: (s is None, s or ""))
    touched = patterns.sparkSession.createDataFrame([(s,) for s in touched], T.StructType([T.StructField("touched", kind)]))
    same = F.col("source").eqNullSafe(F.col("touched"))
    room = {r.touched: r.target for r in targets.join(touched, same).select("touched", "target").collect()}
    alone = {tuple(r.sources): r.size for r in filled.join(touched, same, "left_semi").select("sources", "size").collect()}
    taken = route({tuple(r.sources): r.size for r in shared} | alone, room, passes)
    sizes = alone | {tuple(r.sources): r.size for r in shared}
    schema = T.StructType([patterns.schema["sources"], T.StructField("size", T.LongType()), T.StructField("taken", T.LongType())])
    routed = patterns.sparkSession.createDataFrame([(list(p), sizes[p], words) for p, words in taken.items()], schema)
    others = filled.join(touched, same, "left_anti")
    return others.select("sources", "size", F.least("room", F.col("size") * passes).alias("taken")).unionByName(routed)


def select_passes(sized: DataFrame, seed: int = SEED, passes: int = PASSES, flow_patterns: int = FLOW_PATTERNS, **options) -> tuple[DataFrame, DataFrame]:
    """How often each document is taken.

    ``sized`` has doc_id, sources (an array without repeats) and size, and is
    read several times.  Adds ``passes``; also returns each source's size and target.

    Documents of a pattern are placed by a seeded hash.  The place up to which
    they get one more pass is found in two rounds of sums over 4,096 buckets,
    so no task orders the documents of a source.
    """
    patterns = stored(sized.groupBy("sources").agg(F.sum("size").alias("size")), "patterns")
    sources = patterns.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    targets = stored(with_targets(sources, passes=passes, **options), "targets")
    several = patterns.where("size(sources) > 1")
    if several.count() > flow_patterns:
        routed = several.orderBy(F.desc("size"), "sources").limit(flow_patterns).select("sources", F.lit(True).alias("routed"))
        own = F.array(F.get("sources", F.pmod(F.xxhash64(F.lit(seed), "sources"), F.size("sources")).cast("int")))
        counted = F.when((F.size("sources") < 2) | F.col("routed"), F.col("sources")).otherwise(own)
        names = stored(patterns.join(routed, "sources", "left").select("sources", counted.alias("counted"), "size"), "names")
        sized = sized.join(names.drop("size"), "sources").withColumnsRenamed({"sources": "all_sources", "counted": "sources"})
        patterns = stored(names.groupBy(F.col("counted").alias("sources")).agg(F.sum("size").alias("size")), "patterns")
    size = F.greatest("size", F.lit(1))
    plan = _plan(patterns, targets, passes).select(
        "sources", F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / size)).cast("long").alias("whole"), (F.col("taken") % size).alias("want")
    )
    placed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sized.join(stored(plan, "plan"), "sources")
    rows = rows.withColumns({"a": F.pmod(placed, F.lit(_BUCKETS)), "b": F.pmod(F.shiftright(placed, 12), F.lit(_BUCKETS))})
    first = stored(_cut(rows.where("want > 0"), ["sources"], "a"), "cuts")
    near = rows.drop("want").join(first, "sources").where("a = a_cut").withColumnRenamed("rest", "want")
    second = _cut(near, ["sources"], "b", 0.5)
    cuts = stored(first.drop("rest").join(second.drop("rest"), "sources", "left"), "cuts")
    extra = F.expr("a < a_cut OR (a = a_cut AND b <= b_cut)")
    taken = F.col("whole") + F.when(extra, 1).otherwise(0)
    named = F.col("all_sources" if "all_sources" in rows.columns else "sources").alias("sources")
    return rows.join(cuts, "sources", "left").select("doc_id", named, "size", taken.alias("passes")), targets


def mix(sized: DataFrame, seed: int = SEED) -> DataFrame:
    """For documents of one source each: doc_id, size, source_size, target and taken, all in words."""
    chosen, targets = select_passes(sized, seed)
    named = targets.select("source", F.col("size").alias("source_size"), "target")
    chosen = chosen.withColumn("own", F.col("sources")[0])
    return chosen.join(named, F.col("own").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).cast("long").alias("taken")
    )

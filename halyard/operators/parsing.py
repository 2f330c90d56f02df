"""Dependency parsing learned from hand-parsed sentences.

Where a token's head stands is told relative to the token: the second noun to its left, the
first verb to its right, or the root. How often each such place holds the head, for tokens of
one tag with given neighbours, is counted with aggregates, in three steps of detail. A count
with less detail steps in where a finer one has seen little. The parser takes the tree with
the greatest product of these chances in each sentence.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.joins import small_side
from halyard.session import ship_code

SENTENCE = ["text_id", "sent_num"]
LEVELS = 3
# A finer count weighs as much as the coarser one below it when it has seen this many tokens.
TRUST = 2.0
# Log chance of a neighbour as head where nothing learned fits; far below any learned one.
NEIGHBOUR = -30.0
# Taken off each root beyond the first.
ROOT_COST = 1e6


def parsed_sentences(tokens: DataFrame) -> DataFrame:
    """One row per sentence with its distinct ``tokens`` in order, and the annotator."""
    token = F.struct("tok_idx", "word", F.coalesce("tag", F.lit("")).alias("tag"), "head_idx", F.lower("relation").alias("relation"))
    return tokens.groupBy(*SENTENCE).agg(F.min("annotator").alias("annotator"), F.array_sort(F.collect_set(token)).alias("tokens"))


def _contexts(place: Column) -> Column:
    """What is known of a token, from its tag alone to its neighbours' tags and the preposition before it."""
    def tag(offset: int) -> Column:
        return F.coalesce(F.get("tokens", place - 1 + offset)["tag"], F.lit("-"))

    before = F.filter(F.slice("tokens", 1, place - 1), lambda t: (t["tag"] == "IN") | t["tag"].startswith("VB"))
    last = F.try_element_at(before, F.lit(-1))
    preposition = F.when(last["tag"] == "IN", F.lower(last["word"])).otherwise("-")
    beside = F.concat_ws(" ", tag(-1), tag(0), tag(1))
    return F.array(tag(0), beside, F.concat_ws(" ", beside, preposition))


def _head(place: Column, head_idx: Column) -> Column:
    """The head relative to the token: its tag, and which of that tag it is to the right (1, 2 …) or left (-1, -2 …); step 0 is the root."""
    at = F.array_position(F.transform("tokens", lambda t: t["tok_idx"]), head_idx).cast("int")
    tag = F.get("tokens", at - 1)["tag"]

    def count(start: Column, length: Column) -> Column:
        return F.size(F.filter(F.slice("tokens", start, length), lambda t: t["tag"] == tag))

    step = F.when(at > place, count(place + 1, at - place)).when((at > 0) & (at < place), -count(at, place - at))
    return F.when(head_idx == 0, F.struct(F.lit("").alias("tag"), F.lit(0).alias("step"))).when(
        step.isNotNull(), F.struct(tag.alias("tag"), step.alias("step")))


def described_tokens(sentences: DataFrame) -> DataFrame:
    """Every token of ``parsed_sentences`` with its place, contexts and relative ``head`` (null if not annotated)."""
    rows = sentences.select("*", F.explode(F.sequence(F.lit(1), F.size("tokens"))).alias("place"))
    t, place = F.get("tokens", F.col("place") - 1), F.col("place")
    return rows.select(*SENTENCE, "annotator", "place", t.alias("t"), _contexts(place).alias("contexts"), _head(place, t["head_idx"]).alias("head"))


def head_counts(described: DataFrame) -> DataFrame:
    """How often each relative head and relation occurs in each context: annotator, level, context, head, relation, n."""
    known = described.where(F.col("head").isNotNull()).select(
        "annotator", "head", F.coalesce("t.relation", F.lit("")).alias("relation"), F.posexplode("contexts").alias("level", "context"))
    return known.groupBy("annotator", "level", "context", "head", "relation").agg(F.count("*").alias("n"))


def head_chances(wanted: DataFrame, counts: DataFrame, leave_out: bool) -> DataFrame:
    """Chances of the possible heads for each distinct annotator and context in ``wanted``.

    With ``leave_out`` an annotator's own counts are taken off the totals first. Returns
    annotator, context (the most detailed) and ``heads``: tag, step, chance and likeliest relation.
    """
    keys = ["level", "context", "head", "relation"]
    need = wanted.select("annotator", "contexts").distinct().select(
        "annotator", F.get("contexts", F.lit(LEVELS - 1)).alias("whole"), F.posexplode("contexts").alias("level", "context"))
    found = need.join(counts.groupBy(*keys).agg(F.sum("n").alias("n")), ["level", "context"])
    if leave_out:
        own = counts.select("annotator", *keys, F.col("n").alias("own"))
        found = found.join(own, ["annotator", *keys], "left").withColumn("n", F.col("n") - F.coalesce("own", F.lit(0))).where("n > 0")
    per_head = found.groupBy("annotator", "whole", "head", "relation").agg(
        *[F.sum(F.when(F.col("level") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(LEVELS)])
    context = Window.partitionBy("annotator", "whole")
    chance = F.lit(0.0)
    for i in range(LEVELS):
        seen = F.sum(f"n{i}").over(context)
        chance = F.when(seen > 0, (F.col(f"n{i}") + TRUST * chance) / (seen + (TRUST if i else 0))).otherwise(chance)
    heads = per_head.withColumn("chance", chance).groupBy("annotator", "whole", "head").agg(
        F.sum("chance").alias("chance"), F.max_by("relation", F.struct("chance", "relation")).alias("relation"))
    return heads.groupBy("annotator", "whole").agg(
        F.collect_list(F.struct("head.tag", "head.step", "chance", "relation")).alias("heads"))


def best_tree(arcs: list[dict[int, float]]) -> list[int]:
    """Heads of the tree with the greatest total score (Chu-Liu and Edmonds).

    ``arcs[i]`` has the score of each possible head of token i + 1; head 0 is the root. Cycles
    of best heads are merged into one node until none is left, then opened again in reverse.
    """
    into = {i + 1: dict(heads) for i, heads in enumerate(arcs)}
    merged = []
    while True:
        best = {v: max(heads, key=lambda h: (heads[h], -h)) for v, heads in into.items()}
        cycle = _cycle(best)
        if not cycle:
            break
        node, inside = len(arcs) + 1 + len(merged), set(cycle)
        enter, leave, joint = {}, {}, {}
        for v in cycle:
            held = into[v][best[v]]
            for h, score in into.pop(v).items():
                if h not in inside and score - held > joint.get(h, -math.inf):
                    joint[h], enter[h] = score - held, v
        for v, heads in into.items():
            out = [h for h in heads if h in inside]
            if out:
                leave[v] = max(out, key=lambda h: heads[h])
                heads[node] = heads[leave[v]]
                for h in out:
                    del heads[h]
        into[node] = joint
        merged.append((node, {v: best[v] for v in cycle}, enter, leave))
    for node, within, enter, leave in reversed(merged):
        head = best.pop(node)
        for v, h in leave.items():
            if best[v] == node:
                best[v] = h
        best |= within | {enter[head]: head}
    return [best[i + 1] for i in range(len(arcs))]


def _cycle(best: dict[int, int]) -> list[int]:
    seen: dict[int, int] = {0: 0}
    for start in best:
        path = []
        while start not in seen:
            seen[start] = id(path)
            path.append(start)
            start = best[start]
        if path and seen[start] == id(path):
            return path[path.index(start):]
        seen.update(dict.fromkeys(path, 0))
    return []


def choose_heads(tags: list[str], options: list[list[dict]]) -> tuple[list[int], list[str]]:
    """Head (its place, 0 for the root) and relation of each token of a sentence: one root, and every other token leads to it."""
    places = defaultdict(list)
    for i, tag in enumerate(tags, 1):
        places[tag].append(i)
    arcs, names = [], []
    for i, heads in enumerate(options, 1):
        # Neighbours keep every token within reach of any root.
        mine = {h: NEIGHBOUR for h in (i - 1, i + 1) if 0 < h <= len(tags)} | {0: NEIGHBOUR - ROOT_COST}
        relation = {}
        for o in heads or []:
            head, same = 0, places[o["tag"]]
            if o["step"]:
                k = bisect_left(same, i + (o["step"] > 0)) + o["step"] - (o["step"] > 0)
                if not 0 <= k < len(same):
                    continue
                head = same[k]
            mine[head] = math.log(o["chance"]) - (0 if head else ROOT_COST)
            relation[head] = o["relation"]
        arcs.append(mine)
        names.append(relation)
    found = best_tree(arcs)
    return found, [names[i].get(h) or ("dep" if h else "root") for i, h in enumerate(found)]


# Sentences turned into Python objects at a time; as such, the possible heads of their tokens take much memory.
PARSED_AT_ONCE = 100


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(start, PARSED_AT_ONCE) for b in batches for start in range(0, b.num_rows, PARSED_AT_ONCE)):
        columns = [[] for _ in range(5)]
        for text_id, sent_num, tokens in zip(*(batch.column(c).to_pylist() for c in (*SENTENCE, "tokens"))):
            index = [0, *(t["tok_idx"] for t in tokens)]
            heads, relations = choose_heads([t["tag"] for t in tokens], [t["heads"] for t in tokens])
            for column, values in zip(columns, ([text_id] * len(heads), [sent_num] * len(heads), index[1:], [index[h] for h in heads], relations)):
                column += values
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [*SENTENCE, "tok_idx", "head", "relation"])


def parse_tokens(described: DataFrame, counts: DataFrame, leave_out: bool = False) -> DataFrame:
    """A head and a relation for every token: text_id, sent_num, tok_idx, head (a tok_idx, 0 for the root), relation.

    ``described`` comes from ``described_tokens``, ``counts`` from ``head_counts``. With
    ``leave_out`` nothing that a sentence's own annotator marked is used for it.
    """
    ship_code(described.sparkSession)
    chances = small_side(head_chances(described, counts, leave_out))
    whole = F.get("contexts", F.lit(LEVELS - 1)) == F.col("whole")
    ready = described.alias("d").join(chances.alias("c"), F.col("d.annotator").eqNullSafe(F.col("c.annotator")) & whole, "left")
    token = F.struct("place", F.col("t.tok_idx").alias("tok_idx"), F.col("t.tag").alias("tag"), "heads")
    return ready.groupBy(*SENTENCE).agg(F.array_sort(F.collect_list(token)).alias("tokens")).mapInArrow(
        _parse, "text_id long, sent_num int, tok_idx int, head int, relation string")


def usual_distances(described: DataFrame) -> DataFrame:
    """For each annotator and tag, the head distance most frequent among the other annotators' tokens, the smallest on ties."""
    t = described.where(F.col("t.head_idx").isNotNull()).select("annotator", "t.tag", head_distance().alias("distance"))
    own = t.groupBy("annotator", "tag", "distance").agg(F.count("*").alias("own"))
    total = own.groupBy("tag", "distance").agg(F.sum("own").alias("n"))
    rest = t.select("annotator", "tag").distinct().join(total, "tag").join(own, ["annotator", "tag", "distance"], "left")
    rest = rest.withColumn("n", F.col("n") - F.coalesce("own", F.lit(0))).where("n > 0")
    return rest.groupBy("annotator", "tag").agg(F.max_by("distance", F.struct("n", -F.col("distance"))).alias("usual"))


def head_distance() -> Column:
    return F.when(F.col("t.head_idx") == 0, 0).otherwise(F.col("t.head_idx") - F.col("t.tok_idx"))


def score_parses(described: DataFrame, parsed: DataFrame) -> DataFrame:
    """How many annotated heads and relations were chosen right, per annotator, beside the usual distance of each tag."""
    gold = described.where(F.col("t.head_idx").isNotNull()).select(
        *SENTENCE, "annotator", "t.tok_idx", "t.tag", "t.head_idx", F.col("t.relation").alias("true_relation"), head_distance().alias("distance"))
    rows = gold.join(parsed, [*SENTENCE, "tok_idx"]).join(small_side(usual_distances(described)), ["annotator", "tag"], "left")
    right = F.col("head") == F.col("head_idx")
    return rows.groupBy("annotator").agg(
        F.count("*").alias("n_tokens"), F.count_if(right).alias("n_correct"),
        F.count_if(right & (F.col("relation") == F.col("true_relation"))).alias("n_labelled"),
        (F.count_if(right) / F.count("*")).alias("accuracy"), F.count_if(F.col("distance") == F.col("usual")).alias("n_base"))

"""Population operators on island tables, as window, filter and array expressions.

A population table has one row per individual: ``run_id, island, ind_id, genes,
fitness`` (plus whatever the caller carries). Every operator works on all runs
and islands at once; ``Window.partitionBy("run_id", "island")`` confines each
decision to one island, so islands never interact (there is no migration).
Random choices use the coordinate draws of ``halyard.functions.draws``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions import draws as dr
from halyard.operators.knapsack import score

ISLAND = ["run_id", "island"]

# Strategy of an island by its number modulo three: (selection, mutation).
STRATEGIES = [("top", "one_point"), ("random", "one_point"), ("clone_best", "none")]


def selection_of(island: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s, _ in STRATEGIES]), F.pmod(island, F.lit(len(STRATEGIES))))


def mutation_of(island: Column) -> Column:
    return F.get(F.array(*[F.lit(m) for _, m in STRATEGIES]), F.pmod(island, F.lit(len(STRATEGIES))))


def island_strategies(runs: DataFrame) -> DataFrame:
    """One row per run and island ``0 .. num_populations - 1`` with its strategies."""
    islands = runs.select(
        "run_id", F.explode(F.sequence(F.lit(0), F.col("num_populations") - 1)).alias("island"))
    return islands.select(
        "run_id", F.col("island").cast("int"),
        selection_of(F.col("island")).alias("selection"), mutation_of(F.col("island")).alias("mutation"))


def rank(pop: DataFrame, group: list[str] = ISLAND) -> DataFrame:
    """Add ``rank`` (fitness descending, then ind_id) and the group size ``n``."""
    w = Window.partitionBy(*group)
    return pop.withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("fitness").desc(), F.col("ind_id")))
    ).withColumn("n", F.count(F.lit(1)).over(w).cast("int"))


def parent_count(n: Column, fraction: Column) -> Column:
    """``k = floor(n * fraction)`` in double arithmetic on the widened 32-bit fraction."""
    return F.floor(n.cast("double") * fraction).cast("int")


def select_top(ranked: DataFrame) -> DataFrame:
    """The best ``k`` of each island; ``slot = rank - 1``."""
    return ranked.where(F.col("rank") <= F.col("k")).withColumn("slot", (F.col("rank") - 1).cast("int"))


def select_random(ranked: DataFrame, seed: int, round_no: Column) -> DataFrame:
    """Exactly ``k`` distinct individuals per island, uniformly, in random slot order."""
    d = dr.draw(seed, dr.SELECT, F.col("run_id"), F.col("island"), F.col("ind_id"), round_no)
    w = Window.partitionBy(*ISLAND).orderBy(d, F.col("ind_id"))
    picked = ranked.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
    return picked.where(F.col("slot") < F.col("k"))


def select_clone_best(ranked: DataFrame) -> DataFrame:
    """``k`` copies of each island's best individual, slots ``0 .. k-1``."""
    best = ranked.where((F.col("rank") == 1) & (F.col("k") > 0))
    slots = best.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    return slots.withColumn("slot", F.col("slot").cast("int"))


def select_by_strategy(ranked: DataFrame, seed: int, round_no: Column) -> DataFrame:
    """Parents of every island by its own selection strategy."""
    sel = selection_of(F.col("island"))
    return (
        select_top(ranked.where(sel == "top"))
        .unionByName(select_random(ranked.where(sel == "random"), seed, round_no))
        .unionByName(select_clone_best(ranked.where(sel == "clone_best")))
    )


def pair_parents(selected: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Slots 2j and 2j+1 form pair j; an odd last slot has no mate."""
    w = Window.partitionBy(*ISLAND).orderBy("slot")
    even = F.col("slot") % 2 == 0
    out = selected.withColumn("pair", F.floor(F.col("slot") / 2).cast("int"))
    mate = {c: F.when(even, F.lead(c).over(w)).otherwise(F.lag(c).over(w)) for c in ("slot", "ind_id", *carry)}
    for c, expr in mate.items():
        out = out.withColumn(f"mate_{c}", expr)
    return out


def crossover(pairs: DataFrame, seed: int, round_no: Column) -> DataFrame:
    """One child per parent: own genes before the pair's cut, the mate's from it on.

    Needs ``genes`` and ``mate_genes``; the cut is drawn per pair from ``0 .. L-1``.
    Unpaired slots pass through with ``cut`` null.
    """
    length = F.size("genes")
    cut = F.pmod(dr.draw(seed, dr.CUT, F.col("run_id"), F.col("island"), F.col("pair"), round_no),
                 length.cast("long")).cast("int")
    paired = F.col("mate_slot").isNotNull()
    cut = F.when(paired, cut)
    child = F.concat(F.slice("genes", 1, F.col("cut")), F.slice("mate_genes", F.col("cut") + 1, length - F.col("cut")))
    return pairs.withColumn("cut", cut).withColumn("genes", F.when(paired, child).otherwise(F.col("genes")))


def flip_at(genes: Column, pos: Column) -> Column:
    return F.transform(genes, lambda g, i: F.when(i == pos, (F.lit(1) - g).cast("tinyint")).otherwise(g))


def mutate_one_point(children: DataFrame, seed: int, round_no: Column, mut_prob: Column) -> DataFrame:
    """On ``one_point`` islands, flip one uniformly drawn position of each crossed child
    with probability ``1 - mut_prob`` (mutation happens when a uniform draw is at least
    ``mut_prob``). Pass-through rows and ``none`` islands are unchanged."""
    hit = dr.uniform(seed, dr.MUTATE_HIT, F.col("run_id"), F.col("island"), F.col("slot"), round_no) >= mut_prob
    pos = F.pmod(dr.draw(seed, dr.MUTATE_POS, F.col("run_id"), F.col("island"), F.col("slot"), round_no),
                 F.size("genes").cast("long")).cast("int")
    active = (mutation_of(F.col("island")) == "one_point") & F.col("cut").isNotNull() & hit
    flipped = F.when(active, pos)
    return children.withColumn("flipped_pos", flipped).withColumn(
        "genes", F.when(F.col("flipped_pos").isNotNull(), flip_at(F.col("genes"), F.col("flipped_pos")))
        .otherwise(F.col("genes")))


def _ordered_union(incumbents: DataFrame, children: DataFrame) -> DataFrame:
    return incumbents.withColumn("source", F.lit("incumbent")).unionByName(
        children.withColumn("source", F.lit("child")))


def replace_elitist(incumbents: DataFrame, children: DataFrame) -> DataFrame:
    """Best ``n`` (the incumbent count) of children plus incumbents per island;
    incumbents first on ties, then ind_id ascending; duplicates of genes are kept."""
    u = _ordered_union(incumbents, children)
    island = Window.partitionBy(*ISLAND)
    n = F.count(F.when(F.col("source") == "incumbent", 1)).over(island)
    order = island.orderBy(F.col("fitness").desc(), (F.col("source") == "child").cast("int"), F.col("ind_id"))
    return (
        u.withColumn("_n", n).withColumn("_pos", F.row_number().over(order))
        .where(F.col("_pos") <= F.col("_n")).drop("_pos", "_n")
    )


def _child_count(children: DataFrame) -> DataFrame:
    return children.groupBy(*ISLAND).agg(F.count(F.lit(1)).alias("_m"))


def replace_worst(incumbents: DataFrame, children: DataFrame) -> DataFrame:
    """Best ``n - m`` incumbents plus all ``m`` children (incumbents alone when m > n)."""
    return _replace(incumbents, children, F.col("fitness").desc(), seed=None)


def replace_random(incumbents: DataFrame, children: DataFrame, seed: int, round_no: Column) -> DataFrame:
    """``n - m`` random incumbents plus all ``m`` children (incumbents alone when m > n)."""
    return _replace(incumbents, children, None, seed=seed, round_no=round_no)


def _replace(incumbents, children, order, seed=None, round_no=None) -> DataFrame:
    w = Window.partitionBy(*ISLAND)
    inc = incumbents.withColumn("_n", F.count(F.lit(1)).over(w)).join(_child_count(children), ISLAND, "left")
    inc = inc.withColumn("_m", F.coalesce("_m", F.lit(0)))
    if seed is None:
        key = [order, F.col("ind_id")]
    else:
        key = [dr.draw(seed, dr.REPLACE, F.col("run_id"), F.col("island"), F.col("ind_id"), round_no),
               F.col("ind_id")]
    inc = inc.withColumn("_pos", F.row_number().over(w.orderBy(*key)))
    kept = inc.where((F.col("_m") > F.col("_n")) | (F.col("_pos") <= F.col("_n") - F.col("_m")))
    sizes = inc.select(*ISLAND, "_n", "_m").distinct()
    ch = children.join(sizes, ISLAND).where(F.col("_m") <= F.col("_n"))
    cols = [c for c in incumbents.columns]
    return _ordered_union(kept.select(*cols), ch.select(*cols))


def evolve_round(pop: DataFrame, settings: DataFrame, seed: int, round_no: int, objective=None) -> DataFrame:
    """One round on every island whose run still has rounds left.

    ``pop``: ``run_id, island, ind_id, genes, fitness, total_weight``.
    ``settings``: one row per run with ``rounds, selection_percentage, mut_prob,
    max_weight, values, weights``. Islands of finished runs pass through.
    ``objective`` (a Column function of the genes) replaces the knapsack fitness of
    the children; the incumbents must then carry fitness by the same objective.
    """
    r = F.lit(round_no)
    s = settings.select("run_id", "rounds", "selection_percentage", "mut_prob", "max_weight", "values", "weights")
    active = pop.join(s.where(F.col("rounds") >= round_no).select("run_id"), "run_id", "left_semi")
    done = pop.join(s.where(F.col("rounds") >= round_no).select("run_id"), "run_id", "left_anti")
    ranked = rank(active).join(s, "run_id").withColumn(
        "k", parent_count(F.col("n"), F.col("selection_percentage")))
    parents = select_by_strategy(ranked, seed, r)
    pairs = pair_parents(parents, carry=("genes",))
    children = mutate_one_point(crossover(pairs, seed, r), seed, r, F.col("mut_prob"))
    children = score(children.withColumn("ind_id", (r * F.col("n") + F.col("slot")).cast("long")))
    if objective is not None:
        children = children.withColumn("fitness", objective(F.col("genes")))
    cols = ["run_id", "island", "ind_id", "genes", "fitness", "total_weight"]
    kept = replace_elitist(active.select(*cols), children.select(*cols)).select(*cols)
    return kept.unionByName(done.select(*cols))

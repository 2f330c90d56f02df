"""Shallow syntax and semantics over tagged tokens: dependency edges, span heads,
mention chains, natural-logic polarity and relation triples.

These restate what a trained parser would produce as rules over part-of-speech
tags, each a window over one sentence (or document) plus joins. They are
deterministic and explainable, and much weaker than trained models.

Frames that would end at ``unboundedFollowing`` are written as running frames
over the reversed order, which Spark evaluates in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.joins import small_side

SENT = ["doc_id", "sent_num"]


def _is_verb(tag: Column) -> Column:
    return tag.startswith("VB") | (tag == "MD")


def _is_noun(tag: Column) -> Column:
    return tag.startswith("NN") | tag.isin("PRP", "CD")


def _is_modifier(tag: Column) -> Column:
    return tag.isin("DT", "PDT", "PRP$", "POS", "WDT") | tag.startswith("JJ")


def _relation(dep_tag: Column, dep_idx: Column, head_idx: Column, head_is_verb: Column) -> Column:
    return (
        F.when(dep_tag.isin("DT", "PDT", "WDT"), F.lit("det"))
        .when(dep_tag.isin("PRP$", "POS"), F.lit("nmod:poss"))
        .when(dep_tag.startswith("JJ"), F.lit("amod"))
        .when(_is_noun(dep_tag) & head_is_verb & (dep_idx < head_idx), F.lit("nsubj"))
        .when(_is_noun(dep_tag) & head_is_verb, F.lit("obj"))
        .when(dep_tag.isin(".", ",", ":", "SYM") | (dep_tag == "``") | (dep_tag == "''"), F.lit("punct"))
        .when(dep_tag.startswith("RB"), F.lit("advmod"))
        .when(dep_tag.isin("IN", "TO"), F.lit("case"))
        .when(dep_tag == "CC", F.lit("cc"))
        .when(_is_verb(dep_tag), F.lit("aux"))
        .otherwise(F.lit("dep"))
    )


def dependency_edges(tagged: DataFrame) -> DataFrame:
    """Head -> dependent edges, one per non-root token (a tree per sentence).

    The root is the first verb, else the last noun, else token 1. Determiners,
    possessives and adjectives attach to the next noun; nouns to the nearest verb
    (the earlier one on equal distance); everything else to the root.
    """
    t = with_heads(tagged).where(F.col("head").isNotNull())
    return t.select(
        *SENT,
        F.col("head.word").alias("source"), F.col("head.tok_idx").cast("int").alias("source_index"),
        _relation(F.col("tag"), F.col("tok_idx"), F.col("head.tok_idx"), _is_verb(F.col("head.tag"))).alias("relation"),
        F.col("word").alias("target"), F.col("tok_idx").cast("int").alias("target_index"),
        F.lit(1.0).alias("weight"),
    )


def with_heads(tagged: DataFrame) -> DataFrame:
    """Tokens with their ``head`` (tok_idx, word, tag), null for the root; see ``dependency_edges``.

    Windows carry the heads' words along with their places, so no token is looked up again.
    """
    sent = Window.partitionBy(*SENT)
    fwd = sent.orderBy("tok_idx").rowsBetween(Window.unboundedPreceding, -1)
    back = sent.orderBy(F.col("tok_idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    token = F.struct("tok_idx", "word", "tag")
    verb, noun = F.when(_is_verb(F.col("tag")), token), F.when(_is_noun(F.col("tag")), token)
    t = tagged.select(
        *SENT, "tok_idx", "word", "tag",
        F.coalesce(F.min(verb).over(sent), F.max(noun).over(sent), F.min(token).over(sent)).alias("_root"),
        F.last(verb, ignorenulls=True).over(fwd).alias("_prev_verb"), F.last(verb, ignorenulls=True).over(back).alias("_next_verb"),
        F.last(noun, ignorenulls=True).over(back).alias("_next_noun"))
    prev_gap = F.col("tok_idx") - F.col("_prev_verb.tok_idx")
    next_gap = F.col("_next_verb.tok_idx") - F.col("tok_idx")
    nearest_verb = F.when(next_gap < prev_gap, F.col("_next_verb")).otherwise(F.coalesce("_prev_verb", "_next_verb"))
    head = (
        F.when(_is_modifier(F.col("tag")) & F.col("_next_noun").isNotNull(), F.col("_next_noun"))
        .when(_is_noun(F.col("tag")) & nearest_verb.isNotNull(), nearest_verb)
        .otherwise(F.col("_root"))
    )
    return t.select(*SENT, "tok_idx", "word", "tag", F.when(F.col("tok_idx") != F.col("_root.tok_idx"), head).alias("head"))


def span_heads(spans: DataFrame, tagged: DataFrame) -> DataFrame:
    """Head token of each valid span: the last token of the span whose head lies outside it.

    Spans are 0-based and half-open; ``head_index`` is 0-based like the span. Each sentence
    becomes one row with its words and heads, which its spans then look into.
    """
    token = F.struct("tok_idx", "word", F.col("head.tok_idx").alias("head"))
    sentences = with_heads(tagged).groupBy(*SENT).agg(F.sort_array(F.collect_list(token)).alias("_t"))
    s = spans.join(sentences, SENT, "left")
    start, end = F.col("span_start"), F.col("span_end")
    valid = F.coalesce((end > start) & (start >= 0) & (end <= F.size("_t")), F.lit(False))
    outside = F.filter(F.slice("_t", start + 1, end - start), lambda t: t["head"].isNull() | (t["head"] <= start) | (t["head"] > end))
    s = s.withColumn("valid", valid).withColumn("_head", F.when(F.col("valid"), F.element_at(outside, -1)))
    return s.select("span_id", *SENT, "valid", (F.col("_head.tok_idx") - 1).cast("int").alias("head_index"), F.col("_head.word").alias("head_word"))


PRONOUNS = {
    "he": "PERSON", "him": "PERSON", "his": "PERSON", "she": "PERSON", "her": "PERSON",
    "it": "THING", "its": "THING",
}


def coref_chains(mentions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Chains of mentions per document, each with its representative mention.

    Named mentions with the same normalised text form one chain. A pronoun joins
    the chain of the latest earlier mention it can refer to (he/she/him/her/his to
    a PERSON, it/its to a LOCATION or ORGANIZATION). The representative is the
    longest named mention, the earliest on ties; chains need two mentions.
    """
    named = mentions.select(
        "doc_id", "sent_num", "start_idx", "end_idx", "mention", "norm", "entity",
        F.lit(False).alias("is_pronoun"),
        F.when(F.col("entity") == "PERSON", F.lit("PERSON")).otherwise(F.lit("THING")).alias("_kind"),
    )
    pron_kind = F.create_map(*[x for k, v in PRONOUNS.items() for x in (F.lit(k), F.lit(v))])
    pron = tokens.where(F.col("norm").isin(*PRONOUNS)).select(
        "doc_id", "sent_num", F.col("tok_idx").alias("start_idx"), F.col("tok_idx").alias("end_idx"),
        F.col("word").alias("mention"), F.lit(None).cast("string").alias("norm"),
        F.lit(None).cast("string").alias("entity"), F.lit(True).alias("is_pronoun"),
        pron_kind[F.col("norm")].alias("_kind"),
    )
    u = named.unionByName(pron)
    before = Window.partitionBy("doc_id").orderBy("sent_num", "start_idx", "is_pronoun").rowsBetween(
        Window.unboundedPreceding, -1)
    last_person = F.last(F.when(~F.col("is_pronoun") & (F.col("_kind") == "PERSON"), F.col("norm")),
                         ignorenulls=True).over(before)
    last_thing = F.last(F.when(~F.col("is_pronoun") & (F.col("_kind") == "THING"), F.col("norm")),
                        ignorenulls=True).over(before)
    u = u.withColumn("_chain", F.when(~F.col("is_pronoun"), F.col("norm"))
                     .when(F.col("_kind") == "PERSON", last_person).otherwise(last_thing))
    u = u.where(F.col("_chain").isNotNull())
    chain = Window.partitionBy("doc_id", "_chain")
    rep_key = F.when(~F.col("is_pronoun"), F.struct(
        (-F.length("mention")).alias("neg_len"), F.col("sent_num"), F.col("start_idx"), F.col("mention")))
    u = (
        u.withColumn("_size", F.count(F.lit(1)).over(chain))
        .withColumn("_rep", F.min(rep_key).over(chain))
        .where(F.col("_size") >= 2)
    )
    return u.select(
        "doc_id", F.col("_chain").alias("chain"), F.col("_rep.mention").alias("representative"),
        "sent_num", F.col("start_idx").cast("int"), F.col("end_idx").cast("int"), "mention", "is_pronoun",
        F.col("_size").cast("int").alias("chain_size"),
    )


CLAUSE_BREAKS = (",", ";", ":", ".", "!", "?")


def polarity_marks(tagged: DataFrame, triggers: DataFrame) -> DataFrame:
    """Natural-logic polarity of every token: ``up``, ``down`` or ``flat``.

    Within a clause (tokens between punctuation marks): ``flat`` after a
    non-monotone trigger; otherwise ``down`` after an odd number of downward
    triggers (negators); a universal quantifier also flips the tokens of the next
    noun phrase, up to and including its first noun; otherwise ``up``.
    ``triggers`` holds ``term, kind`` with kinds ``negator``, ``nonmonotone`` and
    ``universal``.
    """
    trig = small_side(triggers.where(F.col("kind").isin("negator", "nonmonotone", "universal"))
                      .groupBy("term").agg(F.min("kind").alias("_kind")).withColumnRenamed("term", "norm"))
    t = tagged.join(trig, "norm", "left")
    sent = Window.partitionBy(*SENT).orderBy("tok_idx")
    is_break = F.col("word").isin(*CLAUSE_BREAKS).cast("int")
    t = t.withColumn("_clause", F.coalesce(F.sum(is_break).over(sent.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)))
    clause = Window.partitionBy(*SENT, "_clause").orderBy("tok_idx").rowsBetween(Window.unboundedPreceding, -1)
    t = (
        t.withColumn("_neg", F.coalesce(F.sum((F.col("_kind") == "negator").cast("int")).over(clause), F.lit(0)))
        .withColumn("_flat", F.coalesce(F.max((F.col("_kind") == "nonmonotone").cast("int")).over(clause), F.lit(0)))
        .withColumn("_univ", F.max(F.when(F.col("_kind") == "universal", F.col("tok_idx"))).over(clause))
        .withColumn("_noun", F.max(F.when(_is_noun(F.col("tag")), F.col("tok_idx"))).over(clause))
    )
    in_restrictor = F.col("_univ").isNotNull() & (F.col("_noun").isNull() | (F.col("_noun") < F.col("_univ")))
    flips = F.col("_neg") + in_restrictor.cast("int")
    polarity = (
        F.when(F.col("_flat") > 0, F.lit("flat"))
        .when(flips % 2 == 1, F.lit("down"))
        .otherwise(F.lit("up"))
    )
    return t.select(*SENT, "tok_idx", "word", polarity.alias("polarity"))


def _chunk_class(tag: Column) -> Column:
    return (
        F.when(_is_noun(tag) | _is_modifier(tag), F.lit("N"))
        .when(_is_verb(tag) | tag.startswith("RB"), F.lit("V"))
        .when(tag.isin("IN", "TO"), F.lit("P"))
        .otherwise(F.lit("O"))
    )


# Constant confidence of each extraction pattern.
PATTERN_CONFIDENCE = {"N V P N": 1.0, "N V N": 0.9}


def relation_triples(tagged: DataFrame) -> DataFrame:
    """Subject, relation and target from noun-verb(-preposition)-noun chunk runs.

    Tokens are grouped into runs of one chunk class (noun phrase, verb group,
    preposition) with ``lag`` and a running sum; a triple is a noun run followed by
    a verb run (adverbs alone are none), an optional preposition run, and another noun run.
    """
    sent = Window.partitionBy(*SENT).orderBy("tok_idx")
    t = tagged.withColumn("_cls", _chunk_class(F.col("tag")))
    t = t.withColumn("_run", F.sum((F.col("_cls") != F.coalesce(F.lag("_cls").over(sent), F.lit(""))).cast("int"))
                     .over(sent.rowsBetween(Window.unboundedPreceding, 0)))
    runs = t.groupBy(*SENT, "_run", "_cls").agg(
        F.array_sort(F.collect_list(F.struct("tok_idx", "word"))).alias("_w"),
        F.max(_is_noun(F.col("tag")).cast("int")).alias("_has_noun"),
        F.max(_is_verb(F.col("tag")).cast("int")).alias("_has_verb"),
    ).select(*SENT, "_run", "_cls", F.array_join(F.transform("_w", lambda x: x["word"]), " ").alias("text"),
             "_has_noun", "_has_verb")
    rw = Window.partitionBy(*SENT).orderBy("_run")
    nxt = {i: {c: F.lead(c, i).over(rw) for c in ("_cls", "text", "_has_noun", "_has_verb")} for i in (1, 2, 3)}
    subj = (F.col("_cls") == "N") & (F.col("_has_noun") == 1)
    verb = (nxt[1]["_cls"] == "V") & (nxt[1]["_has_verb"] == 1)
    nvpn = subj & verb & (nxt[2]["_cls"] == "P") & (nxt[3]["_cls"] == "N") & (nxt[3]["_has_noun"] == 1)
    nvn = subj & verb & (nxt[2]["_cls"] == "N") & (nxt[2]["_has_noun"] == 1)
    r = runs.select(
        *SENT, F.col("_run").alias("run"), F.col("text").alias("subject"),
        F.when(nvpn, F.concat_ws(" ", nxt[1]["text"], nxt[2]["text"])).when(nvn, nxt[1]["text"]).alias("relation"),
        F.when(nvpn, nxt[3]["text"]).when(nvn, nxt[2]["text"]).alias("target"),
        F.when(nvpn, F.lit(PATTERN_CONFIDENCE["N V P N"])).when(nvn, F.lit(PATTERN_CONFIDENCE["N V N"]))
        .alias("confidence"),
    )
    return r.where(F.col("relation").isNotNull()).select(*SENT, "subject", "relation", "target", "confidence")

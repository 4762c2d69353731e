"""Mix sources to target weights with hierarchical token budgets.

Documents form a tree of domains, languages and sources.  A budget is divided
from the root down: siblings share their parent's tokens by weight, and one that
has too few for its share leaves the rest to its siblings.  A parent never gets
more than all below it can supply, so a shortage reaches other branches only
once the siblings are used up.  Each source then takes its documents in an order
drawn anew for every epoch from a seed, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import read, stored

LEVELS = ("domain", "lang", "source")
# The order of a source is first cut by its leading bits, so that no task has to sort a whole source.
_SLICE_BITS = 12


def count_words(text: Column) -> Column:
    """Words of a text, as a measure of its tokens; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _divided(nodes: DataFrame, parent: str, child: str) -> DataFrame:
    """``child, budget`` for siblings ``parent, budget, child, supply, weight``.

    Siblings stand in the order of supply for each unit of weight.  The level at
    which the rest of the budget would meet the rest of the weights is highest
    where the first one is not used up; that level holds for all.
    """
    order = Window.partitionBy(parent).orderBy((F.col("supply") / F.col("weight")), child)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0))) / F.sum("weight").over(after)
    return nodes.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy(parent))).select(
        child, F.least(F.col("supply"), F.col("weight") * F.col("level")).alias("budget")
    )


def divide_budget(
    leaves: DataFrame, budget: float, levels: Sequence[str] = LEVELS, weights: Mapping[str, Mapping[str, float]] | None = None
) -> DataFrame:
    """``leaf, budget`` for rows ``leaf, path, supply``, where ``path`` is an array with a name for each level."""
    weights = weights or {}
    top = leaves.agg(F.least(F.lit(float(budget)), F.sum("supply")).alias("budget")).select(F.lit("").alias("node0"), "budget")
    prefix = lambda depth: F.to_json(F.slice("path", 1, depth)) if depth else F.lit("")
    for depth, level in enumerate(levels, 1):
        known = weights.get(level, {})
        name = F.element_at("path", depth)
        weight = F.lit(1.0)
        for value, w in known.items():
            if w <= 0:
                raise ValueError(f"weight of {value!r} must be above 0; leave its rows out instead")
            weight = F.when(name == value, F.lit(float(w))).otherwise(weight)
        nodes = leaves.groupBy(prefix(depth - 1).alias(f"node{depth - 1}"), prefix(depth).alias(f"node{depth}")).agg(
            F.sum("supply").alias("supply"), F.first(weight).alias("weight")
        )
        top = _divided(nodes.join(top, f"node{depth - 1}"), f"node{depth - 1}", f"node{depth}")
    return top.select(F.col(f"node{len(levels)}").alias("leaf"), "budget")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    budget_share: float = 1.0,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    max_epochs: int = 1,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The chosen documents with all their columns and ``mix_epoch``, the pass over its source that chose a row.

    ``levels`` gives the tree's levels from the root down; a null is a name like
    others.  ``weights`` are by level and name, 1 where none is given, and count
    against those of siblings.  The budget is ``budget_share`` of all tokens; a
    source is read up to ``max_epochs`` times.  It takes documents while those
    before them leave something of its budget, so it exceeds it by a part of one
    document at most; equal rows stand together.  Documents without a word
    cost nothing and are chosen with those around them.
    """
    columns = [c for c in docs.columns if c != "mix_epoch"]  # an earlier mix's column gives way
    # JSON keeps null apart from any name
    path = F.array(*[c.cast("string") for c in levels.values()])
    tagged = docs.select(
        F.struct(*[F.col(c) for c in columns]).alias("_row"), F.to_json(path).alias("leaf"), path.alias("path"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("code"), F.col(text_col).alias("_text"),
    )
    slim = stored(tagged.select("leaf", "path", "code", count_words(F.col("_text")).alias("tokens")))
    leaves = stored(slim.groupBy("leaf").agg(F.first("path").alias("path"), F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = divide_budget(leaves.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs))), budget_share * total, list(levels), weights)
    # whole passes, then a part of one; half a token is lost to rounding
    passes = F.floor((F.col("budget") + 0.5) / F.greatest("tokens", F.lit(1)))
    empty = F.col("tokens") == 0
    plan = stored(
        leaves.join(budgets, "leaf").withColumn("passes", F.when(empty, F.lit(1)).otherwise(passes))
        .select("leaf", "passes", F.when(empty, F.lit(0.0)).otherwise(F.col("budget") - F.col("passes") * F.col("tokens")).alias("rest"))
    )
    place = F.xxhash64(F.lit(seed), F.col("passes"), F.col("code"))
    part = F.shiftright(place, 64 - _SLICE_BITS)

    # the slice of the order in which the budget ends, then the last place in it that is still taken
    slices = slim.join(plan, "leaf").filter("rest > 0.5").groupBy("leaf", part.alias("part"), "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = slices.withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0))).filter(F.col("before") < F.col("rest"))
    last = stored(ends.groupBy("leaf").agg(F.max_by(F.struct("part", (F.col("rest") - F.col("before")).alias("left")), "part").alias("end"))
                  .select("leaf", F.col("end.part").alias("part"), F.col("end.left").alias("left")))
    edge = slim.join(plan, "leaf").withColumn("part", part).join(last, ["leaf", "part"]).groupBy("leaf", place.alias("place"), "left").agg(F.sum("tokens").alias("tokens"))
    up_to = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = edge.withColumn("before", F.coalesce(F.sum("tokens").over(up_to), F.lit(0))).filter(F.col("before") < F.col("left")).groupBy("leaf").agg(F.max("place").alias("cut"))
    decided = stored(plan.join(cuts, "leaf", "left").select("leaf", "passes", "cut"))

    chosen = tagged.join(decided, "leaf").withColumn("times", F.col("passes") + F.coalesce(place <= F.col("cut"), F.lit(False)).cast("long"))
    epochs = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
    return chosen.filter("times > 0").select("_row", epochs.alias("mix_epoch")).select("_row.*", "mix_epoch")


def source_levels() -> dict[str, Column]:
    """Domain, language and source of documents; the domain is a source's name without its trailing number."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"), "source": F.col("source")}


# Languages other than English count more than their share of the text.
LANGUAGE_WEIGHTS = {"lang": {"en": 2.0}}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, domain, lang, source, epoch`` of a mix as large as the corpus, with up to 3 passes over a source."""
    chosen = mix_sources(docs.select("doc_id", "text", "lang", "source"), source_levels(), 1.0, LANGUAGE_WEIGHTS, max_epochs=3)
    return chosen.select("doc_id", source_levels()["domain"].alias("domain"), "lang", "source", F.col("mix_epoch").alias("epoch"))


def mixed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_documents(read(spark, tables_dir, "documents"))

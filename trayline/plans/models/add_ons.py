"""Recommend add-ons for the items already in a basket, using association rules.

In each basket with multiple distinct items, the cheapest is treated as the add-on and the rest as
the main purchase. Each of those other items is a rule antecedent (the ``cue`` column), as is the
combination of site and meal period. Rules are scored by how often the add-on occurs with the
antecedent, and each candidate takes the score of its best matching rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from trayline.operators.partitioning import by_hash
from trayline.operators.ranking import top_k
from trayline.operators.skew import join_dimension
from trayline.plans.baskets.contents import to_baskets
from trayline.plans.sites.checks import in_latest_days, timed_checks
from trayline.sources.scratch import materialize

# Start hours of the breakfast, lunch, dinner and night periods.
MEAL_START_HOURS = (5, 11, 16, 21)

# Pseudo-count added to the confidence denominator to penalize rare antecedents.
_CONFIDENCE_SMOOTHING = 10
# Subtracted from each count to discount chance co-occurrence, so a single one scores near zero.
_BASELINE_FACTOR = 0.9
# Items are the strongest signal, followed by site and meal period, then overall popularity.
_ANTECEDENT_WEIGHTS = {"item": 1.0, "occasion": 0.5, "any": 0.1}
_SITE_ANTECEDENT_KEY = ["cost_center", "kind", "cue"]


def basket_completion(
    named_lines: DataFrame, checks: DataFrame, test_days: int = 90, k: int = 5
) -> DataFrame:
    """Return the held-out add-on and top ``k`` suggestions per basket in the last ``test_days``.

    Training uses earlier baskets only. Items the site has already sold rank above all others.
    """
    check_context = timed_checks(checks).select(
        "transaction_id",
        "cost_center",
        _meal_period(F.hour("sold_at")).alias("meal"),
        in_latest_days(checks, test_days).alias("is_test"),
    )
    orders = to_baskets(named_lines, "gross_revenue").labelled(check_context)
    agg_exprs = (
        F.min(struct("gross_revenue", "item"))["item"].alias("hidden_item"),
        (count("*") - 1).alias("visible_count"),
    )
    summaries = orders.transform(
        lambda df: df.groupBy(*check_context.columns).agg(*agg_exprs)
    )
    baskets = materialize(summaries.members().filter("visible_count > 0"))
    order_items = orders.transform(lambda df: df.select("transaction_id", "item"))
    visible_items = (
        order_items.labelled(baskets).members().filter("item != hidden_item")
    )
    antecedents = materialize(_cues(baskets, visible_items))

    train_items = orders.members().filter("NOT is_test")
    menus = materialize(train_items.select("cost_center", "item").distinct())
    rules = _learn_rules(antecedents.filter("NOT is_test"))
    suggestions = _recommend_add_ons(antecedents.filter("is_test"), rules, menus, k)
    return (
        baskets.filter("is_test")
        .join(suggestions, "transaction_id", "left")
        .withColumn("suggestions", coalesce("names", array()))
        .select("transaction_id", "hidden_item", "suggestions")
    )


def _meal_period(hour: Column) -> Column:
    return sum((hour >= start).cast("int") for start in MEAL_START_HOURS) % len(
        MEAL_START_HOURS
    )


def _cues(baskets: DataFrame, visible_items: DataFrame) -> DataFrame:
    """Return one row per basket and antecedent."""

    def select_antecedent(df: DataFrame, kind: str, antecedent: Column) -> DataFrame:
        return df.select(
            *baskets.columns, lit(kind).alias("kind"), antecedent.alias("cue")
        )

    return (
        select_antecedent(visible_items, "item", col("item"))
        .unionByName(
            select_antecedent(
                baskets, "occasion", concat_ws(" ", "meal", "cost_center")
            )
        )
        .unionByName(select_antecedent(baskets, "any", lit("")))
    )


def _learn_rules(antecedents: DataFrame) -> DataFrame:
    """Score each pair of antecedent and add-on ``item`` by weighted, smoothed confidence."""
    counts = materialize(
        antecedents.groupBy("kind", "cue", col("hidden_item").alias("item")).count()
    )
    antecedent_counts = materialize(
        counts.groupBy("kind", "cue").agg(F.sum("count").alias("seen"))
    )
    weight = coalesce(
        *(when(col("kind") == kind, w) for kind, w in _ANTECEDENT_WEIGHTS.items())
    )
    score = (
        weight
        * (col("count") - _BASELINE_FACTOR)
        / (col("seen") + _CONFIDENCE_SMOOTHING)
    )
    return join_dimension(counts, antecedent_counts, ["kind", "cue"]).withColumn(
        "score", score
    )


def _recommend_add_ons(
    antecedents: DataFrame, rules: DataFrame, menus: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` add-ons per basket, excluding items already in it.

    Only each antecedent's top ``depth`` add-ons are considered, plus the next one as an upper bound
    on the rest (``stands_in``). A basket is resolved once its top ``k`` contains no upper-bound row;
    the few unresolved baskets are retried at a greater depth.
    """
    key_cols = ["transaction_id", "item", "stands_in"]
    visible_items = antecedents.filter("kind = 'item'").select(
        "transaction_id", col("cue").alias("item"), lit(False).alias("stands_in")
    )
    resolved = []
    depth = 2 * k
    visible_count = visible_items.count()
    while True:
        matches = join_dimension(
            antecedents,
            _top_add_ons(antecedents, rules, menus, depth + 1),
            _SITE_ANTECEDENT_KEY,
        )
        matches = matches.withColumn("stands_in", col("place") > depth)
        # Union in the basket's own items with a null merit, which marks them for exclusion below.
        combined = matches.select(*key_cols, "merit").unionByName(
            visible_items, allowMissingColumns=True
        )
        candidates = (
            by_hash(
                combined, antecedents.count() * (depth + 1) + visible_count, *key_cols
            )
            .groupBy(*key_cols)
            .agg(
                F.max("merit").alias("merit"),
                F.max(isnull("merit")).alias("is_visible"),
            )
            .filter("NOT is_visible")
        )
        top_candidates = top_k(
            candidates, "merit", key_cols[1:], k, "rank", by=["transaction_id"]
        )
        suggestions = materialize(
            top_candidates.groupBy("transaction_id").agg(
                sort_array(collect_list(struct("rank", "item")))["item"].alias("names"),
                F.max("stands_in").alias("is_open"),
            )
        )
        resolved.append(suggestions.filter("NOT is_open"))
        if suggestions.filter("is_open").isEmpty():
            return reduce(DataFrame.union, resolved)
        antecedents = antecedents.join(
            suggestions.filter("is_open"), "transaction_id", "left_semi"
        )
        depth = 4 * depth


def _top_add_ons(
    antecedents: DataFrame, rules: DataFrame, menus: DataFrame, depth: int
) -> DataFrame:
    # Scores are below 1, so items on the site's menu always rank first.
    ranking_score = col("on_menu").isNotNull().cast("int") + col("score")
    add_ons = (
        antecedents.select(*_SITE_ANTECEDENT_KEY)
        .distinct()
        .join(rules, ["kind", "cue"])
        .join(menus.withColumn("on_menu", lit(True)), ["cost_center", "item"], "left")
        .select(*_SITE_ANTECEDENT_KEY, "item", ranking_score.alias("merit"))
    )
    return materialize(
        top_k(add_ons, "merit", ["item"], depth, "place", by=_SITE_ANTECEDENT_KEY)
    )

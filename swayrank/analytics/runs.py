"""Reports over stored ranking runs: rows of ``run_date``, ``node`` and ``score``.

Retried writes can produce duplicate rows, so every report deduplicates its input. Tables with one
row per run are bounded by the number of dates, so they are small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from swayrank.functions.labels import clean_labels
from swayrank.plans.ordering import OrderedGroups, top_per_group
from swayrank.plans.skew import lookup_join, profile_keys
from swayrank.plans.workspace import materialize


def get_latest_ranks(scores: DataFrame, runs_back: int = 0) -> DataFrame:
    """Return the ranks from ``runs_back`` runs before the latest; empty if there is no such run."""
    dates = (
        scores.select("run_date")
        .distinct()
        .orderBy(desc("run_date"))
        .take(runs_back + 1)
    )
    run_date = dates[runs_back].run_date if runs_back < len(dates) else None
    run_scores = scores.where(col("run_date") == lit(run_date))
    return run_scores.groupBy("node").agg(F.max("score").alias("rank"))


def get_top_nodes_per_run(
    scores: DataFrame, accounts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` nodes per run, with their account handle and standing."""
    top = materialize(
        top_per_group(
            _deduplicate_scores(scores), ["run_date"], [desc("score"), "node"], k
        )
    )
    top_accounts = accounts.join(broadcast(top), "node", "semi").select(
        "node", "handle", "standing"
    )
    return top.join(broadcast(top_accounts), "node", "left").select(
        "run_date", "position", "node", "score", "handle", "standing"
    )


def get_top_accounts_per_topic(
    ranks: DataFrame, accounts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-ranked accounts for each topic."""
    account_topics = accounts.select(
        "node", "handle", clean_labels("topics").alias("topics")
    )
    topic_ranks = account_topics.join(ranks, "node").withColumn(
        "topic", explode("topics")
    )
    top_accounts = top_per_group(topic_ranks, ["topic"], [desc("rank"), "node"], k)
    return top_accounts.select("topic", "position", "node", "handle", "rank")


def find_top_rank_movers(scores: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` largest position changes in each direction between consecutive runs."""
    scores = materialize(_deduplicate_scores(scores))
    ranked = lookup_join(scores, _count_ties(scores, "score"), ["run_date", "score"])
    positions = _join_previous_run(
        ranked.withColumn("place", col("n_above") + 1), "place", scores
    )
    position_gain = col("old_place") - col("new_place")
    changes = positions.where(position_gain != 0).withColumns(
        {
            "direction": when(position_gain > 0, "up").otherwise("down"),
            "distance": F.abs(position_gain),
        }
    )
    movers = top_per_group(
        changes, ["run_date", "direction"], [desc("distance"), "node"], k
    )
    return movers.select(
        "run_date", "direction", "position", "node", "old_place", "new_place"
    )


def compute_rank_stability(scores: DataFrame) -> DataFrame:
    """Compute node turnover, max score delta and Spearman correlation between consecutive runs."""
    score_pairs = materialize(_join_previous_run(scores, "score", scores))
    delta = F.abs(col("new_score") - col("old_score"))
    turnover = score_pairs.groupBy("run_date").agg(
        count(delta).alias("n_common"),
        count_if(isnull("old_score")).alias("n_entered"),
        count_if(isnull("new_score")).alias("n_left"),
        F.max(delta).alias("max_delta"),
    )

    ranked = common_nodes = score_pairs.dropna()
    for side in ("old", "new"):
        join_keys = ["run_date", f"{side}_score"]
        avg_position = (col("n_above") + (col("n_tied") + 1) / 2).alias(f"{side}_place")
        positions = _count_ties(common_nodes, f"{side}_score").select(
            *join_keys, avg_position
        )
        ranked = lookup_join(
            ranked, positions, join_keys, profile=profile_keys(common_nodes, join_keys)
        )
    stddev_product = stddev_pop("old_place") * stddev_pop("new_place")
    spearman = try_divide(covar_pop("old_place", "new_place"), stddev_product).alias(
        "spearman"
    )
    return turnover.join(ranked.groupBy("run_date").agg(spearman), "run_date", "left")


def compute_rank_concentration(scores: DataFrame) -> DataFrame:
    """Compute the score share of the top 1% of nodes and the Gini coefficient for each run."""
    scores = materialize(_deduplicate_scores(scores))
    node_counts = scores.groupBy("run_date").agg(count("*").alias("n_nodes"))
    score, n_nodes, n_tied, n_above = map(
        col, ("score", "n_nodes", "n_tied", "n_above")
    )
    total_score = F.sum(score * n_tied)
    n_in_top_percent = least(n_tied, greatest(ceil(n_nodes / 100) - n_above, lit(0)))
    # Over all pairs, a score is added once for each lower score and subtracted for each higher.
    n_below = n_nodes - n_above - n_tied
    pairwise_diff_sum = F.sum(score * n_tied * (n_below - n_above))
    return (
        _count_ties(scores, "score")
        .join(broadcast(node_counts), "run_date")
        .groupBy("run_date", "n_nodes")
        .agg(
            total_score.alias("total_score"),
            (F.sum(score * n_in_top_percent) / total_score).alias("top_percent_share"),
            (pairwise_diff_sum / (n_nodes * total_score)).alias("gini"),
        )
    )


def estimate_score_quantiles(
    scores: DataFrame,
    per_milles: Sequence[int] = (250, 500, 750, 900, 990, 999),
    accuracy: int = 20_000,
) -> DataFrame:
    """Approximate each run's score quantiles, with relative rank error at most ``1 / accuracy``."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles = (
        _deduplicate_scores(scores)
        .groupBy("run_date")
        .agg(percentile_approx("score", probabilities, accuracy).alias("score"))
        .withColumn("per_mille", lit(list(per_milles)))
    )
    return quantiles.select("run_date", inline(arrays_zip("per_mille", "score")))


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return scores.select("run_date", "node", "score").distinct()


def _count_ties(df: DataFrame, value_col: str) -> DataFrame:
    """For each run and distinct value, count the tied rows and the rows with a higher value."""
    value_counts = df.groupBy("run_date", value_col).agg(count("*").alias("n_tied"))
    ordered = OrderedGroups.of_few(value_counts, ["run_date"], [desc(value_col)])
    return ordered.sum_before("n_above", col("n_tied")).rows


def _join_previous_run(df: DataFrame, value_col: str, runs: DataFrame) -> DataFrame:
    """Pair each node's ``old_*`` and ``new_*`` values for consecutive runs; either may be null."""
    date_window = Window.orderBy("run_date")
    run_dates = (
        runs.select("run_date")
        .distinct()
        .select(
            "run_date",
            lead("run_date").over(date_window).alias("old_in"),
            when(row_number().over(date_window) > 1, col("run_date")).alias("new_in"),
        )
    )
    return (
        df.join(broadcast(run_dates), "run_date")
        .selectExpr(
            "node",
            value_col,
            "stack(2, old_in, 'old', new_in, 'new') AS (run_date, side)",
        )
        .dropna(subset="run_date")
        .groupBy("run_date", "node")
        .agg(
            *(
                F.max(when(col("side") == side, col(value_col))).alias(
                    f"{side}_{value_col}"
                )
                for side in ("old", "new")
            )
        )
    )

"""Mix data sources using temperature sampling.

A source's weight is its fraction of all tokens raised to an exponent: 1 keeps the natural
distribution and 0 weights all sources equally. Each source's documents are hashed into blocks,
which are read in a new random order every epoch until the source's token quota is reached.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from swayrank.llm.kernels import annotate, doc_key, sanitize_utf8, temp_column_name
from swayrank.llm.words import WORD_PATTERN, Words
from swayrank.plans.ordering import OrderedGroups
from swayrank.plans.skew import lookup_join
from swayrank.plans.workspace import materialize

MAX_BROADCAST_SOURCES = 200_000
"""Maximum number of sources for which sampling plans are broadcast to avoid shuffling text."""

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixSettings:
    """Token budget and source weighting settings for a mixture.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` times the corpus token count.
    ``target_entropy`` is a fraction of the entropy of uniform weights. The largest exponent that
    meets this target is chosen, then increased if any source would exceed ``max_epochs``.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 0.8
    budget_tokens: int | None = None
    block_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens <= 0:
            raise ValueError("max_epochs and block_tokens must be positive")


@dataclass(frozen=True)
class Mixture:
    """The chosen ``exponent``, per-source stats (tokens, weight, quota), and sampled documents."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Number of sources per token count. T total tokens give at most sqrt(2T) distinct counts."""

    tokens: np.ndarray
    n_sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        return float(self.n_sources @ self.tokens**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        return self.tokens**exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.weights(exponent)
        return float(-self.n_sources @ (weights * np.log(weights)))

    def exponent_for(self, budget: int, settings: MixSettings) -> float:
        """Find the largest exponent meeting ``target_entropy``, then enforce ``max_epochs``.

        Bisection works because both the entropy and the smallest source's epoch count decrease
        as the exponent increases.
        """
        if not len(self.tokens):
            return 1.0
        min_entropy = settings.target_entropy * math.log(self.n_sources.sum())
        entropy_exponent = _bisect(
            lambda e: self.entropy(e) >= min_entropy, holds_at=0.0, wanted=1.0
        )
        return _bisect(
            lambda e: np.max(budget * self.weights(e) / self.tokens)
            <= settings.max_epochs,
            holds_at=1.0,
            wanted=entropy_exponent,
        )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    token_column: str | None = None,
) -> Mixture:
    """Sample a mixture from documents with ``doc_id``, ``text`` and ``source`` columns.

    Token counts default to word counts; set ``token_column`` to use the model tokenizer's counts.

    ``documents`` has one row per sampled document per epoch. It contains the input columns, a
    zero-based ``epoch``, and a ``position`` sort key that interleaves sources evenly. Existing
    columns with those two names are overwritten. Each source falls short of its quota by less than
    one document, and the budget is capped at ``max_epochs`` times the corpus token count.

    A null source is treated as a separate source, and ids may be null. Documents with no tokens,
    such as null or empty texts, are dropped, and empty input produces empty output. Duplicate rows
    all count towards the token totals and are sampled together.
    """
    if token_column is None:
        docs = docs.where(col("text").rlike(WORD_PATTERN))
        with_tokens_df = annotate(
            docs,
            lambda texts: (Words.of(texts).counts,),
            "tokens long",
            sanitize_utf8(),
        )
    else:
        docs = docs.where(col(token_column) > 0)
        with_tokens_df = docs.withColumn("tokens", col(token_column).cast("long"))
    key_cols = _source_key().alias("key"), _sampling_hash(settings).alias("draw")
    doc_tokens_df = materialize(with_tokens_df.select("source", *key_cols, "tokens"))
    totals_df = materialize(
        doc_tokens_df.groupBy("key", "source").agg(F.sum("tokens").alias("tokens"))
    )
    histogram_rows = sorted(totals_df.groupBy("tokens").count().collect())
    histogram = SourceSizeHistogram(*np.array(histogram_rows, float).reshape(-1, 2).T)
    budget = _resolve_token_budget(histogram.normaliser(1), settings)
    exponent = histogram.exponent_for(budget, settings)

    weight = F.pow("tokens", lit(exponent)) / histogram.normaliser(exponent)
    # The epsilon keeps floating-point error from dropping a token from a whole number of epochs.
    quota = floor(weight * budget * (1 + 1e-14))
    sources_df = totals_df.withColumns({"weight": weight, "quota": quota})
    planner = _SamplingPlanner(
        settings, few_sources=histogram.n_sources.sum() <= MAX_BROADCAST_SOURCES
    )
    sampled_df = planner.draw(
        docs, materialize(planner.plan(doc_tokens_df, sources_df))
    )
    return Mixture(exponent, sources_df.drop("key"), sampled_df)


@dataclass(frozen=True)
class _SamplingPlanner:
    """Converts quotas into compact per-source plans that determine each document's epochs."""

    settings: MixSettings
    few_sources: bool

    def plan(self, doc_tokens_df: DataFrame, sources_df: DataFrame) -> DataFrame:
        """Compute each source's block count, number of full epochs, and final-epoch cutoff.

        The cutoff identifies the first document excluded from the final, partial epoch.
        """
        epochs_df = sources_df.selectExpr(
            "key",
            f"ceil(tokens / {self.settings.block_tokens}) AS n_blocks",
            "int(quota div tokens) AS last_epoch",
            "quota % tokens AS remainder",
        )
        block_order = self._turn(
            col("key"), col("draw"), col("n_blocks"), col("last_epoch")
        )
        doc_blocks_df = self._join(doc_tokens_df, epochs_df, "key").withColumn(
            "turn", block_order
        )
        blocks_df = doc_blocks_df.groupBy("key", "turn", "remainder").agg(
            F.sum("tokens").alias("tokens")
        )
        cutoff_blocks_df = (
            OrderedGroups.of_many(materialize(blocks_df), ["key"], ["turn"])
            .sum_before("before", col("tokens"))
            .rows.where("before <= remainder AND remainder < before + tokens")
            .selectExpr("key", "turn AS last_turn", "remainder - before AS room")
        )
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("key").orderBy("draw")
        )
        return (
            self._join(doc_blocks_df, cutoff_blocks_df, "key")
            .where("turn = last_turn")
            .groupBy("key", "n_blocks", "last_epoch", "turn", "room", "draw")
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("spent", cumulative_tokens)
            .where("spent - tokens <= room AND room < spent")
            .select(
                "key", struct("n_blocks", "last_epoch", "turn", "draw").alias("plan")
            )
        )

    def draw(self, docs: DataFrame, plans_df: DataFrame) -> DataFrame:
        key_col = temp_column_name()
        plan_col = temp_column_name()
        plan = col(plan_col)
        epoch = col("epoch")
        doc_hash = _sampling_hash(self.settings)
        block_order = self._turn(col(key_col), doc_hash, plan["n_blocks"], epoch)
        before_cutoff = (block_order < plan["turn"]) | (
            (block_order == plan["turn"]) & (doc_hash < plan["draw"])
        )
        total_epochs = plan["last_epoch"] + _to_unit_interval(plan["turn"])
        return (
            self._join(
                docs.withColumn(key_col, _source_key()),
                plans_df.toDF(key_col, plan_col),
                key_col,
            )
            .withColumn("epoch", explode(sequence(lit(0), plan["last_epoch"])))
            .where((epoch < plan["last_epoch"]) | before_cutoff)
            .withColumn(
                "position",
                try_divide(epoch + _to_unit_interval(block_order), total_epochs),
            )
            .drop(key_col, plan_col)
        )

    def _turn(
        self, source: Column, doc_hash: Column, n_blocks: Column, epoch: Column
    ) -> Column:
        """Return a sort key that permutes a source's blocks: a one-to-one hash of the block id."""
        return xxhash64(
            lit(self.settings.seed), source, epoch, pmod(doc_hash, n_blocks)
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        if self.few_sources:
            return df.join(broadcast(lookup_df), key)
        return lookup_join(df, lookup_df, [key])


def _bisect(
    predicate: Callable[[float], bool], holds_at: float, wanted: float
) -> float:
    """Find the value closest to ``wanted`` that satisfies a monotonic predicate."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (holds_at + wanted) / 2
        holds_at, wanted = (
            (midpoint, wanted) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def _resolve_token_budget(corpus_tokens: float, settings: MixSettings) -> int:
    requested_tokens = settings.budget_tokens
    if requested_tokens is None:
        requested_tokens = settings.budget_share * corpus_tokens
    return int(max(0, min(requested_tokens, settings.max_epochs * corpus_tokens)))


def _source_key() -> Column:
    return xxhash64("source")


def _sampling_hash(settings: MixSettings) -> Column:
    return xxhash64(doc_key(), lit(settings.seed))


def _to_unit_interval(hashed: Column) -> Column:
    return hashed / 2.0**64 + 0.5

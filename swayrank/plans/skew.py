"""Skew-aware joins for data in which a few hot keys account for most of the rows.

Sampling only affects the plan. Every row is joined regardless of which keys are detected as hot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from swayrank.plans.settings import HOT_KEY_ROWS, choose_partition_count
from swayrank.plans.workspace import new_persistent_path, materialize

MAX_HOT_KEYS = 2_000
"""Maximum number of lookup rows to broadcast. Any additional hot keys are salted."""

SALT = "_salt"

_N_CELLS = 1 << 20
"""Number of key hash buckets (cells). Keeps the salt and grid tables small enough to broadcast."""

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_TILES_PER_KEY = 65_536


@dataclass(frozen=True)
class KeyProfile:
    """A table's estimated row count, hashes of its hottest keys, and other hot keys' salts."""

    n_rows: int
    hot_hashes: tuple[int, ...] = ()
    salts: DataFrame | None = None

    def is_hot(self, *keys: str) -> Column:
        return xxhash64(*keys).isin(*self.hot_hashes)

    def split(self, df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        """The rows of ordinary keys, and those of all hot ones."""
        non_hot = df.where(~self.is_hot(*keys))
        hot = df.where(self.is_hot(*keys))
        if self.salts is None:
            return non_hot, hot
        salts = broadcast(self.salts)
        is_salted = _cell(*keys) == col("_cell")
        salted = non_hot.join(salts, is_salted, "semi")
        return non_hot.join(salts, is_salted, "anti"), hot.unionByName(salted)

    def with_one_salt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing its values. Unsalted keys get 0."""
        hashable_cols = (
            df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
        )
        return self._salted(
            df, keys, lambda n_salts: pmod(xxhash64(*hashable_cols), n_salts)
        )

    def with_every_salt(self, lookup: DataFrame, *keys: str) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(lookup, keys, lambda n: explode(sequence(lit(0), n - 1)))

    def _salted(self, df: DataFrame, keys: Sequence[str], salt_fn) -> DataFrame:
        joined = df.join(broadcast(self.salts), _cell(*keys) == col("_cell"), "left")
        n_salts = coalesce("_n_salts", lit(1))
        return joined.withColumn(SALT, salt_fn(n_salts)).drop("_cell", "_n_salts")


def profile_keys(
    df: DataFrame, keys: Sequence[str], *, salt_all: bool = False
) -> KeyProfile:
    """Estimate the row count and detect hot keys in one pass that shuffles only a sample.

    Set ``salt_all`` when lookup rows may be too wide to broadcast.
    """
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    max_broadcast_keys = 0 if salt_all else MAX_HOT_KEYS
    hot_keys = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(fraction=fraction, seed=0)
        .rollup("key_hash")
        .count()
        .where(col("key_hash").isNull() | (col("count") >= threshold * fraction))
    )
    counts = dict(
        hot_keys.orderBy(desc("count"), "key_hash").take(max_broadcast_keys + 2)
    )
    n_rows = int(counts.pop(None, 0) / fraction)
    if len(counts) <= max_broadcast_keys:
        return KeyProfile(n_rows, tuple(counts))

    broadcast_hashes = tuple(counts)[:max_broadcast_keys]
    salts = (
        hot_keys.where(isnotnull("key_hash") & ~col("key_hash").isin(*broadcast_hashes))
        .groupBy(pmod("key_hash", lit(_N_CELLS)).alias("_cell"))
        .agg((floor(F.max("count") / (threshold * fraction)) + 1).alias("_n_salts"))
    )
    # A graph retains its profile, so this small table must outlive any scratch scope.
    salts_path = new_persistent_path(df.sparkSession, "salts")
    return KeyProfile(n_rows, broadcast_hashes, materialize(salts, salts_path))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: KeyProfile | None = None,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` table that has at most one row per join key.

    The hottest keys, at most ``MAX_HOT_KEYS``, use a broadcast join so their rows are not shuffled.
    Any additional hot keys are salted, and the remaining keys use a regular join. ``how`` must be
    inner, left, semi or anti, and the join keys must have the same types on both sides. If no
    ``profile`` is given, computing one costs an extra scan of ``df``.

    ``pre_aggregate`` is applied to ``df`` before the join. It must group by the join keys plus
    additional columns, so that it can reuse the shuffle of the regular join.

    ``hashed`` hints a shuffle hash join: no sort, but each lookup partition must fit in memory.
    """
    keys = list(keys)
    profile = profile or profile_keys(df, keys)

    def maybe_aggregate(subset: DataFrame) -> DataFrame:
        return pre_aggregate(subset) if pre_aggregate else subset

    def shuffle_join(subset: DataFrame) -> DataFrame:
        if profile.salts is None:
            subset = (
                pre_aggregate(subset.repartition(*keys)) if pre_aggregate else subset
            )
            return subset.join(
                lookup.hint("shuffle_hash") if hashed else lookup, keys, how
            )
        salted = profile.with_one_salt(maybe_aggregate(subset), *keys)
        return salted.join(
            profile.with_every_salt(lookup, *keys), [*keys, SALT], how
        ).drop(SALT)

    if not profile.hot_hashes:
        return shuffle_join(df)
    is_hot = profile.is_hot(*keys)
    hot_joined = maybe_aggregate(df.where(is_hot)).join(
        broadcast(lookup.where(is_hot)), keys, how
    )
    return shuffle_join(df.where(~is_hot)).unionByName(hot_joined)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated DataFrames.

    The partition count is based on output size rather than input size. The matches of a hot key
    are split into a grid of tiles, and each tile becomes a separate join key.
    """
    spark = left.sparkSession
    matches_per_tile = HOT_KEY_ROWS.get(spark)
    left_sizes, right_sizes = (
        side.groupBy(key).agg(count("*").cast("double").alias(name))
        for side, name in ((left, "n_left"), (right, "n_right"))
    )
    sizes = left_sizes.join(right_sizes, key).selectExpr(
        "*", "n_left * n_right AS n_matches"
    )
    n_matches, max_matches = (
        sizes.agg(F.sum("n_matches"), F.max("n_matches")).fillna(0).first()
    )
    join_keys = [key]
    if max_matches > matches_per_tile:
        grids = materialize(_compute_grid_sizes(sizes, key, matches_per_tile))
        left = _assign_grid_tiles(left, key, grids, own="left", other="right")
        right = _assign_grid_tiles(right, key, grids, own="right", other="left")
        join_keys += ["_left_band", "_right_band"]
    n_partitions = choose_partition_count(spark, n_matches)
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_left_band", "_right_band")


def _cell(*keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(_N_CELLS))


def _compute_grid_sizes(sizes: DataFrame, key: str, matches_per_tile: int) -> DataFrame:
    """Compute each side's band count, keeping tiles near square to minimize row replication."""
    return (
        sizes.where(col("n_matches") > matches_per_tile)
        .groupBy(_cell(key).alias("_cell"))
        .agg(
            least(ceil(F.max("n_matches") / matches_per_tile), lit(_MAX_TILES_PER_KEY)),
            max_by(col("n_left") / col("n_right"), "n_matches"),
        )
        .toDF("_cell", "n_tiles", "aspect")
        .withColumn(
            "_n_left_bands", expr("least(ceil(sqrt(n_tiles * aspect)), n_tiles)")
        )
        .selectExpr(
            "_cell", "_n_left_bands", "ceil(n_tiles / _n_left_bands) AS _n_right_bands"
        )
    )


def _assign_grid_tiles(
    df: DataFrame, key: str, grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row to one band of its own side and replicate it across the other side's bands."""
    own_bands, other_bands = (
        coalesce(f"_n_{side}_bands", lit(1)) for side in (own, other)
    )
    return df.join(broadcast(grids), _cell(key) == col("_cell"), "left").select(
        *df.columns,
        pmod(F.hash(*df.columns), own_bands).alias(f"_{own}_band"),
        explode(sequence(lit(0), other_bands - 1)).alias(f"_{other}_band"),
    )

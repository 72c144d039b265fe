"""Locality partitions (``<side>_home``): small clusters of users and movies whose ratings mostly stay within the cluster.

Partitioning by cluster shuffles far fewer vectors than partitioning by id. It affects only where data is processed,
not the results. If the ratings have no cluster structure, it behaves like hash partitioning on the id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.skew import find_hot_keys, skew_safe_lookup_join
from tastetrail.workspace import materialize

HOME_COLUMNS = ("user_home", "item_home")
# Upper bound on the average number of cells per locality partition, on either the user or the movie side.
HOME_CELLS = 50_000
_LABELS = 2**31 - 1
_PARTNER = {"user": "item", "item": "user"}


def with_locality_partitions(
    cells: DataFrame,
    by: Sequence[str] = (),
    home_cells: int = HOME_CELLS,
    update_order: Sequence[str] = ("user", "item"),
) -> DataFrame:
    """Add an int ``<side>_home`` to materialised cells for each side in ``update_order``. ``by`` distinguishes matrices.

    Uses label propagation. Ids on the side opposite the first update start with the minimum hash of their neighbors.
    Each side in ``update_order`` then adopts its neighbors' most frequent label. Labels with too many cells are split
    across several partitions.

    Labels are stored on the cells, so this takes one shuffle for initialisation and one per update.
    """
    keys_by_side = {side: [*by, f"{side}_id"] for side in _PARTNER}
    labelled = cells
    for side, keys in keys_by_side.items():
        labelled = _salt_hot_keys(
            labelled,
            find_hot_keys(cells, keys, home_cells),
            keys,
            keys_by_side[_PARTNER[side]],
            f"{side}_share",
        )
    seed_side = _PARTNER[update_order[0]]
    labelled = _label(
        labelled,
        seed_side,
        keys_by_side[seed_side],
        F.min(hash_bucket(_LABELS, *keys_by_side[update_order[0]])),
    )
    for side in update_order:
        labelled = _majority(labelled, side, keys_by_side[side])
    updated_sides = list(dict.fromkeys(update_order))
    partitioned = labelled = materialize(
        labelled.select(*cells.columns, *(f"{side}_label" for side in updated_sides))
    )
    for side in updated_sides:
        label_col = f"{side}_label"
        partitioned = _salt_hot_keys(
            partitioned,
            find_hot_keys(labelled, [label_col], home_cells),
            [label_col],
            [*keys_by_side[side], label_col],
            "part",
        )
        salt = F.zeroifnull("part") if "part" in partitioned.columns else F.lit(0)
        partitioned = partitioned.withColumn(
            f"{side}_home", hash_bucket(_LABELS, label_col, salt)
        ).drop("part")
    return partitioned.select(
        *cells.columns, *(f"{side}_home" for side in updated_sides)
    )


def _salt_hot_keys(
    cells: DataFrame,
    hot_keys: DataFrame | None,
    keys: list[str],
    hash_cols: list[str],
    name: str,
) -> DataFrame:
    """If there are ``hot_keys``, add the salt column ``name``, hashed from ``hash_cols``. It is null for all other keys."""
    if hot_keys is None:
        return cells
    return (
        skew_safe_lookup_join(cells, hot_keys, keys, "left")
        .withColumn(name, hash_bucket(F.col("n_shares"), *hash_cols))
        .drop("n_shares")
    )


def _majority(cells: DataFrame, side: str, keys: list[str]) -> DataFrame:
    """Assign each id of ``side`` its neighbors' most frequent label, breaking ties by the smallest label."""
    return _label(
        cells, side, keys, F.mode(f"{_PARTNER[side]}_label", deterministic=True)
    )


def _label(
    cells: DataFrame, side: str, keys: list[str], label_agg: Column
) -> DataFrame:
    """Set ``<side>_label`` to the aggregate ``label_agg`` over each id's cells.

    The cells of a hot id stay salted. Such an id belongs to no small cluster, so it is labelled with its own hash.
    """
    salt_col = f"{side}_share"
    partition_cols = [*keys, salt_col] if salt_col in cells.columns else keys
    label = label_agg.over(Window.partitionBy(*partition_cols))
    if salt_col in partition_cols:
        label = F.when(F.isnull(salt_col), label).otherwise(hash_bucket(_LABELS, *keys))
    # Repartition first: the window's own shuffle would include the input of ``label_agg``, which may be an incompressible hash.
    return cells.repartition(*partition_cols).withColumn(f"{side}_label", label)

"""Block nested-loop cogroup that bounds task size regardless of group size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import lookup_join
from skyledger.sources.workspace import pin


def apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    block_rows: int,
) -> DataFrame:
    """Apply the kernel to blocks that cover each left/right row pair in a `group` exactly once.

    A side with more than `block_rows` rows in a group is split into slices by hashing its salt
    column `lot`. Each slice is paired with every slice of the other side, and each pair is
    processed separately. Either table passed to the kernel may be empty. Both inputs are read
    twice.
    """
    tagged_keys = left.select("group", F.lit(True).alias("is_left")).union(
        right.select("group", F.lit(False))
    )
    skewed_groups = pin(
        tagged_keys.groupBy("group")
        .agg(
            F.ceil(F.count_if("is_left") / block_rows).alias("left_slices"),
            F.ceil(F.count_if(~F.col("is_left")) / block_rows).alias("right_slices"),
        )
        .filter(F.greatest("left_slices", "right_slices") > 1)
    )

    def salt_and_group(df: DataFrame, this_side: str, other_side: str):
        n_this, n_other = (
            F.greatest(f"{side}_slices", F.lit(1)) for side in (this_side, other_side)
        )
        salted = lookup_join(df, skewed_groups, ["group"], "lot", "left").select(
            *[F.col(name).alias(name) for name in df.columns if name != "lot"],
            F.pmod(F.xxhash64("lot"), n_this).alias(f"{this_side}_slice"),
            F.explode(F.sequence(F.lit(0), n_other - 1)).alias(f"{other_side}_slice"),
        )
        return salted.groupBy("group", "left_slice", "right_slice")

    blocks = salt_and_group(left, "left", "right").cogroup(
        salt_and_group(right, "right", "left")
    )
    return blocks.applyInArrow(
        lambda left_rows, right_rows: kernel(left_rows, right_rows), schema
    )

"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED, UPDATED, DELETED, UNCHANGED = CHANGE_KINDS = (
    "inserted",
    "updated",
    "deleted",
    "unchanged",
)


def diff_states(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its `change_kind` and latest values."""
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(before == after, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        old_df.select(*keys, values.alias("before"))
        .join(new_df.select(*keys, values.alias("after")), list(keys), "full")
        .select(
            *keys,
            change_kind.alias("change_kind"),
            F.coalesce(after, before).alias("values")
        )
        .select(*keys, "change_kind", "values.*")
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Return the table after applying the inserts, updates and deletes from `diff_states`."""
    return changes.filter(F.col("change_kind") != DELETED).drop("change_kind")

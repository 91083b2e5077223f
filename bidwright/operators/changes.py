"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed rows, with ``change`` set to inserted, updated or deleted.

    Deleted rows keep their old values. Keys must be non-null; other columns use null-safe equality.
    """
    value_cols_sql = ", ".join(
        f"`{name}`" for name in new_df.columns if name not in keys
    )
    before = old_df.selectExpr(*keys, f"struct({value_cols_sql}) AS _old")
    after = new_df.selectExpr(*keys, f"struct({value_cols_sql}) AS _new")
    return (
        before.join(after, list(keys), "full")
        .filter("NOT (_old <=> _new)")
        .selectExpr(
            *keys,
            "coalesce(_new, _old) AS _row",
            """CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change""",
        )
        .select(*keys, "_row.*", "change")
    )

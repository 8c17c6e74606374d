"""A keyed table maintained by per-batch upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from terraloom.operators.dedupe import last_per_key
from terraloom.sources.outputs import Outputs


def batch_tag(batch_id: int) -> str:
    return f"batch{batch_id}"


class KeyedTable:
    """A merge-on-read table: each batch appends its upserts and deletes, and readers see the latest row per key.

    After `fold_after` batches the change log is compacted into a single snapshot to keep reads cheap.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 50,
    ):
        self._changes = outputs.table(
            name, f"{schema}, batch_id bigint, removed boolean"
        )
        self._key = key
        self._fold_after = fold_after

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `predicate`.

        The predicate is pushed down to the change log, so once it matches a key it must match all its later changes.
        """
        changes_df = (
            self._changes.read()
            if predicate is None
            else self._changes.read().filter(predicate)
        )
        current_df = (
            self._current(changes_df)
            if len(self._changes.folders()) > 1
            else changes_df
        )
        return current_df.drop("batch_id", "removed")

    def has_applied(self, batch_id: int) -> bool:
        return self._changes.last_tag() == batch_tag(batch_id)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Atomically upsert a batch's changes, given as one row per key. Rows with `removed` set delete their key."""
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", lit(False))
        changes_df = changes_df.withColumn("batch_id", lit(batch_id)).select(
            *self._changes.schema.names
        )
        n_writes = len(self._changes.folders())
        if n_writes == 0:
            self._changes.replace(
                changes_df.filter(~col("removed")), batch_tag(batch_id)
            )
        elif n_writes < self._fold_after:
            self._changes.append(changes_df, batch_tag(batch_id))
        else:
            self._changes.replace(
                self._current(self._changes.read().unionByName(changes_df)),
                batch_tag(batch_id),
            )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self._key, ["batch_id"]).filter(~col("removed"))

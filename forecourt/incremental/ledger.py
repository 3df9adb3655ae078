"""Append-only ledgers that record the changes from each batch.

A merge first appends its batch's changes to a ledger, then applies the pending entries to the mart. The mart's label
is a checkpoint counting the ledger parts applied, so a failure between the two steps neither loses nor duplicates data.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from forecourt.functions.money import average_cents, to_cents, from_cents
from forecourt.functions.temporal import date_literal, month_start
from forecourt.operators.dedup import keep_first
from forecourt.operators.pruning import prune_by_ids, prune_by_range, filter_by_keys
from forecourt.operators.rollup import Rollup
from forecourt.sources.store import TableStore, month_partition

_LABEL_PREFIX = "ledger parts "


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows dated before `cutoff` and all other rows, including those with a null date."""
    is_before_cutoff = col(time_col) < date_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff | isnull(time_col))


@dataclass(frozen=True)
class DeduplicationLedger:
    """A ledger that applies `keep_first` across batches, tracking the row with the lowest id per key.

    It holds every row that has ever been active for its key, with the superseded id, if any, in `displaces`. Rows are
    immutable, so redelivered ids are ignored. `dated_by` may name a date column in the key to prune duplicate lookups.
    """

    table: str
    keys: Sequence[str]
    id_column: str
    dated_by: str | None = None

    def add(self, store: TableStore, incoming: DataFrame, delivery: str) -> None:
        committed_parts = store.receipt(self.table).parts
        if delivery in committed_parts:
            return
        deduplicated = keep_first(incoming, self.keys, self.id_column)
        if not committed_parts:
            self._append(
                store,
                deduplicated.withColumn("displaces", lit(None).cast("long")),
                delivery,
            )
            return
        history = store.read(self.table)
        pruned_history = (
            prune_by_range(history, incoming, self.dated_by)
            if self.dated_by
            else history
        )
        existing = filter_by_keys(pruned_history, incoming, self.keys)
        existing_by_key = existing.groupBy(
            [col(key).alias(f"_{key}") for key in self.keys]
        )
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys]
        joined = deduplicated.join(
            existing_by_key.agg(F.min(self.id_column).alias("displaces")),
            join_condition,
            "left",
        )
        new_entries = joined.filter(
            isnull("displaces") | (col(self.id_column) < col("displaces"))
        )
        self._append(
            store, new_entries.select(*deduplicated.columns, "displaces"), delivery
        )

    def _append(self, store: TableStore, entries: DataFrame, delivery: str) -> None:
        """Append entries sorted by date (if any) and id, so later lookups can skip files using Parquet statistics."""
        store.append(
            self.table,
            entries.orderBy(*filter(None, (self.dated_by, self.id_column))),
            delivery,
        )

    def displaced_ids(self, entries: DataFrame) -> DataFrame:
        return entries.select("displaces").dropna().toDF(self.id_column)

    def touched_ids(self, entries: DataFrame) -> DataFrame:
        """Return the ids that these entries added or superseded."""
        return entries.select(self.id_column).union(self.displaced_ids(entries))

    def standing_ids(
        self, store: TableStore, referenced_by: DataFrame | None = None
    ) -> DataFrame:
        """Return all active ids or, if `referenced_by` is given, at least the active ids it references."""
        entries = store.read(self.table)
        ids, superseded = entries.select(self.id_column), self.displaced_ids(entries)
        if referenced_by is not None:
            ids, superseded = (
                prune_by_ids(df, referenced_by, self.id_column)
                for df in (ids, superseded)
            )
        return ids.join(superseded, self.id_column, "left_anti")


@dataclass(frozen=True)
class Backlog:
    """The entries of each ledger not yet applied to a mart, and the checkpoint label to store once they are."""

    entries: dict[str, DataFrame]
    label: str


def get_backlog(store: TableStore, mart: str, *ledgers: str) -> Backlog | None:
    """Return the ledger entries not yet applied to `mart`, or None if it is up to date."""
    label = store.receipt(mart).label or f"{_LABEL_PREFIX}{{}}"
    if not label.startswith(_LABEL_PREFIX):
        raise ValueError(
            f"{mart} in {store.root} was built by a full run, which keeps no ledger to merge against"
        )
    applied = json.loads(label.removeprefix(_LABEL_PREFIX))
    parts = {ledger: list(store.receipt(ledger).parts) for ledger in ledgers}
    available = {ledger: len(names) for ledger, names in parts.items()}
    if applied and applied.keys() != available.keys():
        raise ValueError(f"{mart} in {store.root} is kept current by another job")
    if applied == available:
        return None
    entries = {
        ledger: store.read(ledger, names[applied.get(ledger, 0) :])
        for ledger, names in parts.items()
    }
    return Backlog(entries, _LABEL_PREFIX + json.dumps(available))


def get_month_partitions(df: DataFrame, time_col: str) -> list[str]:
    """Return the distinct month partition names in `df`. There is at most one per month, so collecting is safe."""
    return [
        partition
        for (partition,) in df.select(month_partition(time_col)).distinct().collect()
    ]


def apply_rollup_deltas(
    store: TableStore, table: str, rollup: Rollup, deltas: DataFrame, label: str
) -> None:
    """Add rows to a stored rollup (`sign` 1) or retract them (`sign` -1), rewriting only the affected months."""
    sign = col("sign").cast("long")
    changes = deltas.select(
        month_start(rollup.time).alias(rollup.month),
        *rollup.dimensions,
        sign.alias("rows"),
        (sign * to_cents(rollup.amount)).alias("amount"),
    )
    months = []
    if store.exists(table):
        months = get_month_partitions(changes, rollup.month)
        changes = changes.union(
            store.read(table, months).select(
                *rollup.keys, rollup.count, to_cents(rollup.total)
            )
        )
    row_count = F.sum("rows")
    total_cents = F.sum("amount")
    updated = changes.groupBy(rollup.keys).agg(
        row_count.alias(rollup.count),
        from_cents(total_cents).alias(rollup.total),
        from_cents(average_cents(total_cents, row_count)).alias(rollup.average),
    )
    store.replace_months(
        table, updated.filter(col(rollup.count) > 0), rollup.month, months, label
    )

"""Access to every table and model by name, whether or not it has been materialized."""

import re
from collections.abc import Callable, Iterable
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession

from forecourt.models.catalog import LEAN_MODELS, MARTS, MODELS, Model, upstream
from forecourt.models.staging import get_staged_ids
from forecourt.operators.profile import size_aggregates, table_size
from forecourt.operators.sizes import Results, sharing
from forecourt.parallel import run_in_parallel
from forecourt.rules import AS_OF
from forecourt.sources.files import Folder
from forecourt.sources.raw import read_table, table_fingerprint
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import materialize, new_output_folder
from forecourt.sources.store import TableStore

_GUARD_NOTE = "guarded.txt"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temp view in this session. No data is written."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame, name: str, store: TableStore, label: str | None = None
) -> DataFrame:
    """Overwrite a table with a DataFrame, and register the stored data as a temp view."""
    return publish_view(store.replace(name, df, label), name)


class Warehouse:
    """The input tables in `data_dir`, the models built on them, and the marts stored in `out_dir`.

    `warehouse[name]` returns the version of a mart last published in `out_dir`, even if the input has since changed,
    because the new input may have failed a check. An unpublished mart is returned as a lazy plan over its inputs, so a
    job computes only the columns and models it uses. If the location is gated by checks, reading an unpublished mart
    raises an error instead. With `derive`, missing or stale marts are recomputed from the input without checks.

    Without an `out_dir`, output is written to a new folder under spark.checkpoint.dir.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        as_of: date | None = None,
        derive: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of or AS_OF
        self._accepts_any_date = as_of is None
        self._store = TableStore(spark, out_dir) if out_dir else None
        self._opening = Lock()
        self._is_served = self.is_complete if derive else self._is_published
        self._frames: dict[str, DataFrame] = {}
        self._settled_ids: dict[str, DataFrame] = {}
        self._results: Results = []
        self._stamps: dict[str, str] = {}
        self._written: dict[str, Observation] = {}

    @property
    def store(self) -> TableStore:
        """The table store, created lazily so that read-only jobs need no shared folder."""
        with self._opening:
            self._store = self._store or TableStore(
                self.spark, new_output_folder(self.spark)
            )
            return self._store

    @store.setter
    def store(self, store: TableStore) -> None:
        self._store = store

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def ids(self, dimension: str) -> DataFrame:
        """Return a dimension's id column. Until it is stored, the same ids are read more cheaply from its raw table."""
        return self._ids(dimension, self._is_served)

    def lean(self, name: str) -> DataFrame:
        """Return a table for jobs that don't need the columns `LEAN_MODELS` omit. Cheaper unless already stored."""
        return self._lean(name, self._is_served)

    def is_complete(self, name: str) -> bool:
        """Return whether a mart is fully written and up to date with the current input."""
        label = (
            self._store.receipt(name).label if self._store and name in MARTS else None
        )
        if label is None:
            return False
        fingerprints, _, stored_as_of = label.partition(" as of ")
        return fingerprints == self._origin(name) and (
            self._accepts_any_date or stored_as_of == str(self.as_of)
        )

    def guard(self) -> None:
        """Mark the output location as gated by checks, so that readers don't recompute a mart the checks blocked."""
        folder = Folder(self.spark, self.store.root)
        if not folder.exists(_GUARD_NOTE):
            folder.create_text(
                _GUARD_NOTE, "Marts are published here only after their checks.\n"
            )

    def settle_entries(self) -> None:
        """Materialize the deduplicated customer and vehicle ids once, for reuse across a run's models and checks."""

        def materialize_ids(table: str) -> DataFrame:
            return materialize(get_staged_ids(self[table]))

        self._settled_ids = self._settled_ids or run_in_parallel(
            self.spark, materialize_ids, ("raw_customers", "raw_vehicles")
        )

    def publish(self, name: str) -> DataFrame:
        """Rebuild a model from the current input. Marts are stored, and all other models become temp views."""
        if name not in MARTS:
            return publish_view(self[name], name)
        label = f"{self._origin(name)} as of {self.as_of}"
        mart = self._derive(MODELS[name], self.is_complete)
        observation = Observation()
        self._frames[name] = publish_table(
            mart.observe(observation, *size_aggregates(mart)), name, self.store, label
        )
        self._written[name] = observation
        return self._frames[name]

    def size(self, name: str) -> dict[str, int]:
        """Return a table's `row_count` and `null_cells`, reusing write-time metrics for marts this run published."""
        return (
            self._written[name].get if name in self._written else table_size(self[name])
        )

    def publish_all(self, names: Iterable[str]) -> None:
        """Publish models in parallel. They must not depend on each other."""
        run_in_parallel(self.spark, self.publish, names)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the raw tables and models, loading only those that the query references."""
        for name in {*RAW_SCHEMAS, *MODELS}.intersection(
            re.findall(r"\w+", query.lower())
        ):
            publish_view(self[name], name)
        return self.spark.sql(query)

    def _open(self, name: str) -> DataFrame:
        if name not in MODELS:
            self._stamp(name)
            return read_table(self.spark, self.data_dir, name)
        if not self._is_served(name):
            return self._derive(MODELS[name], self._is_served)
        return self.store.read(name)

    def _is_published(self, name: str) -> bool:
        """Return whether this model must be read from the store rather than recomputed."""
        if not self._store or name not in MARTS:
            return False
        return self._store.exists(name) or Folder(self.spark, self._store.root).exists(
            _GUARD_NOTE
        )

    def _ids(self, table: str, is_stored: Callable[[str], bool]) -> DataFrame:
        if is_stored(table):
            stored = self.store.read(table)
            return stored.select(stored.columns[0])
        raw_table = table.replace("dim_", "raw_")
        return (
            self._settled_ids[raw_table]
            if raw_table in self._settled_ids
            else get_staged_ids(self[raw_table])
        )

    def _lean(self, name: str, is_stored: Callable[[str], bool]) -> DataFrame:
        if name not in MARTS:
            return self[name]
        return (
            self.store.read(name)
            if is_stored(name)
            else self._derive((MODELS | LEAN_MODELS)[name], is_stored)
        )

    def _derive(self, model: Model, is_stored: Callable[[str], bool]) -> DataFrame:
        """Build the model's query plan, reading an upstream mart from the store if `is_stored` is true for it."""
        input_dfs = [self._lean(name, is_stored) for name in model.inputs]
        input_dfs += [self._ids(table, is_stored) for table in model.ids_of]
        with sharing(self._results):
            return (
                model.build(*input_dfs, as_of=self.as_of)
                if model.dated
                else model.build(*input_dfs)
            )

    def _stamp(self, table: str) -> str:
        """Return the table's fingerprint, cached before the first read so mid-run changes don't count as processed."""
        if table not in self._stamps:
            self._stamps[table] = table_fingerprint(self.spark, self.data_dir, table)
        return self._stamps[table]

    def _origin(self, mart: str) -> str:
        inputs = sorted(upstream(mart) - MODELS.keys())
        return ", ".join(f"{table} {self._stamp(table)}" for table in inputs)

"""A merge-on-read table that supports upserts without a full rewrite each time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.runtime import create_local_df, materialise, get_size_limit
from lossrun.sources.store import Store

_BUCKET_COL = "key_bucket"


class KeyedTable:
    """A base snapshot, hash-partitioned by key, plus deltas holding the rows changed since.

    An upsert writes only the changed rows, as a delta. Once there are ``max_updates`` deltas, the
    next upsert compacts them into one, or into a new snapshot if the result has at least half as
    many rows as the current snapshot. Keys must not be null.
    """

    def __init__(
        self, store: Store, keys: Sequence[str], max_updates: int = 16
    ) -> None:
        self._store = store
        self._keys = list(keys)
        self._max_updates = max_updates

    @property
    def revision(self) -> int:
        """The revision of the last committed upsert, or -1 if there is none."""
        parts = self._store.names()
        return int(parts[-1].split("-")[0]) if parts else -1

    def exists(self) -> bool:
        return self.revision >= 0

    def read(self, schema_if_empty: str | None = None) -> DataFrame:
        """Return the latest row per key. Requires ``schema_if_empty`` before the first upsert."""
        if live_parts := self._live_parts():
            return self._merge(*map(self._store.read, live_parts))
        if schema_if_empty is None:
            raise FileNotFoundError(f"{self._store.root} holds no table yet")
        return create_local_df(self._store.spark, [], schema_if_empty)

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``lookup_df``, pruning snapshot partitions."""
        live_parts = self._live_parts()
        snapshot, *deltas = map(self._store.read, live_parts)
        if _BUCKET_COL in snapshot.columns:
            bucket_expr = self._bucket(n_buckets=int(live_parts[0].split("-")[-1]))
            bucket_ids = [
                bucket_id
                for (bucket_id,) in lookup_df.select(bucket_expr).distinct().collect()
            ]
            snapshot = snapshot.filter(F.col(_BUCKET_COL).isin(bucket_ids))
        lookup_keys = lookup_df.select(self._keys).distinct()
        return self._merge(snapshot, *deltas).join(lookup_keys, self._keys, "left_semi")

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Already committed revisions are skipped."""
        current_revision = self.revision
        revision = current_revision + 1 if revision is None else revision
        if revision <= current_revision:
            return
        live_parts = self._live_parts()
        if not live_parts:
            self._write_full(revision, df)
        elif len(live_parts) <= self._max_updates:
            self._store.write(f"{revision:09d}-update", df)
        else:
            snapshot, *deltas = map(self._store.read, live_parts)
            compacted_delta = materialise(self._newest([*deltas, df]))
            if 2 * compacted_delta.count() < snapshot.count():
                self._store.write(f"{revision:09d}-merged", compacted_delta)
            else:
                self._write_full(revision, self._merge(snapshot, compacted_delta))
            for part in set(live_parts) - set(self._live_parts()):
                self._store.retire(part)

    def _write_full(self, revision: int, df: DataFrame) -> None:
        df = materialise(df)
        n_buckets = math.ceil(
            df.count() / get_size_limit(self._store.spark, "rowsPerBucket")
        )
        part_name = f"{revision:09d}-full-{n_buckets}"
        if n_buckets > 1:
            bucketed = df.withColumn(_BUCKET_COL, self._bucket(n_buckets)).repartition(
                _BUCKET_COL
            )
            self._store.write(part_name, bucketed, partition_by=[_BUCKET_COL])
        else:
            self._store.write(part_name, df)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), n_buckets)

    def _live_parts(self) -> list[str]:
        """Return the names of the latest snapshot and the later deltas not yet superseded."""
        parts = self._store.names()
        latest_snapshot = max((part for part in parts if "-full" in part), default="")
        latest_compacted = max(
            (part for part in parts if part.endswith("-merged")), default=""
        )
        return [
            part
            for part in parts
            if part == latest_snapshot or part >= max(latest_snapshot, latest_compacted)
        ]

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        indexed_deltas = (
            df.withColumn("_update", F.lit(index)) for index, df in enumerate(deltas)
        )
        dedup_window = Window.partitionBy(self._keys).orderBy(F.desc("_update"))
        return (
            reduce(DataFrame.unionByName, indexed_deltas)
            .withColumn("_update", F.row_number().over(dedup_window))
            .filter(F.col("_update") == 1)
            .drop("_update")
        )

    def _merge(self, snapshot: DataFrame, *deltas: DataFrame) -> DataFrame:
        snapshot = snapshot.drop(_BUCKET_COL)
        if not deltas:
            return snapshot
        changed_keys = reduce(
            DataFrame.unionByName, (df.select(self._keys) for df in deltas)
        )
        unchanged_df = snapshot.join(changed_keys, self._keys, "left_anti")
        return unchanged_df.unionByName(self._newest(deltas)).select(snapshot.columns)

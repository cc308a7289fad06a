"""Hash-bucketed tables with one row per key, where an upsert rewrites only the affected buckets."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.lookup import store_with_size
from rooftally.session import ROWS_PER_TASK, size_limit
from rooftally.sources.files import Folder
from rooftally.sources.scratch import scratch_scope
from rooftally.sources.versions import Version, VersionedTable


class KeyedTable(VersionedTable):
    """A table partitioned into hash buckets, each holding up to about one task's worth of rows.

    `merge_fn` reduces the existing and new rows for each key to a single row. The bucket count
    doubles when buckets grow too large, which is the only case that forces a full table rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location)
        self._keys = keys
        self._combine = merge_fn

    @scratch_scope()
    def upsert(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Merge `df` into the table, committing it atomically with the metadata in `notes`."""
        prev_commit = {"rows": 0, "buckets": 1, "parts": []} | self.notes()
        updates = store_with_size(self._combine(df))
        num_buckets = prev_commit["buckets"]
        while max(prev_commit["rows"], updates.rows) > num_buckets * size_limit(
            self.spark, ROWS_PER_TASK
        ):
            num_buckets *= 2
        bucket_id = F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets))

        affected_buckets = {part[2] for part in prev_commit["parts"]}
        if num_buckets == prev_commit["buckets"] > 1:
            affected_buckets = {
                f"bucket={n}"
                for (n,) in updates.frame.select(bucket_id).distinct().collect()
            }
        merged_df, replaced_count = updates.frame, 0
        if replaced_parts := [
            part for part in prev_commit["parts"] if part[2] in affected_buckets
        ]:
            existing_df = self.stored_rows(
                Version(self.current().path, prev_commit | {"parts": replaced_parts})
            )
            merged_df = self._combine(merged_df.unionByName(existing_df))
            replaced_count = existing_df.count()

        write_metrics = Observation()
        bucketed_df = merged_df.withColumn("bucket", bucket_id).repartition(
            num_buckets, "bucket"
        )
        with self.draft(notes) as version:
            observed_df = bucketed_df.observe(write_metrics, F.count("*").alias("rows"))
            observed_df.write.partitionBy("bucket").parquet(version.path)
            bucket_dirs = Folder(self.spark, version.path).names("bucket=*")
            version.notes.update(
                rows=prev_commit["rows"] - replaced_count + write_metrics.get["rows"],
                buckets=num_buckets,
                parts=[
                    part
                    for part in prev_commit["parts"]
                    if part[2] not in affected_buckets
                ]
                + [
                    [version.number, version.number, bucket_dir]
                    for bucket_dir in bucket_dirs
                ],
                schema=merged_df.schema.jsonValue(),
            )

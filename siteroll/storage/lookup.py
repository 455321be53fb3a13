"""Hash bucketing of a large static table for repeated lookups by small batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroll.operators.joins import build_key_filter
from siteroll.storage.scratch import resolve_output_dir

BUCKET_ROWS, MAX_BUCKETS = 100_000, 10_000


class BucketedLookup:
    """A copy of ``rows`` partitioned by hash bucket of ``key``, written once for all batches."""

    def __init__(self, rows: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS):
        spark = rows.sparkSession
        num_buckets = min(rows.count() // bucket_rows + 1, MAX_BUCKETS)
        self._key = key
        self._bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
        bucketed = rows.withColumn("bucket", self._bucket)
        path = resolve_output_dir(spark, "lookup")
        bucketed.hint("rebalance", "bucket").write.parquet(path, partitionBy="bucket")
        self._rows = spark.read.schema(bucketed.schema).parquet(path)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows matching a materialized ``batch``, using bucket pruning."""
        buckets = [
            bucket for (bucket,) in batch.select(self._bucket).distinct().collect()
        ]
        candidates = self._rows.filter(F.col("bucket").isin(buckets)).drop("bucket")
        return candidates.transform(build_key_filter(batch.select(self._key)))

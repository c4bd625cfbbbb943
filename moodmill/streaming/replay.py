"""Replay stored rows through a streaming job, to backfill its output or test it on historical data.

The rows are split into several deliveries (batches of files) in arbitrary order, and the job is restarted for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.session import estimate_num_partitions
from moodmill.sources.dumps import MaterializedPrefix, materialize_dumps
from moodmill.storage import FileSystemClient, WorkFolder
from moodmill.streaming.job import StreamJob

NUM_DELIVERIES = 3

_BYTES_PER_PARTITION = (1 << 20, 1 << 30)


def replay_table(
    job: StreamJob, df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay `df` through `job` as Parquet files and return the job's output."""
    spark = df.sparkSession
    with WorkFolder(spark, "deliveries") as work_dir:
        staging_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * num_deliveries))
        staging_df.write.parquet(f"{work_dir}/staged", partitionBy="delivery")
        source = spark.readStream.schema(df.schema).parquet(
            f"{work_dir}/inbox/*", recursiveFileLookup=True
        )
        _run_replay(job, source, work_dir)
    return job.output.read()


def replay_dumps(
    job: StreamJob,
    bucket_lines: DataFrame,
    bucket_name: str,
    prefix: str,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay `bucket_lines` as text files, with `job` reading one bucket prefix, and return the job's output."""
    spark = bucket_lines.sparkSession
    with WorkFolder(spark, "deliveries") as work_dir:
        materialize_dumps(bucket_lines, f"{work_dir}/staged", num_deliveries)
        _run_replay(
            job,
            MaterializedPrefix(
                bucket_name, prefix, store=f"{work_dir}/inbox"
            ).read_stream(spark),
            work_dir,
        )
    return job.output.read()


def _run_replay(job: StreamJob, source: DataFrame, work_dir: str) -> None:
    """Move each delivery directory from `staged` to `inbox` in a single rename, running `job` after each move."""
    fs = FileSystemClient(source.sparkSession, work_dir)
    num_partitions = estimate_num_partitions(
        source.sparkSession, fs.size(work_dir), _BYTES_PER_PARTITION
    )
    for delivery_dir in fs.glob(f"{work_dir}/staged", "delivery=*"):
        fs.move({delivery_dir: f"{work_dir}/inbox/{delivery_dir.rpartition('/')[2]}"})
        job.catch_up(source, num_partitions)

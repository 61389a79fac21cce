"""Backfill a streaming job by replaying historical data from a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.scaling.partitioning import repartition_small_scan
from markbook.sources.tables import stream_table
from markbook.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay ``df`` through a job in ``deliveries`` hash partitions and return the job's result.

    Partitions are moved to ``state/<job>/landing`` and are not ordered by event time. The job stops
    after each one and restarts from its checkpoint. An interrupted replay resumes with the
    remaining partitions, and rerunning a completed replay does not redeliver any data.
    """
    staging_dir = job.state / "outbox"
    landing_dir = job.state / "landing"
    if not landing_dir.exists():
        delivery_id = F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
        partitioned_df = repartition_small_scan(df).withColumn("delivery", delivery_id)
        partitioned_df.write.parquet(
            staging_dir.path, mode="overwrite", partitionBy="delivery"
        )
        landing_dir.add_file("_OPEN")
    stream_df = stream_table(df.sparkSession, landing_dir.path, job.table)
    pending_partitions = staging_dir.names("delivery=")
    for partition in pending_partitions:
        (staging_dir / partition).move_to(landing_dir / partition)
        job.catch_up(stream_df)
    if not pending_partitions:
        job.catch_up(stream_df)
    return job.result()

"""Cut a job's lineage by writing an intermediate table to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import job_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the session's shared folder, and read back.

    Later stages reread the files instead of recomputing, also after an executor is lost.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

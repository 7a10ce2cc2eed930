"""Intermediate tables in the shared folder."""

import uuid

from pyspark.sql import DataFrame

from codeloom.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    Unlike after a checkpoint, Spark knows the size of the files, and joins
    texts with a small table without shuffling the texts.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""The SQL step of a job: one statement over the view ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame

SOURCE_VIEW = "source"


def sql_transform(df: DataFrame, sql: str, view: str = SOURCE_VIEW) -> DataFrame:
    """Expose ``df`` as the temporary view ``source`` and run ``sql`` over it.

    The view is bound in ``df``'s own session, which inside a streaming
    ``foreachBatch`` is the batch's session, not the one that started the stream.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)

"""Join helpers that handle skewed keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tillhouse.llm.expressions import row_struct
from tillhouse.sizes import shuffle_tasks


def salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a materialized lookup table with one row per `join_key` and its matching row count in `uses`.

    Rows with hot keys are salted by source partition id, and the lookup row is replicated for every salt. There are
    at most as many hot keys as shuffle tasks, and no other key exceeds one task's even share of the rows.
    """
    n_tasks = shuffle_tasks(df.sparkSession)
    hot_keys_df = (
        lookup_df.filter(col("uses") > n_tasks).orderBy(desc("uses")).limit(n_tasks)
    )
    is_hot = col(join_key).isin(
        [row[0] for row in hot_keys_df.select(join_key).collect()]
    )
    salted_df = df.withColumn(
        "salt", when(is_hot, spark_partition_id() % n_tasks).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, n_tasks - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df.drop("uses"), [join_key, "salt"], "left").drop(
        "salt"
    )


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return a `key` column and a `row` struct that holds the original columns."""
    return docs.select(key.alias("key"), row_struct())


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` and overwriting any fields with the same names."""
    row = reduce(
        lambda acc, name: acc.withField(name, columns[name]), columns, col("row")
    )
    return df.select(row.alias("row")).select("row.*")

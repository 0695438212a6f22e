"""Helpers to measure shuffle writes and to simulate executor loss by dropping a local session's shuffle output."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def losing_shuffle_output(spark):
    """Drop all shuffle output halfway through the final stage of every collect, write and checkpoint in the block.

    Even-numbered tasks of that stage keep the results they produced before the loss, while the rest read recomputed
    input. Rows are lost or duplicated unless that input is partitioned deterministically. The failure is injected at
    a fixed point, so it does not depend on timing. Raises AssertionError if no stage was retried.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    checkpoint = DataFrame.checkpoint
    retried_attempts = []

    def inject_shuffle_loss(action):
        def wrapper(df, *args, **kwargs):
            final_rdd = df._jdf.queryExecution().toRdd()
            if not (lost_attempts := _get_map_task_attempts(spark, final_rdd)):
                return action(df, *args, **kwargs)
            stage_jdf = spark._jsparkSession.internalCreateDataFrame(
                final_rdd, df._jdf.schema(), False
            )
            stage_df = DataFrame(stage_jdf, spark)
            is_even_partition = spark_partition_id() % 2 == 0
            before_loss_df = checkpoint(stage_df.filter(is_even_partition))
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            after_loss_df = checkpoint(stage_df.filter(~is_even_partition))
            retried_attempts.extend(
                _get_map_task_attempts(spark, final_rdd) - lost_attempts
            )
            return action(before_loss_df.union(after_loss_df), *args, **kwargs)

        return wrapper

    patched_actions = {
        name: inject_shuffle_loss(getattr(DataFrame, name))
        for name in ("collect", "checkpoint")
    }
    with patch.multiple(
        DataFrame,
        write=property(inject_shuffle_loss(DataFrame.write.fget)),
        **patched_actions,
    ):
        yield
    assert retried_attempts, "Nothing was run again"


def measure_shuffle_write_bytes(spark, action):
    """Run an action and return the total shuffle bytes written by its stages."""
    sc = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        sc.listenerBus().waitUntilEmpty()
        return sc.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    # Skipped stages may already have been evicted from the status store.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def _get_map_task_attempts(spark, rdd):
    """Return the IDs of the map task attempts whose shuffle output the RDD would currently read."""
    sc = spark.sparkContext._jsc.sc()
    shuffle_statuses = sc.env().mapOutputTracker().shuffleStatuses()
    shuffle_deps = _iter_scala_collection(
        sc.dagScheduler().getShuffleDependenciesAndResourceProfiles(rdd)._1()
    )
    registered_ids = filter(
        shuffle_statuses.contains, (dep.shuffleId() for dep in shuffle_deps)
    )
    return {
        status.mapId()
        for shuffle_id in registered_ids
        for status in shuffle_statuses.apply(shuffle_id).mapStatuses()
        if status
    }


def _iter_scala_collection(scala_collection):
    iterator = scala_collection.iterator()
    while iterator.hasNext():
        yield iterator.next()

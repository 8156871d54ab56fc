"""Capture Spark stage metrics for a block of code from the driver's status store."""

from contextlib import contextmanager
from types import SimpleNamespace

_METRICS = {
    "tasks": "numCompleteTasks",
    "shuffled_rows": "shuffleWriteRecords",
    "shuffled_bytes": "shuffleWriteBytes",
    "written_rows": "outputRecords",
    "memory": "peakExecutionMemory",
}


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        if stage.numCompleteTasks():
            stages.append(
                SimpleNamespace(
                    **{
                        name: getattr(stage, metric)()
                        for name, metric in _METRICS.items()
                    }
                )
            )

"""Session defaults and helpers for running Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Jobs take the as-of time as a parameter so that reruns are deterministic. This is the default when none is passed.
DEFAULT_AS_OF = datetime(2026, 1, 1)

TASK_ROWS_SETTING = "spark.deedbook.taskRows"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One legal entity or counterparty can account for a third of the rows, so split skewed join partitions even
    # if it costs an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The workflow runs many more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The rule catalog generates methods too large for the JVM to JIT-compile; have Spark split those instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Every job also runs on a caller-provided session."""
    builder = SparkSession.builder.appName("deedbook").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session, including its storage config, and apply ``settings`` to the clone only."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily set this thread's active session. Spark resolves Python data sources only in the active session."""
    jvm_session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        jvm_session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    """Return the row count threshold for processing in a single task. Only larger groups are worth splitting."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "100000"))


def submit_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Run a Spark action in a background thread. It inherits the caller's job group and is cancelled with it."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Errors are raised only after all finish."""
    if len(actions) < 2:
        return [action() for action in actions]
    futures = [submit_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]

"""Working folders that every executor can reach and that outlive any one of them."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.location import Location

# For each open `scratch_cleanup` block, the folders that were handed out during it.
_cleanup_scopes: list[list[Location]] = []

# The folders that this thread has taken for the `stored_result` that it is working on.
_working_folders: ContextVar[list[Location]] = ContextVar("working_folders")


def new_persistent_folder(spark: SparkSession, purpose: str) -> Location:
    """A new folder below the one that the session names in `spark.checkpoint.dir`."""
    return (
        Location(spark, _get_checkpoint_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A `lasting_folder` that an enclosing `scratch_cleanup` or `stored_result` deletes."""
    folder = new_persistent_folder(spark, purpose)
    if _cleanup_scopes:
        _cleanup_scopes[-1].append(folder)
    _working_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_cleanup() -> Iterator[None]:
    """Delete, when the block ends, the scratch folders that this process made during it.

    Results often read from scratch tables, so use or store them inside the block.
    """
    _cleanup_scopes.append([])
    try:
        yield
    finally:
        for folder in _cleanup_scopes.pop():
            folder.discard()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once into a scratch table.

    This cuts their lineage. It also tells Spark their true size, which it grossly overestimates for
    the result of a join.
    """
    return new_scratch_folder(rows.sparkSession, purpose).write(rows)


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, compact: bool = False
) -> Iterator[DataFrame]:
    """`materialize` for rows that are needed only during the block, and deleted after it."""
    folder = new_scratch_folder(rows.sparkSession, purpose)
    try:
        yield (folder.compact() if compact else folder).write(rows)
    finally:
        folder.discard()


def stored_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function `materialize` its result and delete the scratch tables that led to it.

    A long job then holds the working tables of one step at a time. They also go if the step fails.
    Tables that other threads make meanwhile are left alone.
    """

    @wraps(step)
    def store(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        working: list[Location] = []
        context = copy_context()
        context.run(_working_folders.set, working)
        try:
            return materialize(
                context.run(step, *args, **kwargs), step.__name__.strip("_")
            )
        finally:
            for folder in working:
                folder.discard()

    return store


def iterate_until_converged(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_final: Callable[[DataFrame], bool],
    purpose: str,
) -> DataFrame:
    """Apply `step` until the state `is_final`.

    Each state is written to a scratch table, so plans do not grow and a lost executor costs at most
    one step. A state is deleted once the next one is stored.
    """
    folder = new_scratch_folder(start.sparkSession, purpose)
    n_steps = 0
    state = (folder / "0").write(start)
    while not is_final(state):
        state = (folder / str(n_steps + 1)).write(step(state))
        (folder / str(n_steps)).discard()
        n_steps += 1
    return state


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()

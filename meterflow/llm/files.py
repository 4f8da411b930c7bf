"""Binary files that tasks write to and read from the shared folder.

Each task names its file anew, and the table of written files lists only those
of tasks that ended well. A task that is run again, or twice at once, leaves at
most a file that no table names.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meterflow.session import job_folder, qualified


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run, named with its scheme, as tasks need it."""
    return qualified(spark, job_folder(spark, job))


def create(folder: str, ending: str):
    """(path, open file) for a new file of this task."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str):
    """The file at ``path``, open for reading at any place."""
    store, base = fs.FileSystem.from_uri(path)
    return store.open_input_file(base)


def each_alone(files: DataFrame, n: int) -> DataFrame:
    """The table of files dealt out so that tasks read few files each."""
    return files.repartition(max(1, n))

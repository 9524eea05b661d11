"""Output folders that appear complete or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def published_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder beside ``path`` to write into, renamed to ``path`` once the block has ended without an error.

    Fails before the block runs if ``path`` exists. After an error the new
    folder is removed and ``path`` is as it was. If another job has made
    ``path`` meanwhile, the rename fails and that folder stays.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    target = files.makeQualified(target)
    if files.exists(target):
        raise FileExistsError(f"output path exists already: {path}")
    staged = hadoop.Path(target.getParent(), f"_{target.getName()}-{uuid.uuid4().hex[:12]}")
    done = False
    try:
        yield staged.toString()
        none = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(staged, target, none)
        done = True
    finally:
        if not done:
            files.delete(staged, True)

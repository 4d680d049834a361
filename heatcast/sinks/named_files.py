"""Text files with names of their own, for people and programs outside Spark.

Spark names the files that it writes itself.  Here each file's lines are written, in order, to a folder of their own,
and the one part file in it is then renamed; only names change hands on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_named_files(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` (fichier, ordre, value) as one UTF-8 text file per ``fichier`` in ``folder``.

    A file's lines are sorted by ``ordre`` and written by one task, which streams them.  ``folder`` must not hold
    files of these names yet.
    """
    parts = f"{folder}/_parts-{uuid.uuid4().hex}"
    (lines.repartition("fichier").sortWithinPartitions("fichier", "ordre").select("fichier", "value")
     .write.partitionBy("fichier").text(parts))
    spark = lines.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(path(f"{parts}/fichier=*/part-*")):
        name = part.getPath().getParent().getName().removeprefix("fichier=")
        if not files.rename(part.getPath(), path(f"{folder}/{name}")):
            raise FileExistsError(f"{folder}/{name}")
    files.delete(path(parts), True)

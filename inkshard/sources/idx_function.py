"""A table function that unfolds the bytes of IDX files in SQL::

    SELECT path, r.* FROM idx_files, LATERAL idx_records(content) r
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from inkshard.functions.columns import IMAGES_HEADER, IMAGES_MAGIC, LABELS_HEADER, LABELS_MAGIC

RECORDS = "sample_id long, height int, width int, record binary"


class IdxRecords:
    """One row per record: an image's bytes with its size, or a label's byte. Null and
    anything but a complete image or label file give no rows."""

    def eval(self, content: bytes):
        data = memoryview(content or b"")
        head = [int(x) for x in np.frombuffer(data[:len(data) // 4 * 4][:IMAGES_HEADER], ">u4")]
        if head[:1] == [IMAGES_MAGIC] and len(head) == 4:
            start, count, height, width = IMAGES_HEADER, *head[1:]
            size = height * width
        elif head[:1] == [LABELS_MAGIC] and len(head) > 1:
            start, count, height, width, size = LABELS_HEADER, head[1], None, None, 1
        else:
            return
        if len(data) == start + count * size:
            for i in range(count):
                yield i, height, width, bytes(data[start + i * size:start + (i + 1) * size])


def register(spark: SparkSession, name: str = "idx_records") -> None:
    """Make the function known to the session's SQL."""
    spark.udtf.register(name, udtf(IdxRecords, returnType=RECORDS))

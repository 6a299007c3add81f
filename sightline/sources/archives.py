"""Zip archives stored in a binary column, unpacked on the executors.

Each archive row becomes one row per file member with its uncompressed bytes.
The work is per archive, so it scales with the number of archives; an archive
that is not a readable zip fails the job.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sightline.worker import ship_with_tasks, spread_for_python

ship_with_tasks(__name__)


def unpack_archives(archives: DataFrame, keep: list[str], content_col: str = "content",
                    member_filter: str | None = None) -> DataFrame:
    """``keep..., member, size, content``: one row per file member (directories
    excluded).  ``member_filter`` keeps only members with exactly that path."""
    src = spread_for_python(archives.select(*keep, content_col), keep[0])
    schema = T.StructType(
        [src.schema[c] for c in keep]
        + [T.StructField("member", T.StringType()), T.StructField("size", T.LongType()),
           T.StructField("content", T.BinaryType())]
    )
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = batch.column(content_col).to_pylist()
            kept = {c: batch.column(c).to_pylist() for c in keep}
            for i, blob in enumerate(blobs):
                if blob is None:
                    continue
                with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or (member_filter is not None and info.filename != member_filter):
                            continue
                        data = archive.read(info)
                        row = {c: kept[c][i] for c in keep} | {"member": info.filename, "size": len(data), "content": data}
                        yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)

    return src.mapInArrow(run, schema)

"""Read a folder of map export files, zipped (``.kmz``) or plain (``.kml``), at once or as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.placemarks import extract_placemarks, geocode_rows
from sightline.plans.locations import KML_MEMBER
from sightline.schemas import GEOCODED
from sightline.sources.kml import scan_kml
from sightline.sources.store import TableStore

ANY_CASE = "*.[kK][mM][lLzZ]"
FILE = "path string, modificationTime timestamp, length long, content binary"
COLUMNS = ["number", "title", "classification", "timestamp", "latitude", "longitude"]
LOCATIONS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("folder_pos", T.IntegerType()), *[GEOCODED[c] for c in COLUMNS],
])


def file_locations(files: DataFrame) -> DataFrame:
    """One typed location per report folder of each file (``path``, ``content``), empty folders included.

    ``folder_pos`` is the folder's place in its document, from 1.
    """
    name = F.element_at(F.split("path", "/"), -1)
    named = files.select(name.alias("file_name"), "content", F.lower("path").endswith("z").alias("zipped"))
    folders = extract_placemarks(scan_kml(named, ["file_name"], zip_member=KML_MEMBER, zipped_col="zipped"), ["file_name"])
    return geocode_rows(folders, F.lit(None).cast("date"), keep=["file_name", "folder_pos"]).select(*LOCATIONS.names)


def read_map_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The locations of all export files in ``folder``; files with other endings are ignored."""
    return file_locations(spark.read.format("binaryFile").option("pathGlobFilter", ANY_CASE).load(folder))


def follow_map_exports(store: TableStore, folder: str, files_per_trigger: int = 100) -> DataFrame:
    """Add the files that have arrived in ``folder`` to the table ``map_exports``, each once, and return it.

    Every micro-batch is one version of the table, named after the batch.  A batch that is
    repeated after a stop finds its version and leaves it.
    """
    files = store.spark.readStream.format("binaryFile").schema(FILE).option("pathGlobFilter", ANY_CASE).option(
        "maxFilesPerTrigger", files_per_trigger).load(folder)

    def add(batch: DataFrame, epoch: int) -> None:
        if not store.published_by("map_exports", f"batch-{epoch}"):
            with store.as_run(f"batch-{epoch}"):
                store.publish("map_exports", file_locations(batch))

    query = files.writeStream.foreachBatch(add).option("checkpointLocation", f"{store.root}/_streams/map_exports")
    query.trigger(availableNow=True).start().awaitTermination()
    return store.read_all("map_exports", LOCATIONS)

"""Map locations: unpack the zipped KML exports, extract one location per report
folder, merge into the stored ``geocoded`` table, and index grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import cells
from sightline.operators.merge import latest_per_key, merge_versions
from sightline.operators.placemarks import check_alignment, extract_placemarks, geocode_rows
from sightline.plans.context import fresh_store, load
from sightline.schemas import GEOCODED, GEOCODED_COLUMNS
from sightline.sources.archives import unpack_archives
from sightline.sources.kml import scan_kml
from sightline.sources.store import TableStore

KML_MEMBER = "doc.kml"
REQUIRED = ["number", "title", "classification", "timestamp", "latitude", "longitude"]
ARCHIVE_COLUMNS = ["archive_id", "archive_fetched_at"]


def scan_archive_placemarks(archives: DataFrame) -> DataFrame:
    """Raw placemark rows of each archive's ``doc.kml``, streamed out of the zip."""
    return scan_kml(archives, ["archive_id"], zip_member=KML_MEMBER).where("placemark_pos is not null")


def archive_placemarks(archives: DataFrame) -> DataFrame:
    """Per report folder: archive_id, folder_pos, title, classification, when_text,
    latitude, longitude, number (untyped time, no cell)."""
    return extract_placemarks(scan_archive_placemarks(archives), ["archive_id"])


def archive_alignment(archives: DataFrame) -> DataFrame:
    """The alignment check of every archive that has folders, even if all are empty."""
    folders = scan_kml(archives, ["archive_id"], zip_member=KML_MEMBER)
    return check_alignment(extract_placemarks(folders, ["archive_id"]), ["archive_id"])


def extract_locations(archives: DataFrame) -> DataFrame:
    """Typed locations of every report folder of every archive: the geocoded
    columns plus ``archive_id`` and ``archive_fetched_at``.  A folder without a
    placemark gives a row of NULLs.

    ``extraction_date`` is the date the archive was fetched.  The archive's fetch
    time is carried through the KML pass (one value per archive), so no join is
    needed.  An archive that is not a readable zip fails the job.
    """
    src = archives.select("archive_id", F.col("fetched_at").alias("archive_fetched_at"), "content")
    extracted = extract_placemarks(scan_kml(src, ARCHIVE_COLUMNS, zip_member=KML_MEMBER), ARCHIVE_COLUMNS)
    typed = geocode_rows(extracted, F.to_date(F.col("archive_fetched_at")), keep=ARCHIVE_COLUMNS)
    return typed


def quarantine_incomplete(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete, incomplete): rows missing a required value are set aside."""
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return batch.where(complete), batch.where(~complete)


def merge_geocoded(stored: DataFrame | None, batch: DataFrame, flag_new: str | None = None) -> DataFrame:
    """Latest extraction_date per number; on equal dates a batch row beats a stored
    row, and among batch rows the later archive fetch, then the larger archive id."""
    extra = [F.col("archive_fetched_at").desc_nulls_last(), F.col("archive_id").desc_nulls_last()]
    extra += [F.col(c).asc_nulls_first() for c in GEOCODED_COLUMNS if c not in ("number", "extraction_date")]
    new = batch.select(*GEOCODED_COLUMNS, *ARCHIVE_COLUMNS)
    old = None
    if stored is not None:
        old = stored.select(
            *GEOCODED_COLUMNS, F.lit(None).cast("long").alias("archive_id"),
            F.lit(None).cast("timestamp_ntz").alias("archive_fetched_at"))
    merged = merge_versions(old, new, ["number"], "extraction_date", keep="latest", tie="new",
                            extra_order=extra, flag_new=flag_new)
    return merged.select(*GEOCODED_COLUMNS, *([flag_new] if flag_new else []))


def merge_geocoded_batch(store: TableStore, archives: DataFrame, part: str = "") -> DataFrame:
    """Extract every archive, quarantine incomplete rows, merge and publish ``geocoded``.

    ``part`` (such as ``/epoch=3``) keeps the check and the quarantine of one batch
    of a stream beside those of the others.

    The per-archive alignment check is published as ``kml_alignment`` (a failing
    archive is reported, its rows still flow on).
    """
    batch = extract_locations(archives).checkpoint(eager=True)
    store.publish(f"kml_alignment{part}", check_alignment(batch, ["archive_id"], time_col="timestamp"))
    complete, incomplete = quarantine_incomplete(batch)
    store.publish(f"geocoded_quarantine{part}", incomplete)
    stored = store.read_or_empty("geocoded", GEOCODED)
    return store.publish("geocoded", merge_geocoded(stored, complete))


def geocoded_merge_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """How a merge changes each number: inserted, kept, moved, reclassified,
    retitled or unchanged (hexid is ignored)."""
    complete, _ = quarantine_incomplete(batch)
    merged = merge_geocoded(stored, complete, flag_new="_from_batch")
    prev = latest_per_key(stored.select(*GEOCODED_COLUMNS), ["number"], "extraction_date").select(
        F.col("number").alias("_n"), F.col("extraction_date").alias("old_extraction"), F.lit(True).alias("_stored"),
        *[F.col(c).alias(f"_old_{c}") for c in ("title", "classification", "timestamp", "latitude", "longitude")],
    )
    j = merged.join(prev, merged["number"].eqNullSafe(prev["_n"]), "left")

    def differs(*cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        return cond

    change = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(~F.col("_from_batch"), "kept")
        .when(differs("latitude", "longitude"), "moved")
        .when(differs("classification"), "reclassified")
        .when(differs("title", "timestamp"), "retitled")
        .otherwise("unchanged")
    )
    return j.select("number", change.alias("change"), "old_extraction",
                    F.col("extraction_date").alias("new_extraction"))


def moved_locations(archives: DataFrame) -> DataFrame:
    """Reports whose map position differs from that in the last earlier export that has
    one: both positions, the distance in metres and whether the grid cell changed."""
    src = archives.select("archive_id", F.col("fetched_at").alias("archive_fetched_at"), "content")
    placed = extract_placemarks(scan_kml(src, ARCHIVE_COLUMNS, zip_member=KML_MEMBER), ARCHIVE_COLUMNS).where(
        "number is not null and latitude is not null and longitude is not null")
    first = placed.groupBy("number", *ARCHIVE_COLUMNS).agg(
        F.min(F.struct("folder_pos", "latitude", "longitude")).alias("_p"))
    # One row per export, so the history of a number is short.
    exports = Window.partitionBy("number").orderBy("archive_fetched_at", "archive_id")
    both = first.select(
        "number", "archive_id", F.lag("archive_id").over(exports).alias("previous_archive_id"),
        F.lag("_p.latitude").over(exports).alias("old_latitude"), F.lag("_p.longitude").over(exports).alias("old_longitude"),
        "_p.latitude", "_p.longitude",
    )
    old, new = [(F.col(f"{a}latitude"), F.col(f"{a}longitude")) for a in ("old_", "")]
    moved = both.where(F.col("previous_archive_id").isNotNull() & ((old[0] != new[0]) | (old[1] != new[1])))
    return moved.select(
        "*", cells.distance_m(*old, *new).alias("distance_m"), (cells.cell_id(*old) != cells.cell_id(*new)).alias("cell_changed"))


def index_cells(geocoded: DataFrame, res: int = cells.DEFAULT_RESOLUTION) -> DataFrame:
    """Each location with the id and centre of its grid cell."""
    with_cell = geocoded.select("number", "latitude", "longitude",
                                cells.cell_id(F.col("latitude"), F.col("longitude"), res).alias("cell"))
    center = cells.cell_center(F.col("cell"), res)
    return with_cell.select("number", "latitude", "longitude", "cell",
                            center["lat"].alias("center_lat"), center["lon"].alias("center_lon"))


def cell_centers(cell_ids: DataFrame, res: int = cells.DEFAULT_RESOLUTION) -> DataFrame:
    """Centre of each distinct non-NULL cell id; an id of another grid fails the job."""
    distinct = cell_ids.select("cell").where(F.col("cell").isNotNull()).distinct()
    center = cells.cell_center(F.col("cell"), res)
    return distinct.select("cell", center["lat"].alias("center_lat"), center["lon"].alias("center_lon"))


# -------------------------------------------------------------------------- jobs
def unpack_map_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack_archives(load(spark, data_dir, "map_archives"), ["archive_id"])


def scan_kml_placemarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_archive_placemarks(load(spark, data_dir, "map_archives")).select(
        "archive_id", "folder_pos", "placemark_pos", "name", "description", "when_text", "longitude", "latitude")


def extract_placemarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_placemarks(load(spark, data_dir, "map_archives"))


def check_kml_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_alignment(load(spark, data_dir, "map_archives"))


def moved_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return moved_locations(load(spark, data_dir, "map_archives"))


def extract_map_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed locations of all archives; the alignment check is published alongside."""
    store = fresh_store(spark, data_dir, "locations")
    batch = extract_locations(load(spark, data_dir, "map_archives")).checkpoint(eager=True)
    store.publish("kml_alignment", check_alignment(batch, ["archive_id"], time_col="timestamp"))
    return batch.select(*GEOCODED_COLUMNS)


def merge_geocoded_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "merge-geocoded")
    return merge_geocoded_batch(store, load(spark, data_dir, "map_archives"))


def geocoded_merge_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoded_merge_changes(load(spark, data_dir, "geocoded"), extract_locations(load(spark, data_dir, "map_archives")))


def repair_geocoded_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "repair-geocoded")
    return store.publish("geocoded", latest_per_key(load(spark, data_dir, "geocoded"), ["number"], "extraction_date"))


def index_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_cells(load(spark, data_dir, "geocoded"))


def cell_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_centers(index_cells(load(spark, data_dir, "geocoded")))


def geocoded_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations extracted from the map exports that lack a required value (number,
    title, classification, time or position) and so are not merged; with the
    archive they came from."""
    _, incomplete = quarantine_incomplete(extract_locations(load(spark, data_dir, "map_archives")))
    return incomplete.select(*GEOCODED_COLUMNS, "archive_id")


# --------------------------------------------------------------- reference SQL
# Stored locations collapsed to the latest extraction of each number.
REPAIR_GEOCODED_STATE_SQL = """
SELECT number, title, classification, "timestamp", latitude, longitude, hexid, extraction_date FROM (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY extraction_date DESC NULLS LAST,
      title ASC NULLS FIRST, classification ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
      latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, hexid ASC NULLS FIRST) AS rn
  FROM geocoded) WHERE rn = 1
"""

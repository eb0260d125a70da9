"""Streaming file sources with the same schemas as the batch jobs' input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linkwright.entities import ALL_ENTITIES, EntitySpec
from linkwright.functions.expressions import literal, mapped
from linkwright.functions.times import from_file_stamp
from linkwright.schemas import SCHEMAS
from linkwright.storage.landing import ARCHIVE, LOOKUP_FILE
from linkwright.storage.location import Location

_EXTRACT_NAME_PATTERN = r"(?:\A|/)changes-(\w+)[^/]*\z"
_EXTRACT_FOLDER_PATTERN = r"([^/]+/changes-\w+\.csv)/[^/]+\z"
_PAGE_NAME_PATTERN = r"\Achanges-(\w+)-(\d{8}T\d{12})\.(\d{1,9})\.json\z"


def watch_table(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the registered schema for `table`."""
    return (
        _make_stream_reader(spark, batch_bytes).schema(SCHEMAS[table]).parquet(folder)
    )


def watch_extracts(
    spark: SparkSession,
    folder: str,
    batch_bytes: int | None = None,
    specs: Sequence[EntitySpec] = ALL_ENTITIES,
) -> DataFrame:
    """Stream `changes-<entity>...csv` extracts as `landed_files`. Other CSV files are unlisted (null `model`).

    An extract is a single file or a folder of part files written by `Landing`. Part files are identified by their
    run and extract name, so they sort in run order. The landing folder's lookup files and archive are skipped.
    """
    archive_path = Location(spark, folder).path(ARCHIVE).toUri().getRawPath()
    files_df = _stream_whole_files(spark, folder, "*.csv", batch_bytes).filter(
        f"NOT contains(path, {literal(f'{archive_path}/')}) AND NOT endswith(path, '/{LOOKUP_FILE}/' || file_name)"
    )
    name_expr = f"coalesce(nullif(regexp_extract(path, r'{_EXTRACT_FOLDER_PATTERN}'), ''), file_name)"
    model_expr = mapped(
        f"regexp_extract(file_name, r'{_EXTRACT_NAME_PATTERN}')",
        {spec.entity: spec.model for spec in specs},
    )
    return files_df.selectExpr(f"{name_expr} AS file_name", "body").selectExpr(
        "file_name", f"{model_expr} AS model", "body"
    )


def watch_pages(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream JSON files that match the paginated extract's naming pattern as `result_pages`."""
    entity, timestamp, page_no = (
        f"regexp_extract(file_name, r'{_PAGE_NAME_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    pages_df = _stream_whole_files(spark, folder, "*.json", batch_bytes).filter(
        f"file_name RLIKE r'{_PAGE_NAME_PATTERN}'"
    )
    return pages_df.selectExpr(
        "file_name",
        f"{entity} AS entity",
        f"{from_file_stamp(timestamp)} AS as_at",
        f"int({page_no}) AS page_no",
        "body",
    )


def _stream_whole_files(
    spark: SparkSession, folder: str, pattern: str, batch_bytes: int | None
) -> DataFrame:
    files_df = _make_stream_reader(spark, batch_bytes).text(
        folder, wholetext=True, pathGlobFilter=pattern
    )
    return files_df.selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_path AS path",
        "value AS body",
    )


def _make_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # With the default maxFileAge, Spark skips files modified more than a week before the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader

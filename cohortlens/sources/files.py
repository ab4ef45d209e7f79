"""File sources and sinks: daily member lists, the ragged roster, snapshot JSON and report files.

Folders are read with one ``spark.read`` call each (never a loop over files);
the file a row came from is taken from the hidden ``_metadata`` column.
"""

from __future__ import annotations

import gzip
import io
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_ID_COLUMN = "0"


def source_file_name():
    """Name of the file a row was read from, as written (the metadata column is URI-encoded)."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


SNAPSHOT_RECORD_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def list_member_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names, paths, sizes and modification times of a folder's member lists (contents are not read)."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return df.select(source_file_name().alias("file_name"), "path", "length", "modificationTime")


def read_member_list_files(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """All ``members_<strategy>_<risk>_<date>.csv`` files of a folder, or some by path: (file_name, external_id).

    Each file holds one id per row under the header ``0``; ids keep their
    spaces exactly as written.
    """
    schema = T.StructType([T.StructField(MEMBER_ID_COLUMN, T.StringType())])
    df = (spark.read.schema(schema).option("header", True).option("pathGlobFilter", "*.csv")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(files))
    return df.select(source_file_name().alias("file_name"), F.col(f"`{MEMBER_ID_COLUMN}`").alias("external_id"))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header and string columns (the ragged roster and cohort matrices)."""
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = True, order: tuple[str, ...] = ()) -> None:
    """Write a report with a header into a new folder; ``single_file`` for small reports opened as one file.

    The report itself is still computed in parallel; one task only sorts the finished
    rows by ``order`` and writes them.
    """
    out = df.repartition(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    (out.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def unpack_roster(wide: DataFrame, index_column: str | None = None) -> DataFrame:
    """Ragged roster (one null-padded id column per cohort) -> (cohort, external_id) rows, empty cells dropped."""
    cohorts = [c for c in wide.columns if c != index_column]
    if index_column is None and cohorts and cohorts[0] in ("", "_c0", "index"):
        cohorts = cohorts[1:]
    if not cohorts:
        return wide.sparkSession.createDataFrame([], "cohort string, external_id string")
    long = wide.select(F.lit(0).alias("_i"), *[F.col(f"`{c}`") for c in cohorts]).unpivot(
        ["_i"], [F.col(f"`{c}`") for c in cohorts], "cohort", "external_id")
    return long.where(F.col("external_id").isNotNull()).select("cohort", "external_id")


def pack_roster(pairs: DataFrame, cohorts: list[str]) -> DataFrame:
    """(cohort, external_id) rows -> one column per cohort, aligned by position (ids in order), null-padded.

    ``cohorts`` is the list of labels to lay out as columns (a cohort without
    members still gets an empty column).  The row index column is ``index``.
    """
    place = F.row_number().over(Window.partitionBy("cohort").orderBy("external_id")) - 1
    ranked = pairs.select("cohort", "external_id", place.alias("index"))
    return ranked.groupBy("index").pivot("cohort", cohorts).agg(F.first("external_id"))


def snapshot_file_glob(snapshot_dt=None) -> str:
    """Name pattern of snapshot files, optionally of one date (``allocation_<yyyyMMdd>_*.json.gz``)."""
    if snapshot_dt is None:
        return "allocation_*.json.gz"
    return f"allocation_{str(snapshot_dt)[:10].replace('-', '')}_*.json.gz"


def list_snapshot_files(spark: SparkSession, files: str | list[str], snapshot_dt=None) -> DataFrame:
    """Names, paths, sizes and modification times of snapshot files (contents are not read)."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", snapshot_file_glob(snapshot_dt)).load(files)
    return df.select(source_file_name().alias("file_name"), "path", "length", "modificationTime")


def read_snapshot_files(spark: SparkSession, files: str | list[str], snapshot_dt=None) -> DataFrame:
    """Gzipped JSON array files ``allocation_<yyyyMMdd>_<n>.json.gz`` -> (file_name, portfolio_id, payload).

    ``files`` is a folder, or the paths of some files. With ``snapshot_dt`` only files
    whose name holds that date are listed (a glob on the name, so other dates are never
    opened).  Gzip files are not splittable, so parallelism is one task per file.  A
    file that is not JSON comes back as one record without a payload, which loads
    quarantine under its name.  One whose compressed data is damaged gives no records
    and doesn't stop the others; ``damaged_snapshot_files`` names it.
    """
    pattern = snapshot_file_glob(snapshot_dt)
    df = (spark.read.schema(SNAPSHOT_RECORD_SCHEMA).option("multiLine", True).option("ignoreCorruptFiles", True)
               .option("pathGlobFilter", pattern).json(files))
    return df.select(source_file_name().alias("file_name"), "portfolio_id", "payload")


def gzip_damage(content: bytes) -> str | None:
    """Why gzipped JSON can't be read to its end; None for an intact file without records."""
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            blank = not any(part.strip(b"[] \t\r\n") for part in iter(lambda: stream.read(1 << 20), b""))
    except (EOFError, OSError, zlib.error) as error:
        return f"damaged file: {error}"
    if not blank:
        raise OSError("an intact snapshot file gave no records; storage may have failed, so run the load again")
    return None


def damaged_snapshot_files(spark: SparkSession, files: str | list[str], loaded: DataFrame, snapshot_dt=None) -> DataFrame:
    """(file_name, problem) for snapshot files that are damaged, given the ``loaded`` records of all others.

    Only files without any record are opened again.
    """
    listed = list_snapshot_files(spark, files, snapshot_dt)
    silent = [r.path for r in listed.join(loaded.select("file_name").distinct(), "file_name", "left_anti").collect()]
    schema = "file_name string, problem string"
    if not silent:
        return spark.createDataFrame([], schema)

    def examine(batches):
        for pdf in batches:
            yield pdf.assign(problem=pdf["content"].map(gzip_damage))[["file_name", "problem"]]

    opened = spark.read.format("binaryFile").load(silent).select(source_file_name().alias("file_name"), "content")
    return opened.mapInPandas(examine, schema).where("problem IS NOT NULL")


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A text table (CSV with a header) with every field exactly as written, all as text.

    Quoted fields may hold separators, quotes (doubled) and line breaks. An empty field is
    null, an empty pair of quotes an empty text. As lines can't be told from line breaks in
    fields, each file is read by one task: deliver a large table in several files.
    """
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="\0",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)

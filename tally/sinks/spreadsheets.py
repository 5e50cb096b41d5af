"""Result files for spreadsheet users: one semicolon text file per batch, month and verdict.

``write_files`` hands lines to a data source of its own. Each task streams the lines of a file to a
folder beside the results. When all tasks have finished, the commit moves the files of each batch
into place together, so readers see either the old result or the whole new one. A failed write
removes what it had written and leaves the old result alone.
"""

from __future__ import annotations

import sys
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tally.sinks.report_csv import CSV_OPTIONS, as_report_text, read_text_csv
from tally.sources import exports

# Tasks carry this module's code, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Marketplaces are written from several threads, but a session takes one registration at a time.
_REGISTRATION = threading.Lock()


@dataclass
class Written(WriterCommitMessage):
    """Files that one task completed, as (result folder, where it stands now)."""

    files: list[tuple[str, str]]


class LineFiles(DataSource):
    """Writes rows (folder, name, line), sorted by the first two, to ``<path>/<folder>/<name>``.

    Option ``header`` is the first line of every file.
    """

    @classmethod
    def name(cls) -> str:
        return "line_files"

    def writer(self, schema: T.StructType, overwrite: bool) -> LineFilesWriter:
        return LineFilesWriter(self.options["path"], self.options["header"])


class LineFilesWriter(DataSourceArrowWriter):
    def __init__(self, path: str, header: str):
        self.path, self.header = path.rstrip("/"), header
        self.run = f"{self.path}/novo-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        # A task that is tried again writes to another folder, so no half-written file is taken.
        fs, base = exports.file_system(f"{self.run}/{uuid.uuid4().hex}")
        files, now, out = [], None, None
        for batch in iterator:
            for folder, name, line in zip(*(batch.column(c).to_pylist() for c in ("folder", "name", "line")), strict=True):
                if (folder, name) != now:
                    if out:
                        out.close()
                    now, place = (folder, name), f"{base}/{folder}/{name}"
                    fs.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(place)
                    out.write(f"{self.header}\n".encode())
                    files.append((folder, place))
                out.write(f"{line}\n".encode())
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, base = exports.file_system(self.path)
        _, run = exports.file_system(self.run)
        folders = sorted({folder for m in messages if m for folder, _ in m.files})
        for folder in folders:
            fs.create_dir(f"{run}/{folder}", recursive=True)
        for folder, place in (file for m in messages if m for file in m.files):
            fs.move(place, f"{run}/{folder}/{place.rsplit('/', 1)[1]}")
        for folder in folders:
            target = f"{base}/{folder}"
            parent = target.rsplit("/", 1)[0]
            fs.create_dir(parent, recursive=True)
            if fs.get_file_info(target).type:
                fs.create_dir(f"{parent}/anteriores", recursive=True)
                fs.move(target, f"{parent}/anteriores/{uuid.uuid4().hex}")
            fs.move(f"{run}/{folder}", target)
        self._remove_run()

    def abort(self, messages: list[Written | None]) -> None:
        self._remove_run()

    def _remove_run(self) -> None:
        """Remove the folder that this write itself made for its unfinished files."""
        fs, run = exports.file_system(self.run)
        if fs.get_file_info(run).type:
            fs.delete_dir(run)


def write_files(rows: DataFrame, root: str, folder: F.Column, name: F.Column, columns: list[str]) -> None:
    """Write ``columns`` of ``rows`` as text to the file ``name`` of ``folder`` under ``root``.

    Every folder that gets a file holds only the new ones afterwards. Rows of a file pass through one
    task, which streams them.
    """
    with _REGISTRATION:
        rows.sparkSession.dataSource.register(LineFiles)
    text = as_report_text(rows.select(*columns, folder.alias("_folder"), name.alias("_name")))
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    lines = text.select(
        F.col("_folder").alias("folder"), F.col("_name").alias("name"), F.to_csv(F.struct(*columns), options).alias("line")
    )
    sorted_lines = lines.repartition("folder", "name").sortWithinPartitions("folder", "name")
    sorted_lines.write.format("line_files").mode("append").option("header", CSV_OPTIONS["sep"].join(columns)).save(root)


def read_files(spark: SparkSession, paths: str, columns: list[str]) -> DataFrame:
    """Records of written files as text, with ``file``, the name of the file without its ending."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    read = read_text_csv(spark, paths, schema, CSV_OPTIONS, F.col("_metadata.file_name").alias("file"))
    return read.withColumn("file", F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), r"\.csv\z", ""))

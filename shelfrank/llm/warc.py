"""Write pages as WARC archives and read archives back, including corrupt ones.

Tasks stream the files record by record through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure),
so memory usage does not depend on archive size. The folder must be accessible from every executor.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.corpus import stage_to_storage
from shelfrank.llm.kernels.batches import SLICE_BYTES, limit_batch_bytes
from shelfrank.llm.kernels.warc_records import encode, scan_records, hash_stored_bytes
from shelfrank.session import get_parallelism

# Conventional target size of a WARC file (1 GiB).
ARCHIVE_BYTES = 1 << 30

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or an absolute path to its file system and path."""
    return fs.FileSystem.from_uri(folder)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a record captured at the ISO 8601 time ``date``.

    Returns each ``archive`` with its ``n_records`` and ``n_bytes``. An archive is written to a temporary file and
    renamed once complete, and a retried task writes the same names again. The folder must be new or empty. Null HTML
    is stored as empty and a null URL as ``about:blank``. Rows are not deduplicated, other columns are ignored, and
    empty input produces an empty folder.
    """
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    if file_system.get_file_info(fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")
    )
    write_partition = partial(
        _write, folder=folder, date=date, compress=compress, archive_bytes=archive_bytes
    )
    return stage_to_storage(
        rows.mapInArrow(write_partition, "archive string, n_records long, n_bytes long")
    )


def read_records(
    spark: SparkSession, folder: str, with_content: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into one row per record or unreadable byte range.

    A row has the ``archive``'s name, the ``offset``, ``length`` and ``sha256`` of the stored bytes, whether the
    record is ``intact``, and its ``record_id``, ``record_type``, ``url`` and ``content`` where they can be parsed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    archive_names = files.select(
        F.substring_index("path", "/", -1).alias("archive")
    ).repartition(get_parallelism(spark))
    return archive_names.mapInArrow(
        partial(_read_archive_batches, folder=folder, with_content=with_content),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    rows = (
        row for batch in limit_batch_bytes(batches, "html") for row in batch.to_pylist()
    )
    records = (encode(**row, date=date, compress=compress) for row in rows)
    for file_index, first_record in zip(count(), records):
        name = f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc{'.gz' if compress else ''}"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        n_records = 0
        n_bytes = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
                if n_bytes >= archive_bytes:
                    break
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_archive_batches(
    batches: Iterable[pa.RecordBatch], folder: str, with_content: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    rows, n_bytes = [], 0
    for name in chain.from_iterable(batch["archive"].to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{name}") as file:
            for record in scan_records(file):
                headers = (
                    record.headers.get(key)
                    for key in ("warc-record-id", "warc-type", "warc-target-uri")
                )
                location = name, record.offset, record.length
                row = (
                    *location,
                    hash_stored_bytes(file, record),
                    record.is_intact(),
                    *headers,
                )
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (*row, record.block if with_content else None),
                        )
                    )
                )
                n_bytes += record.length + len(record.block or b"")
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

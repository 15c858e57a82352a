"""A Spark data source for WARC files on any file system supported by Arrow, such as HDFS, S3 and GCS."""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnlake.llm.warc.records import (
    encode_record,
    encode_http_response_header,
    read_records,
)

# Header fields exposed as top-level columns. All others go in the ``fields`` map, keyed by lowercase name.
_COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    **dict.fromkeys(_COLUMN_TO_FIELD, "string"),
    "content_length": "long",
    "fields": "map<string, string>",
    "http_status": "int",
    "http_fields": "map<string, string>",
    "payload": "binary",
    "file": "string",
}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 2**20
_TASK_BYTES = 128 * 2**20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str | None = None,
) -> DataFrame:
    """Read records from a file, or recursively from all ``.warc`` and ``.warc.gz`` files in a folder.

    Comparisons on header columns in ``where`` are pushed down and evaluated before a record's block is read. Payloads
    are decoded only if ``columns`` includes ``payload``. Missing fields are null. A folder without WARC files produces
    an empty DataFrame, and a corrupt file fails its task.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").schema(
        ", ".join(f"{column} {COLUMNS[column]}" for column in columns)
    )
    records = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).load(_to_absolute_path(path))
    records = records if where is None else records.where(where)
    # Spark reuses filters pushed into a Python data source in later queries on the same DataFrame, which then lose
    # rows. ``observe`` acts as a pushdown barrier, so only ``where`` reaches the source.
    return records.observe(f"warc-{uuid.uuid4().hex}", count(lit(1)).alias("records"))


def write_warc(
    records: DataFrame,
    folder: str,
    compression_level: int = 3,
    file_bytes: int = _TASK_BYTES,
) -> None:
    """Append WARC files of about ``file_bytes`` to ``folder``, gzipping each record unless the level is 0.

    ``records`` may have any subset of ``COLUMNS``. Extra columns, ``content_length`` and ``file`` are ignored. Null
    fields are omitted and a null payload is treated as empty. A row with an ``http_status`` is stored as an HTTP
    response. Files are staged and committed only after every task succeeds, so readers never see output from failed or
    duplicate task attempts.
    """
    records.sparkSession.dataSource.register(WarcSource)
    typed_columns = (
        col(column).cast(dtype)
        for column, dtype in COLUMNS.items()
        if column in records.columns
    )
    writer = records.select(*typed_columns).write.format("warc").mode("append")
    writer.options(compressionLevel=compression_level, fileBytes=file_bytes).save(
        _to_absolute_path(folder)
    )


class WarcSource(api.DataSource):
    """The ``warc`` data source, registered and used by ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to")
        level = self.options.get("compressionLevel", 3)
        file_bytes = self.options.get("fileBytes", _TASK_BYTES)
        return WarcWriter(self.options["path"], int(level), int(file_bytes))


class WarcReader(api.DataSourceReader):
    def __init__(self, path: str, schema: pa.Schema, min_partitions: int) -> None:
        self._path = path
        self._schema = schema
        self._min_partitions = min_partitions
        self._conditions: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        for spark_filter in filters:
            if condition := _compile_filter(spark_filter):
                self._conditions.append(condition)
            else:
                yield spark_filter

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack files into partitions by size. Files are not splittable, as they have no reliable record marker."""
        filesystem, path = fs.FileSystem.from_uri(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            _TASK_BYTES, sum(file.size for file in files) / self._min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._path)
        batch, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.value
        ):
            batch.append(row)
            batch_bytes += len(row.get("payload", b"")) + _ROW_OVERHEAD_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, self._schema)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self._schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        required_columns = set(self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for record in read_records(file):
                    fields = dict(record.fields)
                    row = {
                        column: fields.pop(name.lower(), None)
                        for column, name in _COLUMN_TO_FIELD.items()
                    }
                    row.update(
                        content_length=int(fields.pop("content-length")),
                        fields=fields,
                        file=path,
                    )
                    if not all(condition(row) for condition in self._conditions):
                        continue
                    if required_columns & {"http_status", "http_fields", "payload"}:
                        row["http_status"], row["http_fields"] = record.read_http_head()
                    if "payload" in required_columns:
                        row["payload"] = record.read_payload(row["http_fields"])
                    yield row
            except Exception as error:
                error.add_note(f"while reading {path}")
                raise


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    def __init__(self, folder: str, compression_level: int, file_bytes: int) -> None:
        self._folder = folder
        self._compression_level = compression_level
        self._file_bytes = file_bytes
        self._staging_name = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, _, staging_dir = self._places()
        records = (
            self._encoded(row) for batch in iterator for row in batch.to_pylist()
        )
        attempt_id, file_names = uuid.uuid4().hex, []
        for first_record in records:
            filesystem.create_dir(staging_dir)
            file_names.append(name := f"{attempt_id}-{len(file_names):05d}")
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir, staging_dir = self._places()
        filesystem.create_dir(staging_dir)
        suffix = ".warc.gz" if self._compression_level else ".warc"
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{staging_dir}/{name}", f"{output_dir}/{name}{suffix}")
        filesystem.delete_dir(staging_dir)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _, staging_dir = self._places()
        if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
            filesystem.delete_dir(staging_dir)

    def _places(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, output_dir = fs.FileSystem.from_uri(self._folder)
        return filesystem, output_dir, f"{output_dir}/{self._staging_name}"

    def _encoded(self, row: dict) -> bytes:
        fields = [(name, row.get(column)) for column, name in _COLUMN_TO_FIELD.items()]
        fields += [
            (name, value)
            for name, value in row.get("fields") or []
            if name.lower() != "content-length"
        ]
        status = row.get("http_status")
        http_header = (
            b""
            if status is None
            else encode_http_response_header(status, row.get("http_fields") or [])
        )
        return encode_record(
            fields, http_header + (row.get("payload") or b""), self._compression_level
        )


def _compile_filter(spark_filter: api.Filter) -> Callable[[dict], bool | None] | None:
    """Compile a header column filter to a predicate with SQL null semantics, or None if it cannot be pushed down."""
    if isinstance(spark_filter, api.Not):
        child_condition = _compile_filter(spark_filter.child)
        return child_condition and (
            lambda row: None if (result := child_condition(row)) is None else not result
        )
    column, *nested_fields = spark_filter.attribute
    if nested_fields or column not in (*_COLUMN_TO_FIELD, "content_length"):
        return None
    if isinstance(spark_filter, api.IsNull | api.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(spark_filter, api.IsNull)
    if isinstance(spark_filter, api.EqualNullSafe):
        return lambda row: row[column] == spark_filter.value
    compare = _COMPARISONS.get(type(spark_filter))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], spark_filter.value)
        )
    )


def _to_absolute_path(path: str) -> str:
    return str(path) if ":/" in str(path) else os.path.abspath(path)

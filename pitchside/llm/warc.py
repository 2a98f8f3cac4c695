"""Web archives (WARC files): writing pages and reading records back."""

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, WriterCommitMessage)

LINE = "\r\n"
#: Columns that come from a record's own headers.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", http_length long, payload binary"
PAGE_ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> None:
    """Write one record per page to new WARC files under ``path``, each record compressed on its own.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload, a null url gives no target header. Of pages with equal payloads of
    at least ``least_bytes``, that with the smallest ``page_id`` is stored as a
    response and the others as revisits that refer to it. Repeated rows with
    that id are responses too. No pages give no records.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    rows = pages.select("page_id", "url", html.alias("html"), size.alias("size"), F.sha2(html, 256).alias("digest"))
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL")
    rows = rows.join(firsts, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))

    # line breaks in an address would end its header
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "size", F.lit(LINE * 2))
    page = lambda column: F.concat(F.lit(f"<{PAGE_ID}"), column.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.0{LINE}"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(page(F.col("page_id")), F.lit(f"<{PAGE_ID}>"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(again, page(F.col("first")))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(LINE), http, F.when(again, "").otherwise(F.col("html")), F.lit(LINE * 2),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    rows.select(record.alias("record")).write.format("warc").mode("append").save(path)


class FilePartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcDataSource(DataSource):
    """Data source ``warc``: one row per record of the files under option ``path``.

    Each file is a partition, so write files of a size that suits a task. Files
    may be gzip-compressed. Equality filters on header columns are checked as
    soon as a record's headers are read, and the payloads of other records are
    skipped. With option ``payload`` set to ``false``, all are.

    To write, append a frame whose only column holds whole records as text.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("WARC files are only added to a folder; use mode append")
        return WarcWriter(self.options["path"])


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes every record as a gzip member of its own, so that readers can start at any record.

    Tasks write files that readers pass over. Once all tasks are done, one file
    of each gets its final name, so a task that ran twice adds nothing twice.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pyarrow.RecordBatch]) -> WrittenFile:
        store, folder = file_store(self.path)
        store.create_dir(folder)
        name = uuid.uuid4().hex
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as file:
            for batch in iterator:
                for record in batch.column(0):
                    file.write(gzip.compress(record.as_buffer(), 6, mtime=0))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile]) -> None:
        store, folder = file_store(self.path)
        for number, written in enumerate(messages):
            store.move(f"{folder}/_{written.name}", f"{folder}/part-{number:05}-{written.name}.warc.gz")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.allowed: list[tuple[str, frozenset]] = []
        self.present: list[str] = []

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.present.append(name)
            else:
                self.allowed.append((name, frozenset(f.value if isinstance(f, In) else [f.value])))

    def partitions(self) -> list[FilePartition]:
        store, path = file_store(self.path)
        found = store.get_file_info(path)
        if found.type != pyarrow.fs.FileType.Directory:
            return [FilePartition(self.path)]
        files = store.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
        base = self.path.rstrip("/")
        names = sorted(f.path[len(path.rstrip("/")) :] for f in files if f.is_file and f.size and f.base_name[0] not in "._")
        return [FilePartition(base + name) for name in names]

    def _wanted(self, headers: dict[str, str | None]) -> bool:
        return all(headers[n] is not None for n in self.present) and all(headers[n] in values for n, values in self.allowed)

    def read(self, partition: FilePartition) -> Iterator[tuple]:
        store, path = file_store(partition.path)
        with store.open_input_file(path) as raw, (gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)) as file:
            while version := _line(file):
                if not version.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: a record should begin where {version[:40]!r} stands")
                fields = _fields(file)
                length = int(fields["content-length"])
                headers = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
                end = file.tell() + length
                if self._wanted(headers):
                    http_length, payload = None, None
                    if (headers["content_type"] or "").startswith("application/http"):
                        _line(file)
                        stated = _fields(file).get("content-length")
                        http_length = int(stated) if stated else None
                    if self.payload and headers["record_type"] != "revisit":
                        payload = file.read(end - file.tell())
                    yield (*headers.values(), http_length, payload)
                file.seek(end)
                _line(file), _line(file)


def file_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it.

    ``s3a:`` and ``s3n:`` are S3; ``dbfs:`` is the folder ``/dbfs`` that such clusters mount.
    """
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    elif scheme == "dbfs":
        path = "/dbfs/" + rest.lstrip("/")
    try:
        store, inner = pyarrow.fs.FileSystem.from_uri(path)
    except pyarrow.ArrowInvalid as error:
        raise ValueError(f"{path}: no file system is known for {scheme}:") from error
    return store, inner.rstrip("/")


def _line(file) -> bytes:
    """The next line without its end; empty at the end of the file."""
    return file.readline().rstrip(b"\r\n")


def _fields(file) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    fields = {}
    while line := _line(file):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files under ``path``, as the data source describes."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("path", path).option("payload", str(payload).lower()).load()


def page_records(records: DataFrame) -> DataFrame:
    """What an archive of pages holds of each: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest of a response come from its payload as read; those of a
    revisit, which has none, from its headers.
    """
    stored = F.col("record_type") == "response"
    page = lambda column: F.regexp_extract(column, f"^<{PAGE_ID}(-?[0-9]+)>$", 1)
    number = lambda column: F.when(page(column) != "", page(column)).cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))

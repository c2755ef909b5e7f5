"""Arrow IPC stream files as a Spark data source, for positional exports.

A positional export carries no key: the row's place in the file sequence is
its id.  Writing such files from a cluster needs three things, which this
source provides:

* every task writes its own stream file from Arrow batches, named by the
  first id it holds (zero-padded, so name order is id order);
* the files of one write go into a fresh ``attempt-*`` folder, and a
  manifest plus ``_SUCCESS`` appear there only when Spark commits the job,
  so readers never see a partial export;
* optional group columns (for example variant and slot) split the output
  into one dataset per group, each its own folder.

The writer expects its input range-partitioned and sorted by the id column;
:func:`write_arrow_streams` arranges that.  Reading back adds ``position``,
the row's place within its group, counted from 0 across files.
"""

from __future__ import annotations

import json
import posixpath
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)

FORMAT_NAME = "coedit_arrowstream"
MANIFEST = "_MANIFEST.json"
SUCCESS = "_SUCCESS"


def _fs(uri: str):
    import pyarrow.fs as pafs
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("s3a:"):
        uri = "s3:" + uri[len("s3a:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _group_folder(groups: list[str], values: tuple) -> str:
    return "/".join(f"{g}={v}" for g, v in zip(groups, values))


@dataclass
class _Written(WriterCommitMessage):
    files: list = field(default_factory=list)


class _StreamWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, schema):
        self.attempt = options["path"]
        self.order = options["order_by"]
        self.keep_order = options.get("keep_order", "false") == "true"
        self.identity = options.get("identity", "")
        self.groups = [g for g in options.get("group_by", "").split(",") if g]
        self.schema_json = schema.json()

    def write(self, iterator):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        fs, root = _fs(self.attempt)
        drop = set(self.groups) | (set() if self.keep_order else {self.order})
        files: list = []
        state = {"key": None, "writer": None, "sink": None, "rel": None, "rows": 0, "first": None}

        def close():
            if state["writer"] is not None:
                state["writer"].close()
                state["sink"].close()
                files.append({"group": list(state["key"]), "file": state["rel"],
                              "first": state["first"], "rows": state["rows"]})
            state.update(writer=None, sink=None, rows=0)

        for batch in iterator:
            if batch.num_rows == 0:
                continue
            if self.groups:
                key_col = pc.binary_join_element_wise(
                    *[pc.cast(batch.column(g), pa.string()) for g in self.groups], "\x1f")
                change = pc.not_equal(key_col.slice(1), key_col.slice(0, len(key_col) - 1))
                cuts = [0] + [i + 1 for i in pc.indices_nonzero(change).to_pylist()] + [batch.num_rows]
            else:
                cuts = [0, batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, stop - start)
                key = tuple(part.column(g)[0].as_py() for g in self.groups)
                if key != state["key"] or state["writer"] is None:
                    close()
                    first = part.column(self.order)[0].as_py()
                    folder = _group_folder(self.groups, key)
                    # Attempts of one task may run at the same time, so each has its own files.
                    name = f"part-{int(first):020d}-{TaskContext.get().taskAttemptId()}.arrows"
                    rel = posixpath.join(folder, name)
                    fs.create_dir(posixpath.dirname(posixpath.join(root, rel)), recursive=True)
                    out = part.select([n for n in part.schema.names if n not in drop])
                    sink = fs.open_output_stream(posixpath.join(root, rel))
                    state.update(key=key, sink=sink, rel=rel, first=int(first),
                                 writer=pa.ipc.new_stream(sink, out.schema))
                out = part.select([n for n in part.schema.names if n not in drop])
                state["writer"].write_batch(out)
                state["rows"] += out.num_rows
        close()
        return _Written(files=files)

    def commit(self, messages):
        fs, root = _fs(self.attempt)
        entries = [f for m in messages if m is not None for f in m.files]
        entries.sort(key=lambda e: (e["group"], e["first"]))
        manifest = {"order_by": self.order, "group_by": self.groups,
                    "keep_order": self.keep_order, "schema": self.schema_json,
                    "identity": self.identity,
                    "files": entries}
        with fs.open_output_stream(posixpath.join(root, MANIFEST)) as out:
            out.write(json.dumps(manifest).encode("utf-8"))
        with fs.open_output_stream(posixpath.join(root, SUCCESS)) as out:
            out.write(b"")

    def abort(self, messages):
        pass


class _FilePartition(InputPartition):
    def __init__(self, entry: dict, offset: int):
        super().__init__(entry["file"])
        self.entry = entry
        self.offset = offset


class _StreamReader(DataSourceReader):
    def __init__(self, attempt: str, manifest: dict, schema):
        self.attempt = attempt
        self.manifest = manifest
        self.schema = schema

    def partitions(self):
        seen: dict = {}
        parts = []
        for e in self.manifest["files"]:
            key = tuple(e["group"])
            parts.append(_FilePartition(e, seen.get(key, 0)))
            seen[key] = seen.get(key, 0) + e["rows"]
        return parts

    def read(self, partition):
        import pyarrow as pa

        fs, root = _fs(self.attempt)
        entry = partition.entry
        groups = self.manifest["group_by"]
        offset = partition.offset
        with fs.open_input_stream(posixpath.join(root, entry["file"])) as src:
            reader = pa.ipc.open_stream(src)
            for batch in reader:
                n = batch.num_rows
                cols = [pa.array([str(v)] * n, pa.string()) for v in entry["group"]]
                cols.append(pa.array(range(offset, offset + n), pa.int64()))
                cols.extend(batch.columns)
                names = list(groups) + ["position"] + batch.schema.names
                offset += n
                yield pa.RecordBatch.from_arrays(cols, names=names)


class ArrowStreamSource(DataSource):
    """``format("coedit_arrowstream")``: positional Arrow IPC stream datasets."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def _manifest(self) -> dict:
        fs, root = _fs(self.options["path"])
        with fs.open_input_stream(posixpath.join(root, MANIFEST)) as src:
            return json.loads(src.read().decode("utf-8"))

    def schema(self):
        from pyspark.sql.types import LongType, StringType, StructField, StructType
        m = self._manifest()
        written = StructType.fromJson(json.loads(m["schema"]))
        drop = set(m["group_by"]) | (set() if m["keep_order"] else {m["order_by"]})
        fields = [StructField(g, StringType()) for g in m["group_by"]]
        fields.append(StructField("position", LongType()))
        fields.extend(f for f in written.fields if f.name not in drop)
        return StructType(fields)

    def writer(self, schema, overwrite):
        return _StreamWriter(self.options, schema)

    def reader(self, schema):
        return _StreamReader(self.options["path"], self._manifest(), schema)


def register(spark: SparkSession) -> None:
    """Registers the source; its classes travel to the Python workers by value,
    so executors need pyarrow but not this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ArrowStreamSource)


def committed_stream_attempt(path: str, identity: str = "") -> str | None:
    """The last committed export under ``path``, of the run ``identity`` if given, or None."""
    import pyarrow.fs as pafs
    fs, root = _fs(path)
    info = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    names = [i.base_name for i in info if i.type == pafs.FileType.Directory
             and i.base_name.startswith(f"attempt-{identity}")]
    # Names end with the time of the attempt and a random part.
    for name in sorted(names, key=lambda n: n.split("-")[-2:], reverse=True):
        marker = fs.get_file_info(posixpath.join(root, name, SUCCESS))
        if marker.type == pafs.FileType.File:
            return posixpath.join(path, name)
    return None


def write_arrow_streams(df: DataFrame, path: str, order_by: str = "id",
                        group_by: list[str] | None = None, keep_order: bool = False,
                        partitions: int | None = None, identity: str = "") -> str:
    """Exports ``df`` as ordered Arrow stream files; returns the committed folder.

    Rows are range-partitioned on ``group_by`` + ``order_by`` and sorted
    within each task, so every file holds a contiguous, ordered id range.
    The id column is dropped unless ``keep_order``.

    ``identity`` names the data and parameters of the run (see
    :func:`coedit.sources.tables.run_identity`) and goes into the manifest.  An
    export of the same identity under ``path`` is reused; without one, every
    call writes a new export.
    """
    from coedit.sources.tables import new_attempt, qualified

    path = qualified(df.sparkSession, path)
    done = committed_stream_attempt(path, identity) if identity else None
    if done is not None:
        return done
    spark = df.sparkSession
    register(spark)
    groups = list(group_by or [])
    keys = [F.col(c) for c in groups] + [F.col(order_by)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    attempt = new_attempt(path, identity)
    (ordered.write.format(FORMAT_NAME).mode("append")
     .option("order_by", order_by).option("group_by", ",".join(groups))
     .option("keep_order", "true" if keep_order else "false").option("identity", identity)
     .save(attempt))
    return attempt


def read_arrow_streams(spark: SparkSession, path: str, identity: str = "") -> DataFrame:
    """Reads the last committed export back, of the run ``identity`` if given, with ``position`` per group."""
    from coedit.sources.tables import qualified

    register(spark)
    path = qualified(spark, path)
    done = committed_stream_attempt(path, identity)
    if done is None:
        raise FileNotFoundError(f"no committed export at {path}")
    return spark.read.format(FORMAT_NAME).load(done)

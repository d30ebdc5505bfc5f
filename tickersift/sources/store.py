"""A keyed table kept as numbered snapshots in a shared folder, for merges that must survive failures.

Each merge writes the whole next snapshot to ``<path>/v<N>`` and Spark's committer marks it complete
with ``_SUCCESS`` only after every task has committed. Readers take the highest complete version, so a
merge that dies half-way leaves no trace: rerunning it rewrites the same version from the same base.
Merges are deterministic functions of (base snapshot, batch), and the winner rule is a max-by, which is
idempotent, so replaying a batch changes nothing.

The merge is one aggregation by key over base ∪ batch: a hash shuffle on the key, with map-side partial
``min_by`` so a key's many copies collapse before the shuffle. Snapshots are hash-partitioned by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION_DIGITS = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (local, HDFS or object store alike)."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose snapshot was committed (holds ``_SUCCESS``)."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:0{VERSION_DIGITS}d}"


class SnapshotStore:
    """A table keyed by ``key`` whose rows are merged by ``reduce`` (a DataFrame -> one row per key)."""

    def __init__(self, spark: SparkSession, path: str, schema, reduce: Callable[[DataFrame], DataFrame],
                 key=("post_id",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.key = list(key)

    def versions(self) -> list[int]:
        return committed_versions(self.spark, self.path)

    def base_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one below ``before``."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None) -> DataFrame:
        """The snapshot at ``version``; ``None`` (no committed version yet) gives an empty table."""
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(version_path(self.path, version))

    def current(self) -> DataFrame:
        """The newest committed snapshot."""
        return self.read(self.base_version())

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Write snapshot ``version`` = reduce(base ∪ batch), base being the newest version below it.

        Without ``version`` the next number is used. Rewriting an existing version from the same base
        gives the same rows, which is what makes replays and retries safe.
        """
        if version is None:
            latest = self.base_version()
            version = 0 if latest is None else latest + 1
        base = self.read(self.base_version(before=version))
        cols = [f.name for f in self.schema.fields]
        merged = self.reduce(base.unionByName(batch.select(*cols)))
        # The aggregation by key already hash-partitions the rows by key, so the write adds no shuffle.
        merged.select(*cols).write.mode("overwrite").parquet(version_path(self.path, version))
        return version

    def replace(self, rows: DataFrame, version: int) -> int:
        """Write snapshot ``version`` = base rows whose key is not in ``rows``, plus ``rows``.

        For tables whose new value per key is computed elsewhere (an upsert rather than a reduce). The
        anti join shuffles on the key; adaptive execution broadcasts ``rows`` when a batch is small.
        """
        base = self.read(self.base_version(before=version))
        cols = [f.name for f in self.schema.fields]
        kept = base.join(rows.select(*self.key), self.key, "left_anti")
        kept.unionByName(rows.select(*cols)).write.mode("overwrite").parquet(version_path(self.path, version))
        return version

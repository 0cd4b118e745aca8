"""The raw table: a plain Parquet directory of topic records that any job can read directly by path.

    <raw>/part=<n>-batch/arrival_hour=<h>/      rows of ingest batch n
    <raw>/part=<n>-compact/arrival_hour=<h>/    deduplicated records of that hour, from all batches up to n

Each part is written to a hidden staging directory and committed with a single rename. Directory names are the only
commit metadata: a batch is committed if its number is present, and a compacted part supersedes all batches up to its
number and the same hours of earlier compacted parts. Superseded directories move to ``_retired``, which readers ignore.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterline.functions.times import HOUR, epoch_seconds, floor_to
from meterline.sources.folders import Folder

ARRIVAL_HOUR = "arrival_hour"
COLUMNS_FILE = "_columns"

_BATCH = "batch"
_COMPACT = "compact"
_RETIRED = "_retired"


class RawTable:
    """Raw records at ``path``. Each row has an ``arrival_hour`` and a count of the ``copies`` it represents."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @property
    def last_batch(self) -> int:
        """ID of the latest committed batch, or -1 if there is none."""
        return _parse_part_number(self._folder.last_name("part=*"))

    @property
    def last_compacted_batch(self) -> int:
        return _parse_part_number(self._folder.last_name(f"part=*-{_COMPACT}"))

    def exists(self) -> bool:
        return self.last_batch >= 0

    def append(self, records: DataFrame, batch: int | None = None) -> None:
        """Append records as the given batch, by default the next one. Already committed batches are skipped."""
        last_batch = self.last_batch
        if last_batch < 0 and any(
            map(self._folder.has, ("_spark_metadata", "_SUCCESS", "_commits"))
        ):
            raise ValueError(f"{self.path} holds a table of another kind")
        if batch is None or batch > last_batch:
            hour = floor_to(epoch_seconds("msg_timestamp"), HOUR)
            df = records.select(
                "*", hour.alias(ARRIVAL_HOUR), lit(1).cast("long").alias("copies")
            )
            if not self._folder.has(COLUMNS_FILE):
                self._folder.publish_text(
                    COLUMNS_FILE,
                    ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
                )
            self._publish(df, last_batch + 1 if batch is None else batch, _BATCH)

    def add_compacted(
        self, df: DataFrame, batch: int, verify: Callable[[DataFrame], None]
    ) -> None:
        """Write full hourly partitions as of ``batch``. ``verify`` receives the staged data and can raise to abort."""
        self._publish(df, batch, _COMPACT, verify)

    def read(self, after_batch: int = -1, up_to: float = math.inf) -> DataFrame:
        """Read all active parts, or a range of them. Unlike a direct Parquet read, this is correct mid-compaction."""
        active_folders = [
            folder for folder, is_active in self._folders().items() if is_active
        ]
        return self._scan(
            [
                self._folder / name
                for name in active_folders
                if after_batch < _parse_part_number(name) <= up_to
            ],
            self.path,
        )

    def compact_hours_like(self, df: DataFrame) -> DataFrame:
        """Read the compacted partitions for the arrival hours present in ``df``."""
        compacted_folders = [
            folder
            for folder, is_active in self._folders().items()
            if is_active and not folder.endswith(_BATCH)
        ]
        path_by_hour = {
            folder.rpartition("=")[2]: self._folder / folder
            for folder in compacted_folders
        }
        matching_hours = (
            df.select(ARRIVAL_HOUR)
            .filter(f"{ARRIVAL_HOUR} IN ({', '.join(path_by_hour) or 'NULL'})")
            .distinct()
        )
        return self._scan(
            [path_by_hour[str(hour)] for (hour,) in matching_hours.collect()], self.path
        )

    def retire_superseded(self) -> None:
        """Move directories superseded by compaction to ``_retired``. Also completes an interrupted compaction."""
        for folder, is_active in self._folders().items():
            if not is_active:
                self._folder.make(_RETIRED)
                self._folder.publish(folder, f"{_RETIRED}/{folder.replace('/', '.')}")

    def unused_folders(self) -> list[str]:
        """List the retired directories that a retention job can delete."""
        return [
            self._folder / f"{_RETIRED}/{name}"
            for name in self._folder.names(f"{_RETIRED}/*")
        ]

    def _folders(self) -> dict[str, bool]:
        """Map each batch directory and compacted hourly partition to whether it is active (not superseded)."""
        folders = {}
        compacted_hours = set()
        is_compacted = False
        for part in reversed(self._folder.names("part=*")):
            if part.endswith(_BATCH):
                folders[part] = not is_compacted
            else:
                hours = self._folder.names(f"{part}/{ARRIVAL_HOUR}=*")
                folders |= {
                    f"{part}/{hour}": hour not in compacted_hours for hour in hours
                }
                compacted_hours.update(hours)
                is_compacted = True
        return folders

    def _publish(
        self,
        df: DataFrame,
        batch: int,
        part_type: str,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        staging_path = f"{self._folder.make(staging_dir)}/rows"
        try:
            df.write.parquet(staging_path, partitionBy=ARRIVAL_HOUR)
            if verify:
                verify(self._scan([staging_path], staging_path))
            self._folder.publish(
                f"{staging_dir}/rows", f"part={batch:012d}-{part_type}"
            )
        finally:
            self._folder.discard_if_own(staging_dir)

    def _scan(self, paths: list[str], base_path: str) -> DataFrame:
        schema = StructType.fromDDL(self._folder.read_text(COLUMNS_FILE))
        if not paths:
            return self._spark.range(0).select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        return (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(schema.names)
        )


def _parse_part_number(folder: str | None) -> int:
    return int(folder.removeprefix("part=").partition("-")[0]) if folder else -1

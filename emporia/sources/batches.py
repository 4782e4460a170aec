"""Tables written batch by batch, whose parts are merged now and then.

The rows of a table lie in folders by its partition columns, and in each of
them in one folder per batch, named for the batches whose rows it holds. When a
place has gathered enough folders of one size, they are merged into the next
larger one. So what a reader of a place opens grows with the logarithm of its
batches, and a batch writes little more than its own rows.

A batch that runs again replaces its folders. Only batches before the current
one are merged, so a merged folder is final, and folders that it covers are
left out from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.sources import sinks

#: Values of the partition columns, as text; None for null.
Place = tuple[str | None, ...]

#: Folders of one size in a place that are merged into one, and places merged at once.
MERGED_PARTS, MERGED_PLACES = 8, 64
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, order=True)
class Part:
    """The folder of some batches in a place; its level tells how often its rows were merged."""

    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}-{self.level}"

    @classmethod
    def named(cls, name: str) -> Part:
        return cls(*map(int, name.split("-")))


def live_parts(parts: Iterable[Part], last: int | None = None) -> list[Part]:
    """The parts that together hold every row up to batch ``last`` once, oldest first."""
    kept: list[Part] = []
    for p in sorted(parts, key=lambda p: (-p.level, p.first)):
        if (last is None or p.last <= last) and not any(k.first <= p.first and p.last <= k.last for k in kept):
            kept.append(p)
    return sorted(kept)


class BatchTable:
    """A table at ``path`` with the columns of ``schema``, in folders by its columns ``by``.

    Files are sorted by the columns ``sort``, so that a filter on them skips most of a place.
    ``reduce`` may leave out rows that no longer matter when parts are merged;
    it gets the rows of whole places and returns the same columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, by: tuple[str, ...], reduce: Callable[[DataFrame], DataFrame] | None = None,
                 sort: tuple[str, ...] = ()):
        self.spark, self.path, self.by, self.reduce, self.sort = spark, path.rstrip("/"), by, reduce, sort
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        #: Folders written by this object, and those of them that were merged since, which go at the next merge.
        self.written: set[tuple[Place, Part]] = set()
        self.merged: list[tuple[Place, Part]] = []

    def folder(self, place: Place) -> str:
        return "/".join([self.path, *(f"{c}={NULL_FOLDER if v is None else v}" for c, v in zip(self.by, place, strict=True))])

    def part_folder(self, place: Place, part: Part) -> str:
        return f"{self.folder(place)}/part={part.name}"

    def parts(self, place: Place, last: int | None = None) -> list[Part]:
        names = sinks.folder_names(self.spark, self.folder(place))
        return live_parts((Part.named(n[5:]) for n in names if n.startswith("part=")), last)

    def places(self) -> list[Place]:
        """Every place that holds rows."""
        return sorted({self.place(p) for p in sinks.matching_folders(self.spark, self.path + "/*" * len(self.by) + "/part=*")}, key=str)

    def place(self, part: str) -> Place:
        """The place of a part's folder."""
        values = (folder.split("=", 1)[1] for folder in part.split("/")[-len(self.by) - 1:-1])
        return tuple(None if v == NULL_FOLDER else v for v in values)

    def read(self, last: int | None = None, places: Iterable[Place] | None = None) -> DataFrame:
        """The rows up to batch ``last``, of some ``places`` or of all."""
        paths = [self.part_folder(p, part) for p in (self.places() if places is None else places) for part in self.parts(p, last)]
        return self._rows(paths)

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(*self.schema.names)

    def places_of(self, rows: DataFrame) -> list[Place]:
        """The places of the rows of a batch: few, as it holds what came in within seconds."""
        return [tuple(r) for r in rows.select(*(F.col(c).cast("string") for c in self.by)).distinct().collect()]

    def batch(self, batch_id: int) -> DataFrame:
        """What a batch wrote, while it is the latest."""
        return self._rows(self._batch_folders(batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a batch in place of what it wrote before; returns them as stored."""
        self._write(rows.select(*self.schema.names).withColumn("part", F.lit(Part(batch_id, batch_id).name)))
        places = [self.place(f) for f in self._batch_folders(batch_id)]
        self.merge(places, batch_id - 1)
        self.written |= {(p, Part(batch_id, batch_id)) for p in places}
        return self.batch(batch_id)

    def _batch_folders(self, batch_id: int) -> list[str]:
        return sinks.matching_folders(self.spark, f"{self.path}{'/*' * len(self.by)}/part={Part(batch_id, batch_id).name}")

    def _write(self, rows: DataFrame) -> None:
        # Spark splits and joins what goes to a folder by its size.
        (rows.hint("rebalance", *self.by).sortWithinPartitions(*self.by, "part", *self.sort).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.by, "part").parquet(self.path))

    def merge(self, places: Iterable[Place], last: int) -> None:
        """Merge parts of one level, where there are enough of them, from batches up to ``last``."""
        chosen: dict[Place, list[Part]] = {}
        for place in places:
            parts = self.parts(place, last)
            for level in sorted({p.level for p in parts}):
                same = [p for p in parts if p.level == level]
                if len(same) >= MERGED_PARTS:
                    chosen[place] = same
                    break
            if len(chosen) == MERGED_PLACES:
                break
        if not chosen:
            return
        old = [(place, part) for place, parts in chosen.items() for part in parts]
        rows = self._rows([self.part_folder(*o) for o in old])
        # The text that stands for a place in this map holds no null.
        key = F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit(NULL_FOLDER)) for c in self.by))
        names = {"/".join(NULL_FOLDER if v is None else v for v in place): Part(parts[0].first, parts[-1].last, parts[0].level + 1).name for place, parts in chosen.items()}
        name = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[key]
        self._write((self.reduce(rows) if self.reduce else rows).select(*self.schema.names).withColumn("part", name))
        self.written |= {(p, Part.named(n)) for p, n in zip(chosen, names.values(), strict=True)}
        # A reader that began before may still need the folders merged just now, so they stay until the next merge.
        for o in self.merged:
            sinks.remove_staging(self.spark, self.part_folder(*o))
        self.merged = [o for o in old if o in self.written]
        self.written -= set(old)

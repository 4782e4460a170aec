"""Dimension tables kept current by the change log, for the joins that read them.

Each routing rule with a dimension target has a table of its own. A batch adds
its changes and nothing else; they become rows when the table is read, each
column with the value of the latest change that carries it. Merging stored
batches leaves out changes that a later one replaces entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cdc
from emporia.sources import sinks
from emporia.sources.batches import BatchTable

#: Folders that the keys of a table are spread over.
BUCKETS = 8
CHANGES = "sink_table string, bucket int, pk string, row string, ts bigint, seq bigint"


def needed_changes(changes: DataFrame) -> DataFrame:
    """``changes`` without those that a later one with the same columns replaces."""
    columns = F.array_sort(F.json_object_keys("row"))
    return changes.groupBy("sink_table", "bucket", "pk", columns.alias("columns")).agg(
        F.max_by(F.struct("row", "ts", "seq"), F.struct("ts", "seq")).alias("c")).select("sink_table", "bucket", "pk", "c.*")


class DimensionTables:
    """The dimension tables under ``root`` that the routing ``rules`` name.

    With ``keep_versions``, merging leaves out only copies, so that ``versions`` knows the past of every row.
    """

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame, keep_versions: bool = False):
        self.spark, self.keep_versions = spark, keep_versions
        self.changes = BatchTable(spark, root, CHANGES, ("sink_table", "bucket"), DataFrame.distinct if keep_versions else needed_changes)
        self.dimension_rules = rules.filter(F.lower("sink_type") == sinks.DIMENSION_SINK_TYPE)
        #: Target of each source table. Rules are configuration: one short row for each table and operation.
        self.targets = {r.source_table: r.sink_table for r in self.dimension_rules.filter("sink_table is not null").select(
            "source_table", "sink_table").distinct().collect()}

    def provision(self) -> list[str]:
        """Make each missing table; returns the names of those made."""
        return [t for t in sorted(set(self.targets.values())) if sinks.make_folder(self.spark, f"{self.changes.path}/sink_table={t}")]

    def upsert(self, routed: DataFrame, batch_id: int) -> None:
        """Add the dimension changes among ``routed``; running a batch again replaces its changes."""
        bucket = F.pmod(F.xxhash64("pk"), F.lit(BUCKETS)).cast("int")
        self.changes.add(cdc.dimension_changes(routed).withColumn("bucket", bucket), batch_id)

    def rows(self) -> DataFrame:
        """Current rows of all tables, as ``sink_table``, ``pk`` and ``row``, a JSON object."""
        return cdc.dimension_rows(cdc.changed_cells(self.changes.read()))

    def versions(self) -> DataFrame:
        """Every version of each row, with ``valid_from`` and ``valid_to``; a change added late takes its place in the past."""
        if not self.keep_versions:
            raise ValueError("these tables keep only current rows")
        columns = self.dimension_rules.select(F.explode(F.split("sink_columns", ",")).alias("c")).distinct().collect()
        return cdc.dimension_versions(self.changes.read(), sorted(r.c for r in columns))

    def current_rows(self, table: str, fields: dict[str, str]) -> DataFrame:
        """Typed current rows of what was routed from the source ``table``; ``fields`` maps its columns to types."""
        target = self.targets.get(table)
        changes = self.changes.read(places=[(target, str(b)) for b in range(BUCKETS)] if target else [])
        keyed = changes.select("pk", cdc.payload_map("row").alias("m"), F.struct("ts", "seq").alias("at"))
        latest = keyed.groupBy("pk").agg(*(F.max_by(F.to_json(F.col("m")[f]), F.when(F.map_contains_key("m", F.lit(f)), F.col("at"))).alias(f) for f in fields))
        return latest.select(*(F.try_variant_get(F.try_parse_json(f), "$", kind).alias(f) for f, kind in fields.items()))


def dimension_tables(changes: DataFrame, rules: DataFrame, root: str, keep_versions: bool = False) -> DimensionTables:
    """Tables under ``root`` with everything that ``changes`` say of dimensions."""
    tables = DimensionTables(changes.sparkSession, root, rules, keep_versions)
    tables.provision()
    tables.upsert(cdc.route_changes(changes, rules), 0)
    return tables

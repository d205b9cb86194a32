"""Route raw CDC messages to fact and dimension sinks based on a rules table.

Rules are reloaded in every micro-batch, so adding, updating or deleting a rule affects subsequent
messages without a restart. Source tables do not need a declared schema.
Rules may also be effective-dated, in which case they apply to messages committed while in effect.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.picks import get_latest_by_key
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema, create_empty_df
from shopstrata.session import run_in_parallel
from shopstrata.sinks.files import Folder
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.partitioned import PartitionedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources.parsing import parse_envelopes
from shopstrata.streaming.jobs import StreamJob, cached

ROUTED_COLUMNS = """
    sink_table string, seq bigint, type string, ts bigint, row_id string, field_names string,
    payload string
"""


def build_rule_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 rule versions, each valid from its ts until the rule's next change.

    For changes in the same second, the highest seq wins. A delete only closes the previous version.
    """
    valid_to = F.lead("ts").over(Window.partitionBy("sink_table").orderBy("ts", "seq"))
    versions = changes.withColumns({"valid_from": F.col("ts"), "valid_to": valid_to})
    return versions.filter("op != 'delete'").drop("seq", "op", "ts", "dt")


def apply_rules(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per message and matching rule, with the `ROUTED_COLUMNS` added.

    The payload contains only the rule's selected fields. Unmatched messages have a null sink_table.
    """
    sink_columns = F.transform(F.split("sink_columns", ","), lambda name: F.trim(name))
    join_condition = F.expr(
        "source_table = feed AND coalesce(source_type, type) = type"
    )
    if "valid_from" in rules.columns:
        join_condition &= F.expr("valid_from <= ts AND (ts < valid_to) IS NOT FALSE")
    payload = F.expr(
        "map_filter(data, (name, _) -> wanted IS NULL OR array_contains(wanted, name))"
    )
    routed = envelopes.join(
        rules.withColumn("wanted", sink_columns), join_condition, "left"
    )
    derived_columns = {
        "row_id": F.expr("CAST(data['id'] AS string)"),
        "field_names": F.array_join(
            F.sort_array(F.array_distinct(F.map_keys("kept"))), ","
        ),
        "payload": F.to_json("kept"),
    }
    return routed.withColumn("kept", payload).withColumns(derived_columns)


@dataclass(frozen=True)
class FactRouting(StreamJob):
    """Routes raw CDC lines to one sink per fact rule and quarantines malformed lines.

    Each micro-batch writes its own partition in each sink, which is overwritten on replay.
    """

    name = "fact_routing"
    columns = ROUTED_COLUMNS

    current_rules: Callable[[], DataFrame]

    def start(self, source: DataFrame) -> StreamingQuery:
        return self.launch_distinct(
            source.select("seq", "dt", "line"),
            ["seq"],
            lambda lines, batch_id: self.apply(parse_envelopes(lines), batch_id),
        )

    def read(self) -> DataFrame:
        return conform_to_schema(self._outputs.read(outcome={"routed"}), self.columns)

    def quarantined(self) -> DataFrame:
        """Return the seq, dt and raw text of lines that are not valid CDC messages."""
        return self._outputs.read(outcome={"quarantined"}).select("seq", "dt", "line")

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        """Route messages that have already been deduplicated against earlier batches."""
        messages = apply_rules(
            envelopes, self.current_rules().filter("sink_kind = 'fact'")
        )
        is_malformed = F.isnull("feed")
        routing_columns = {
            "outcome": F.when(is_malformed, "quarantined").otherwise("routed"),
            "line": F.when(is_malformed, F.col("line")),
            "batch_id": F.lit(batch_id),
        }
        self._outputs.overwrite(
            messages.filter(is_malformed | F.isnotnull("sink_table")).withColumns(
                routing_columns
            )
        )

    @property
    def _outputs(self) -> PartitionedTable:
        schema = (
            f"{self.columns}, dt date, line string, outcome string, batch_id bigint"
        )
        partition_columns = ("outcome", "sink_table", "batch_id")
        return PartitionedTable(self.folder / "output", schema, partition_columns)


@dataclass(frozen=True)
class DimensionSync(StreamJob):
    """Upserts raw CDC lines into one keyed table per dimension rule, keeping the latest row state.

    The change with the highest (ts, seq) wins regardless of arrival order, so duplicate and
    out-of-order messages need no streaming state. Deletes are kept as tombstones so that an older
    change cannot restore the row. Dimensions listed in `with_history` also keep every row version.
    """

    name = "dimension_sync"
    columns = ROUTED_COLUMNS

    current_rules: Callable[[], DataFrame]
    with_history: Collection[str] = ()

    def start(self, source: DataFrame) -> StreamingQuery:
        return self.launch_batches(source, self._apply_to_lines)

    def read(self) -> DataFrame:
        """Return the current rows of all dimensions, excluding tombstones."""
        names = [
            unquote(name.partition("=")[2]) for name in (self.folder / "output").names()
        ]
        tables = [self.dimension(name).read() for name in names]
        return union_by_name(
            [create_empty_df(self.root.spark, self.columns), *tables]
        ).filter("type != 'delete'")

    def dimension(self, sink_table: str) -> KeyedTable:
        table = VersionedTable(self._folder_of("output", sink_table), self.columns)
        return KeyedTable(table, ("row_id",), ("ts", "seq"))

    def history(self, sink_table: str) -> KeyedTable:
        """Return a dimension's full change history table, including each change's batch ID."""
        schema = f"{self.columns}, batch_id bigint"
        return KeyedTable(
            VersionedTable(self._folder_of("history", sink_table), schema), ("seq",)
        )

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        routed = apply_rules(
            envelopes, self.current_rules().filter("sink_kind = 'dim'")
        )
        changes = conform_to_schema(routed, self.columns).dropna(
            subset=["row_id", "sink_table"]
        )

        def upsert_dimension(sink_table: str) -> None:
            table_changes = changes.filter(F.col("sink_table") == sink_table)
            self.dimension(sink_table).upsert(
                get_latest_by_key(table_changes, ["row_id"], ["ts", "seq"]), batch_id
            )
            if sink_table in self.with_history:
                versions = table_changes.distinct().withColumn(
                    "batch_id", F.lit(batch_id)
                )
                self.history(sink_table).upsert(versions, batch_id)

        with cached(changes):
            # Safe to collect: there is at most one table name per rule.
            tables = [
                row.sink_table
                for row in changes.select("sink_table").distinct().collect()
            ]
            run_in_parallel(self.root.spark, upsert_dimension, tables)

    def _apply_to_lines(self, lines: DataFrame, batch_id: int) -> None:
        # Few messages affect dimensions, so filter on the table name before parsing them fully.
        rules = self.current_rules().filter("sink_kind = 'dim'")
        tagged_lines = lines.select(
            "*", F.json_tuple("line", "table").alias("source_table")
        )
        self.apply(
            parse_envelopes(tagged_lines.join(rules, "source_table", "left_semi")),
            batch_id,
        )

    def _folder_of(self, subdir: str, sink_table: str) -> Folder:
        return self.folder / subdir / f"sink_table={quote(sink_table, safe='')}"

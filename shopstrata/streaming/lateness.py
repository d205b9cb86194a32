"""Deduplicate change messages, separate late ones, and count everything that is filtered out."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import SECONDS_PER_HOUR
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema
from shopstrata.sinks.batches import BatchLog
from shopstrata.sinks.ledger import Ledger
from shopstrata.sources import feeds
from shopstrata.streaming.jobs import StreamJob

# Columns needed to classify and count a duplicate. Only the first occurrence carries the payload.
_ENVELOPE_COLUMNS = ("seq", "dt", "feed", "ts")


@dataclass(frozen=True)
class LatenessClassifier(StreamJob):
    """Classifies typed change messages, which must arrive in ingestion date order.

    A message is 'late' if its ts is more than `allowed_seconds` behind the maximum ts of earlier
    ingestion dates, a duplicate if its seq was already accepted, and 'accepted' otherwise. The job
    tracks its own watermark because Spark's drops late rows silently and depends on batch boundaries.
    """

    name = "lateness_gate"
    columns = feeds.change_columns()

    allowed_seconds: int = SECONDS_PER_HOUR

    def start(self, source: DataFrame) -> StreamingQuery:
        envelopes = source.select(*_ENVELOPE_COLUMNS)
        return self.launch_distinct(source, ["seq"], self._sort_out, passing=envelopes)

    def read(self) -> DataFrame:
        """Return the accepted messages, without duplicates."""
        return conform_to_schema(
            self._outputs.read().filter("verdict = 'accepted'"), self.columns
        )

    def late(self) -> DataFrame:
        """Return the late messages, with their occurrence counts in `copies`."""
        outputs = self._outputs.read()
        late = outputs.filter("verdict = 'late'")
        # Duplicates in later batches store only the envelope; fill the rest from the first occurrence.
        accepted = outputs.filter("verdict = 'accepted'").join(late, "seq", "left_semi")
        payload_columns = outputs.drop(*_ENVELOPE_COLUMNS, "copies", "verdict").columns
        seq_window = Window.partitionBy("seq")
        filled = late.unionByName(accepted).withColumns(
            {
                name: F.coalesce(name, F.first(name, True).over(seq_window))
                for name in payload_columns
            }
        )
        return conform_to_schema(
            filled.filter("verdict = 'late'"), f"{self.columns}, copies bigint"
        )

    def account(self) -> DataFrame:
        """Count every input row as accepted, duplicate or late, per ingestion date and feed."""
        accepted_count = F.expr("count_if(verdict = 'accepted')")
        late_count = F.expr("sum(IF(verdict = 'late', copies, 0))")
        return (
            self._outputs.read()
            .groupBy("dt", "feed")
            .agg(
                accepted_count.alias("accepted_count"),
                (F.sum("copies") - accepted_count - late_count).alias("repeat_count"),
                late_count.alias("late_count"),
            )
        )

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collects only one row per ingestion date.
        max_ts_by_day = dict(batch_df.groupBy("dt").agg(F.max("ts")).collect())
        progress = self._advance(batch_id, max_ts_by_day)
        is_late = F.coalesce(
            F.col("ts") < self._cutoff(progress, set(max_ts_by_day)), F.lit(False)
        )
        is_first = F.isnotnull("term")
        first_occurrences = batch_df.filter(is_first)
        envelopes = batch_df.filter(~is_first)
        occurrence_count = F.count_if(~is_first).alias("copies")
        message = F.max_by(F.struct(*batch_df.drop("seq").columns), is_first).alias(
            "message"
        )
        late = batch_df.filter(is_late).groupBy("seq").agg(message, occurrence_count)
        by_verdict = {
            "accepted": first_occurrences.filter(~is_late),
            "late": late.select("seq", "message.*", "copies"),
            "in_time": envelopes.filter(~is_late)
            .groupBy("dt", "feed")
            .agg(occurrence_count),
        }
        classified = union_by_name(
            df.withColumn("verdict", F.lit(name)) for name, df in by_verdict.items()
        )
        self._outputs.append(classified, batch_id)

    def _advance(self, batch_id: int, max_ts_by_day: dict[date, int]) -> dict[str, int]:
        """Record and return the maximum ts per ingestion date as of this batch."""
        ledger = Ledger(self.folder / "progress")
        if (recorded := ledger.get(str(batch_id))) is not None:
            return recorded
        progress = ledger.get(str(batch_id - 1)) or {}
        for day, ts in max_ts_by_day.items():
            progress[str(day)] = max(progress.get(str(day), ts), ts)
        ledger.record(str(batch_id), progress)
        return progress

    def _cutoff(self, progress: dict[str, int], days: set[date]) -> Column:
        """Return the minimum on-time ts for a row's ingestion date, or null for the first date."""
        cutoffs = [F.lit(None).cast("bigint")]
        for day in days:
            if prior_timestamps := [
                ts for other_day, ts in progress.items() if other_day < str(day)
            ]:
                cutoffs.append(
                    F.expr(f"IF(dt = DATE '{day}', {max(prior_timestamps)}L, NULL)")
                )
        return F.coalesce(*cutoffs) - self.allowed_seconds

    @property
    def _outputs(self) -> BatchLog:
        """The log of accepted messages, late messages and on-time counts including duplicates."""
        columns = f"{self.columns}, copies bigint, verdict string"
        return BatchLog(self.folder / "output", columns, ("verdict",))

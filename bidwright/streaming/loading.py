"""Streaming jobs that ingest raw data into cleaned tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidwright.jobs.incremental import BidStore, quarantine_table
from bidwright.plans import cleaning
from bidwright.plans.records import ACCEPTED_FILTER, REJECTED_FILTER, parse_records
from bidwright.plans.text import lemmatize_purchases
from bidwright.session import run_concurrently
from bidwright.sources.schemas import FIELDS_BY_KIND, TABLES
from bidwright.sources.scratch import stage
from bidwright.sources.stored import AppendTable, KeyedTable
from bidwright.streaming.base import RunningTotals, StreamJob

AUDIT_KEY_SCHEMA = {"kind": "string", "file_name": "string", "status": "string"}
AUDIT_AGGREGATES = {"records": ("bigint", "sum"), "first_line_no": ("int", "min")}
LEMMA_SCHEMA = {"purchase": "bigint", "record_id": "bigint", "lemmas": "array<string>"}


class RecordStream(StreamJob):
    """Appends valid records to one table per kind, quarantines rejects and tracks audit counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = {
            kind: AppendTable(spark, f"{folder}/{kind}", {"line_id": "bigint"} | fields)
            for kind, fields in FIELDS_BY_KIND.items()
        }
        quarantine_schema = TABLES["csv_lines"] | {"status": "string"}
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)
        self._account = RunningTotals(
            spark, f"{folder}/account", AUDIT_KEY_SCHEMA, AUDIT_AGGREGATES
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        purchases, participations = (
            parse_records(lines, kind) for kind in FIELDS_BY_KIND
        )
        return purchases.unionByName(participations, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        audit_df = batch_df.selectExpr(
            *AUDIT_KEY_SCHEMA, "1 AS records", "line_no AS first_line_no"
        )
        writes = [
            (self._account.add, audit_df),
            (self.quarantine.append, batch_df.filter(REJECTED_FILTER)),
        ]
        for kind, table in self.accepted.items():
            writes.append(
                (
                    table.append,
                    batch_df.filter(f"kind = '{kind}' AND {ACCEPTED_FILTER}"),
                )
            )
        run_concurrently(
            self.spark, [partial(write, df, batch_id) for write, df in writes]
        )

    def result(self) -> DataFrame:
        """Return the record count and first line number per kind, file and status."""
        return self._account.read()


class BidStream(StreamJob):
    """Maintains the bids table from the purchase and participation streams.

    A stream-stream join cannot retract a bid whose purchase is corrected later, so both
    streams are merged into a ``BidStore`` instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = BidStore(spark, folder)
        self.bad_purchases = quarantine_table(spark, folder, "purchases")
        self.bad_participations = quarantine_table(spark, folder, "participations")

    def changes(self, purchases: DataFrame, participations: DataFrame) -> DataFrame:
        return purchases.selectExpr("*", "true AS is_notice").unionByName(
            participations.selectExpr("*", "false AS is_notice"),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = batch_df.filter("is_notice").selectExpr(*TABLES["purchases"])
        participations = batch_df.filter("NOT is_notice").selectExpr(
            *TABLES["participations"]
        )
        invalid_participations = cleaning.get_invalid_participations(participations)
        writes = [
            partial(self.store.merge, purchases, participations),
            partial(
                self.bad_purchases.upsert, cleaning.get_invalid_purchases(purchases)
            ),
            partial(self.bad_participations.upsert, invalid_participations),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.store.bids.read()


class LemmaStream(StreamJob):
    """Lemmatizes incoming purchases and stores the lemmas for the latest version of each."""

    def __init__(self, spark: SparkSession, folder: str, word_forms: DataFrame):
        super().__init__(spark, folder)
        self._word_forms = word_forms
        self._lemmas = KeyedTable(spark, f"{folder}/lemmas", LEMMA_SCHEMA, ["purchase"])

    def changes(self, purchases: DataFrame) -> DataFrame:
        return purchases

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lemmas = lemmatize_purchases(
            cleaning.get_latest_purchases(batch_df), self._word_forms, "record_id"
        )
        self._lemmas.upsert_newer(
            stage(lemmas.select(*LEMMA_SCHEMA)), list(cleaning.RECORD_ID_SCHEMA)
        )

    def result(self) -> DataFrame:
        return self._lemmas.read()

"""Registry for starting streaming jobs by name, with their tables stored in a workspace."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidwright.jobs.workspace import Workspace
from bidwright.models.win import WinModel
from bidwright.plans.cleaning import clean_purchases
from bidwright.plans.saves import WIN_MAIN
from bidwright.sources.tables import read_table, stream_table
from bidwright.streaming import activity, loading, serving
from bidwright.streaming.base import StreamJob


@dataclass(frozen=True)
class StaticInputs:
    """Loaders for a job's static inputs. Each input is read once, at job startup."""

    workspace: Workspace
    data_dir: str

    def word_forms(self) -> DataFrame:
        """Read the word-form dictionary used for lemmatization."""
        return read_table(self.workspace.spark, self.data_dir, "word_forms")

    def directory(self) -> DataFrame:
        """Read the service's supplier directory."""
        return read_table(self.workspace.spark, self.data_dir, "submission_lists")

    def purchases(self) -> DataFrame:
        """Read and clean the purchases table."""
        return clean_purchases(
            read_table(self.workspace.spark, self.data_dir, "purchases")
        )

    def train(self) -> DataFrame:
        """Read the prepared training bids."""
        return self.workspace.datasets().read("train_data", vectors=False)

    def model(self) -> WinModel | None:
        """Load the deployed win prediction model."""
        return self.workspace.registry.load_win_model(WIN_MAIN)


# Job name -> (job class, streaming source tables, static input loaders).
STREAMS: dict[str, tuple[type[StreamJob], list[str], list[Callable]]] = {
    "records": (loading.RecordStream, ["csv_lines"], []),
    "bids": (loading.BidStream, ["purchases", "participations"], []),
    "lemmas": (loading.LemmaStream, ["purchases"], [StaticInputs.word_forms]),
    "purchase-sizes": (activity.PurchaseSizeStream, ["participations"], []),
    "monthly-activity": (
        activity.MonthlyActivityStream,
        ["participations"],
        [StaticInputs.purchases],
    ),
    "pair-history": (
        activity.PairHistoryStream,
        ["participations"],
        [StaticInputs.purchases],
    ),
    "loaded-models": (
        activity.LoadedModelStream,
        ["api_requests"],
        [StaticInputs.directory],
    ),
    "matches": (serving.MatchStream, ["evaluate_bids"], [StaticInputs.train]),
    "win-scores": (
        serving.ScoringStream,
        ["evaluate_bids"],
        [StaticInputs.model, StaticInputs.train],
    ),
}


def start_stream(
    name: str, workspace: Workspace, data_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the named job, streaming new files from its source tables in ``data_dir``."""
    job_class, tables, loaders = STREAMS[name]
    spark = workspace.spark
    static_inputs = StaticInputs(workspace, data_dir)
    job = job_class(
        spark,
        f"{workspace.path}/streams/{name}",
        *(load(static_inputs) for load in loaders),
    )
    return job.start(
        *(stream_table(spark, data_dir, table) for table in tables), interval=interval
    )

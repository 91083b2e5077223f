"""Command-line interface: run ``python -m bidwright COMMAND`` locally or use ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidwright import queries
from bidwright.config import Config, load_config
from bidwright.jobs import dashboard, deliveries, export, ingest, prepare, serving, win
from bidwright.jobs.recommend import RecommenderJobs
from bidwright.jobs.workspace import Workspace
from bidwright.plans.cleaning import get_bid_load_times
from bidwright.plans.metrics import select_top_recommendations
from bidwright.plans.saves import WIN_MAIN
from bidwright.session import build_session
from bidwright.sources.deliveries import read_records
from bidwright.sources.schemas import FIELDS_BY_KIND, TABLES
from bidwright.sources.scratch import stage
from bidwright.sources.stored import publish
from bidwright.sources.tables import read_checked, small_table
from bidwright.streaming.catalog import STREAMS, start_stream

Query = Callable[[SparkSession, str], DataFrame]


class Commands:
    """CLI commands that take a config file, one per method. Returned DataFrames are printed."""

    def __init__(self, spark: SparkSession, config: Config):
        self._spark = spark
        self._config = config
        self._workspace = Workspace(spark, config.output)

    def prepare(self) -> None:
        """Build and write the datasets from the raw inputs."""
        prepare.prepare_datasets(self._spark, self._config)

    def prepare_if_missing(self) -> None:
        """Prepare the datasets only if they are missing or incomplete."""
        prepare.prepare_if_missing(self._spark, self._config)

    def dashboard(self) -> None:
        """Publish the dashboard tables."""
        dashboard.publish_dashboard(self._workspace)

    def export(self, folder: str, plain: bool) -> None:
        """Export the prepared datasets as CSV files and print their paths."""
        paths = export.export_datasets(
            self._workspace.datasets(), folder, compressed=not plain
        )
        for name, path in paths.items():
            print(f"{name}: {path}")

    def train_recommenders(self, suppliers: list[int] | None) -> DataFrame:
        """Tune, train and register per-supplier recommenders."""
        return self._jobs("test_data").train(suppliers, self._config.recommender_search)

    def train_boosted(self, suppliers: list[int] | None) -> DataFrame:
        """Train and register per-supplier boosted-tree recommenders with saved hyperparameters."""
        return self._jobs("test_data").train_boosted(suppliers)

    def retrain_stale(self) -> DataFrame:
        """Retrain only the recommenders that are missing or older than their data."""
        schema = TABLES["participations"]
        if self._config.input_format == "parquet":
            participations = read_checked(
                self._spark, self._config.participations, schema
            )
        else:
            participations = small_table(self._spark, [], schema)
        load_times = stage(get_bid_load_times(participations))
        report = self._jobs("test_data").retrain_stale(
            load_times, self._config.recommender_search
        )
        return report.groupBy("old_status", "change").count()

    def recommend(self, suppliers: list[int] | None) -> DataFrame:
        """Score purchases with the registered recommenders."""
        scored = self._jobs().recommend(suppliers)
        return select_top_recommendations(scored, ["supplier"], "probability").orderBy(
            "supplier", "rank"
        )

    def train_and_recommend(self, suppliers: list[int] | None) -> DataFrame:
        """Train recommenders and list each supplier's top five purchases."""
        return self._jobs().train_and_recommend(
            suppliers, self._config.recommender_search
        )

    def top_five(self, supplier: int) -> DataFrame:
        """Look up a supplier's top five purchases saved by train-and-recommend."""
        return serving.stored_five(self._workspace, supplier)

    def shortlist(self, suppliers: list[int] | None) -> DataFrame:
        """List each supplier's top five purchases with their win probabilities."""
        return self._jobs().recommend_with_win_chance(suppliers)

    def train_win(self) -> None:
        """Train and register the win predictor with its saved hyperparameters."""
        win.train_win_models(self._workspace, WIN_MAIN)

    def search_win(self) -> DataFrame:
        """Tune the win predictor and save the best hyperparameters."""
        return win.search_settings(self._workspace, self._config.win_search)

    def predict_win(self) -> DataFrame:
        """Predict the winners among the held-out bids."""
        return win.first_predictions(win.predict_winners(self._workspace))

    def cross_validate_win(self) -> DataFrame:
        """Cross-validate the win predictor with its saved hyperparameters."""
        win.cross_validate(self._workspace, self._config.win_search)
        return self._workspace.result("win_cv_auc")

    def train_ensemble(self) -> DataFrame:
        """Train both win models and compare them with their averaging ensemble on held-out bids."""
        win.train_ensemble(self._workspace)
        return self._workspace.result("win_metrics")

    def category_codes(self) -> DataFrame:
        """Publish the encodings of the win predictor's categorical features."""
        return win.publish_category_codes(self._workspace)

    def compare(self, suppliers: list[int] | None) -> DataFrame:
        """Publish metrics comparing baseline and tuned recommenders and win predictors."""
        self._jobs().compare(suppliers, self._config.recommender_search)
        win.compare_variants(self._workspace, self._config.win_search)
        return dashboard.publish_trained_board(self._workspace).filter(
            "supplier IS NULL"
        )

    def ingest_folder(self, folder: str) -> DataFrame:
        """Ingest a folder containing both record types and quarantine bad records and files."""
        output_path = f"{self._config.output}/ingested"
        return (
            ingest.ingest_folder(self._spark, folder, output_path)
            .groupBy("status")
            .count()
        )

    def ingest(self, kind: str, folder: str) -> DataFrame:
        """Ingest a folder containing one record type and quarantine bad records."""
        output_path = f"{self._config.output}/ingested/{kind}"
        return (
            ingest.ingest_files(self._spark, folder, kind, output_path)
            .groupBy("status")
            .count()
        )

    def merge_delivery(self, number: int, folder: str) -> DataFrame:
        """Merge a folder of delivered files into the bid store."""
        store = deliveries.open_bid_store(self._spark, self._config)
        return (
            store.merge_delivery(self._delivered(folder), number)
            .groupBy("change")
            .count()
        )

    def prepare_from_delivery(self, number: int, folder: str) -> None:
        """Merge a folder of delivered files into the bid store and prepare new datasets."""
        deliveries.prepare_from_delivery(self._config, self._delivered(folder), number)

    def recommend_new(self, number: int, folder: str) -> DataFrame:
        """Rank the new purchases in a folder of delivered files for every supplier."""
        ranked = deliveries.recommend_new_purchases(
            self._config, self._delivered(folder), number
        )
        return ranked.filter("recommended").orderBy("supplier", "rank")

    def stream(self, job: str, folder: str, interval: str | None) -> None:
        """Run a streaming job on the tables in a folder, resuming from its last checkpoint."""
        start_stream(job, self._workspace, folder, interval).awaitTermination()

    def _jobs(self, holdout_dataset: str = "evaluate_data") -> RecommenderJobs:
        return RecommenderJobs(
            self._workspace, holdout_dataset, self._config.candidates_per_wave
        )

    def _delivered(self, folder: str) -> DataFrame:
        return read_records(self._spark, folder, *FIELDS_BY_KIND)


# Maps each command parameter to its argparse argument name and options.
ARGUMENTS = {
    "suppliers": (
        "--suppliers",
        {"type": int, "nargs": "+", "help": "ids; all if left out"},
    ),
    "supplier": ("supplier", {"type": int}),
    "kind": ("kind", {"choices": list(FIELDS_BY_KIND)}),
    "number": ("number", {"type": int, "help": "from 1; a greater one is newer"}),
    "job": ("job", {"choices": list(STREAMS)}),
    "interval": (
        "--interval",
        {"help": "such as '5 minutes'; catch up and end if left out"},
    ),
    "folder": ("folder", {}),
    "plain": (
        "--plain",
        {"action": "store_true", "help": "do not compress the bids with gzip"},
    ),
}


def find_queries() -> dict[str, Query]:
    """Discover the built-in query functions and return them keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "bidwright", description="Procurement analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; the cluster's own if left out")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            command = commands.add_parser(name.replace("_", "-"), help=method.__doc__)
            command.add_argument("config", help="TOML file with paths and settings")
            for parameter in _parameters(method):
                flag, options = ARGUMENTS[parameter]
                command.add_argument(flag, **options)
    query_parser = commands.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_commands = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in find_queries().items():
        command = query_commands.add_parser(name, help=function.__doc__)
        command.add_argument("data_dir")
        command.add_argument("--output", help="store the whole result in this folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("bidwright").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "query":
        result = find_queries()[args.name](spark, args.data_dir)
        result = publish(result, args.output) if args.output else result
    else:
        method = getattr(Commands, args.command.replace("-", "_"))
        method_args = [getattr(args, parameter) for parameter in _parameters(method)]
        result = method(Commands(spark, load_config(args.config)), *method_args)
    if result is not None:
        result.show(truncate=60)


def _parameters(method: Callable) -> list[str]:
    return list(inspect.signature(method).parameters)[1:]

"""Input tables and preprocessing steps shared across queries."""

import datetime
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from bidwright.config import Config
from bidwright.jobs.prepare import prepare_datasets
from bidwright.jobs.workspace import Workspace
from bidwright.plans import cleaning, splitting
from bidwright.plans.features import with_month_and_code
from bidwright.plans.requests import get_requesting_suppliers
from bidwright.session import run_concurrently
from bidwright.sources.scratch import new_scratch_path, stage
from bidwright.sources.tables import read_table, table_path

# Split date for queries that fit on earlier data and apply the result to later data.
CUTOFF = datetime.date(2022, 9, 1)


@dataclass(frozen=True)
class QueryInputs:
    """Loads a query's inputs from a data directory. Staged results are cached per instance."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.folder, name)

    @property
    def raw(self) -> tuple[DataFrame, DataFrame]:
        """The raw purchases and participations."""
        return self.table("purchases"), self.table("participations")

    @property
    def purchases(self) -> DataFrame:
        """The cleaned purchases."""
        return cleaning.clean_purchases(self.table("purchases"))

    @cached_property
    def bids(self) -> DataFrame:
        """The cleaned bids, staged."""
        return stage(cleaning.clean_bids(*self.raw))

    @cached_property
    def split(self) -> DataFrame:
        """The staged bids with a ``split`` column, for suppliers meeting the minimum bid count."""
        return stage(splitting.clean_and_split(*self.raw))

    @property
    def train(self) -> DataFrame:
        """The training bids."""
        return self.split.filter(splitting.TRAIN_FILTER).drop("split")

    @property
    def test(self) -> DataFrame:
        """The holdout bids."""
        return self.split.filter(splitting.TEST_FILTER).drop("split")

    def train_for_one_pass(self) -> DataFrame:
        """Return unstaged training bids with month and region-class code, for one-pass queries."""
        return with_month_and_code(
            splitting.clean_and_split(*self.raw).filter(splitting.TRAIN_FILTER)
        )

    def config(self, vectors: bool = True) -> Config:
        """Build a default config that reads this directory and writes to a new scratch path."""
        return Config(
            purchases=table_path(self.folder, "purchases"),
            participations=table_path(self.folder, "participations"),
            word_forms=table_path(self.folder, "word_forms") if vectors else None,
            output=new_scratch_path(self.spark, "workspace"),
        )

    def workspace(
        self, *datasets: str, vectors: bool, saves: str | None = None
    ) -> Workspace:
        """Create a workspace and prepare the given datasets.

        If ``saves`` is set, model saves matching that SQL predicate are upserted into the registry.
        """
        config = self.config(vectors)
        workspace = Workspace(self.spark, config.output)
        tasks = [partial(prepare_datasets, self.spark, config, datasets)]
        if saves is not None:
            tasks.append(
                partial(
                    workspace.registry.upsert, self.table("model_saves").filter(saves)
                )
            )
        run_concurrently(self.spark, tasks)
        return workspace

    def callers(self, *routes: str) -> DataFrame:
        """Stage and return the suppliers that called any of the given API routes."""
        return stage(get_requesting_suppliers(self.table("api_requests"), *routes))

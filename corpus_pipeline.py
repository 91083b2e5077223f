"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Every stage returns empty output for empty input.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidwright.llm.decontamination import drop_contaminated
from bidwright.llm.near_duplicates import drop_near_duplicates
from bidwright.llm.personal_data import redact_personal_data
from bidwright.llm.piece_model import PieceModel
from bidwright.llm.quality import filter_by_quality
from bidwright.llm.tables import read_corpus, read_texts
from bidwright.llm.tokenization import encode_pieces
from bidwright.session import build_session
from bidwright.sources.scratch import scratch_scope, stage_result
from bidwright.sources.stored import publish, read_published
from bidwright.sources.versions import VersionedFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Rows lacking words or an ID are ungrouped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating ``n_chars`` for changed text."""
    return redact_personal_data(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs. Null or empty text produces no tokens."""
    encoded_df = encode_pieces(docs, PieceModel.load())
    return encoded_df.select("doc_id", "n_tokens", "round_trip", "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Once a stage's output is written, the previous output and the stage's scratch tables are
    released, so the shared directory holds the output of at most two stages.
    """

    def run_stage(index: int) -> DataFrame:
        _, transform = STAGES[index]
        if index == 0:
            return transform(spark, read_texts(spark, sf_dir), sf_dir)
        return transform(
            spark, stage_result(spark, lambda: run_stage(index - 1)), sf_dir
        )

    return run_stage(len(STAGES) - 1)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but commit each stage's table under ``output_dir`` and return them by name.

    An interrupted job resumes after its last committed stage, so new input needs a new directory.
    """
    docs, tables = read_texts(spark, sf_dir), {}
    for name, transform in STAGES:
        path = f"{output_dir}/{name}"
        if not any(VersionedFolder(spark, path).committed()):
            with scratch_scope(spark):
                publish(transform(spark, docs, sf_dir), path)
        docs = tables[name] = read_published(spark, path)
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage has kept, and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    parser.add_argument("--master", help="Spark master; the cluster's own if left out")
    args = parser.parse_args(arguments)
    spark = build_session(args.master)
    for name, df in run_with_checkpoints(spark, args.data_dir, args.output).items():
        version = VersionedFolder(spark, f"{args.output}/{name}").latest()
        print(name, df.count(), version.path)


if __name__ == "__main__":
    main()

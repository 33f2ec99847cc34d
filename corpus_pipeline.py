"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the directory of auxiliary tables
(`labels`, `benchmark`). All but the last preserve their input columns. Null and empty texts are
never treated as toxic, contaminated or duplicated, so only mixing can drop them. Every stage
supports null and duplicate IDs, extra columns and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bezelbook.files import SharedPath
from bezelbook.llm.decontamination import drop_contaminated
from bezelbook.llm.jaccard_join import drop_near_duplicates
from bezelbook.llm.mixing import (
    mix_sources,
    compute_row_budget,
    compute_temperature_weights,
)
from bezelbook.llm.queries import SHARDS, TOXICITY_THRESHOLD, toxicity_training_labels
from bezelbook.llm.sharding import assign_shards, write_shards
from bezelbook.llm.toxicity import drop_toxic, fit_toxicity
from bezelbook.session import build_session
from bezelbook.sources.tables import Tables
from bezelbook.staging import stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled documents and drop any whose restored text scores as toxic."""
    model = fit_toxicity(docs, toxicity_training_labels(Tables(spark, sf_dir)))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping each group's lowest ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighting each by the square root of its size.

    An exhausted source's remaining share is redistributed to the others. Only rows beyond a large
    source's weighted share of the corpus are dropped. Null sources are treated as one source.
    """
    weights = compute_temperature_weights(docs)
    return mix_sources(
        docs,
        weights,
        identity=["doc_id", "text"],
        budget=compute_row_budget(docs, weights),
    )


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard`, `slot` and `home_shard`, replacing any existing columns with those names."""
    return assign_shards(docs, SHARDS, tie_break=["text"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet.

    A result is deleted once the next is written, so at most two copies of the corpus are stored.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return Tables(spark, sf_dir)["documents"]
        _, stage_fn = STAGES[num_stages - 1]
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder of tables into a folder of training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    if SharedPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    write_shards(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()

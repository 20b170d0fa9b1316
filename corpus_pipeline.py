"""Pipeline that converts raw documents into token files for model training.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the
last return rows from their input and preserve all of its columns, regardless of name. An empty
input produces an empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokewise.llm.decontamination import drop_contaminated
from spokewise.llm.jaccard_join import drop_near_duplicates
from spokewise.llm.mixing import mixed_documents
from spokewise.llm.quality import filter_by_quality
from spokewise.llm.queries import fit_quality, read_table, store_tokens, weighted_mix
from spokewise.session import build_session
from spokewise.storage.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or classified as low quality.

    Each row is scored only on its full text, so null and duplicate ids have no effect.
    """
    return filter_by_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last).

    Texts that are null or have no words are dropped only when both id and text are duplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that overlap half of a benchmark item, regardless of id. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to three times) to match the source weights.

    Repeated documents keep their id. A null source is treated as a separate source. Texts that
    are null or have no words are dropped.
    """
    return mixed_documents(docs, weighted_mix(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return the location and checksum of every row, including duplicates.

    Null ids sort last and null texts are treated as empty. If ``output_dir`` is not set, the files
    are written to scratch storage.
    """
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    token_index_df = encode(spark, docs, sf_dir, output_dir)
    release(*materialized)
    return token_index_df


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    args = parser.parse_args()
    token_index_df = run(build_session(), args.data_dir, args.output_dir)
    token_index_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()

"""Build packed training sequences from raw documents: filter by language and quality, deduplicate, and pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import stages
from touchline.llm.storage import materialize
from touchline.llm.tables import read_corpus_table
from touchline.session import build_session

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

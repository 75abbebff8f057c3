"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other tables.
Every stage except the last preserves its input columns. Null text is treated as empty, and empty input produces
empty output. Rows with a null or duplicate id are evaluated on their text like any other row, but are never
treated as duplicates of each other.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from tallyhouse.llm import bpe, decontamination, line_dedup, simhash, toxicity
from tallyhouse.llm.queries import load_default_vocabulary
from tallyhouse.session import build_session
from tallyhouse.sources import folders
from tallyhouse.sources.parquet import read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents confirmed in ``labels``, then drop documents scored as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and recompute ``n_chars``."""
    cleaned_df = line_dedup.drop_boilerplate_lines(docs, host="source")
    return cleaned_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the tokens decode to the original text."""
    encoded_df = bpe.round_trip(docs, load_default_vocabulary())
    token_count = array_size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id", token_count.alias("n_tokens"), "token_ids", "is_lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages over ``documents`` and return the tokens.

    Each stage overwrites ``<output_dir>/<stage>``, which the next stage reads. If ``output_dir`` is not set,
    a new directory under ``spark.checkpoint.dir`` is used. A stage's intermediate tables are deleted once its
    output is written.
    """
    output_root = output_dir or folders.new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with folders.temporary_scratch(spark):
            docs = write_table(
                stage_fn(spark, docs, sf_dir),
                folders.safe_join_path(output_root, stage_name),
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the result of each stage is stored"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)

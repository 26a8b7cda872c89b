"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import BATCH_BYTES
from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.jaccard_join import drop_near_duplicates
from waybill.llm.language import (
    filter_by_language_confidence,
    read_pieces,
    train_language_model,
)
from waybill.llm.mixing import assign_cyclic_weights, mix_documents
from waybill.llm.packing import pack_documents
from waybill.session import build_session, scratch_scope


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, or for which three or more languages nearly tie.

    Gibberish and unknown scripts are dropped because their per-byte likelihood is far below that of the corpus.
    Null and empty texts, and texts without letters, are also dropped. Rows with a null `lang` are excluded from
    training but still scored on their full text. Duplicate rows are either all kept or all dropped.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return filter_by_language_confidence(
        docs, train_language_model(docs, read_pieces())
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts are treated as equal, null ids rank last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles.

    Full texts are compared. Null and blank texts are all kept, null ids rank last, and duplicate rows collapse to one.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match cyclic source weights of 1, 2, 3, with at most three epochs per source.

    Upsampled documents keep their `doc_id`. A null source is treated as a separate source, null and empty
    texts count as zero words, and duplicate rows are treated as separate documents.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token ids and a CRC32 of those ids.

    Null and empty texts yield only the EOS token, and long texts are split. Duplicate rows and rows with
    null ids are all packed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)

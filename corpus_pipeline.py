"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
but the last preserve their input columns. Nulls, duplicate rows and extra columns are handled as
described in `rooftally.llm`, and every stage accepts an empty table.
"""

import argparse
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.jaccard_join import drop_near_duplicates
from rooftally.llm.line_dedup import dedup_lines
from rooftally.llm.packing import pack_documents
from rooftally.llm.quality_classifier import classify_quality
from rooftally.llm.queries import read_documents
from rooftally.llm.rows import restore_columns, stash_columns
from rooftally.llm.substring_dedup import remove_repeated_passages
from rooftally.session import session_builder
from rooftally.sources.scratch import create_scratch_folder, scratch_scope
from rooftally.sources.tables import write_table


def _protect_input_columns(docs: DataFrame) -> DataFrame:
    """Stash the input columns so that an operator's output columns can't overwrite them."""
    return stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _with_updated_texts(
    deduped: DataFrame, docs: DataFrame, was_modified: Column
) -> DataFrame:
    """Restore the input columns with the updated text, dropping rows deduplication left blank."""
    became_blank = was_modified & (F.ltrim("text", F.lit(" \t\n\r\v\f")) == "")
    result = restore_columns(deduped.filter(~became_blank), docs, text=F.col("text"))
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on them. Drops null and empty texts."""
    return restore_columns(
        classify_quality(_protect_input_columns(docs)).filter("kept"), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents that become blank."""
    deduped = dedup_lines(_protect_input_columns(docs))
    return _with_updated_texts(deduped, docs, F.col("n_removed_lines") > 0)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop documents that become blank."""
    deduped = remove_repeated_passages(_protect_input_columns(docs))
    return _with_updated_texts(deduped, docs, F.size("removed_spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack all rows into 2048-token sequences. Return the pieces with their ids."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, data_dir)
            result.write.parquet(join(scratch_dir, name))
        docs = spark.read.schema(result.schema).parquet(join(scratch_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to write the table of pieces")
    args = parser.parse_args()
    spark = session_builder("rooftally corpus").getOrCreate()
    with scratch_scope():
        write_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()

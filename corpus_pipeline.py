"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

TABLES contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage takes the
session, the previous stage's output and that directory, and is materialized before the next starts.

All stages process texts of any length without truncation and return no rows for empty input. The
first four pass all other columns through unchanged, regardless of column name or null values.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.columns import unique_column_name
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.line_templates import TemplateSettings, remove_template_lines
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.packing import PLACEMENT_COLUMNS, tokenize_and_split, pack_pieces
from wattloom.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from wattloom.llm.tokenization import Encoder
from wattloom.llm.toxicity import with_toxicity
from wattloom.session import build_session
from wattloom.sources.workspace import materialize_step, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null and empty texts are kept, and duplicate rows get the same result. Documents that score
    exactly at the threshold are dropped.
    """
    score_col = unique_column_name(docs, "toxicity")
    scored_df = with_toxicity(
        docs, train_toxicity_model(spark, sf_dir), output=score_col
    )
    return scored_df.filter(F.col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars` to match the cleaned text.

    A document that is mostly boilerplate keeps the lines it shares with its near duplicates, so
    that the next stage can still detect and deduplicate them. Each template is kept in one
    document. No rows are dropped, null and empty texts are unchanged, and duplicates count once.
    """
    removed_col = unique_column_name(docs, "lines_removed")
    settings = TemplateSettings(keep_one=True, spare_copies=True)
    cleaned_df = remove_template_lines(docs, settings, output=removed_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(removed_col) == 0, F.col("n_chars")).otherwise(
            F.length("text")
        )
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Texts with no words and rows with a null id are never grouped. One of each set of duplicate
    rows is kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, and null and empty benchmark items never match. Duplicate rows
    get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement, token ids and their CRC32.

    A null or empty text yields only the EOS token. Every row is packed, even if its id is null.
    """
    pieces_df = tokenize_and_split(docs, Encoder(), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *PLACEMENT_COLUMNS,
        "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Once a stage's output is materialized, its input and intermediate tables are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_step(
            lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="where to write the packed pieces")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.tables), arguments.output)

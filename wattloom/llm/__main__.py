"""Run a text query on a directory of Parquet tables and write the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattloom.llm import queries
from wattloom.session import build_session
from wattloom.sources.workspace import write_table

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "packing": queries.packed_pieces,
    "leaks": queries.benchmark_leaks,
    "fingerprints": queries.document_fingerprints,
    "boilerplate": queries.texts_without_boilerplate,
    "token-counts": queries.token_length_histogram,
    "near-duplicates": queries.near_duplicate_components,
    "simhash": queries.simhash_components,
    "periodic-runs": queries.collapsed_texts,
    "chat-repairs": queries.conversation_edits,
    "chats": queries.formatted_conversations,
    "urls": queries.url_verdicts,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="wattloom.llm", description=__doc__)
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session(options.master)
    write_table(COMMANDS[options.command](spark, options.tables), options.output).show()


if __name__ == "__main__":
    main()

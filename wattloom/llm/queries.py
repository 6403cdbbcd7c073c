"""Text operators configured with production settings, run on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import urls
from wattloom.llm.chat import format_conversations
from wattloom.llm.conversation_repair import repair_conversations
from wattloom.llm.decontamination import with_leaks
from wattloom.llm.fingerprints import with_fingerprint
from wattloom.llm.language import fit_language_model, with_language
from wattloom.llm.line_templates import remove_template_lines
from wattloom.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups
from wattloom.llm.packing import PLACEMENT_COLUMNS, tokenize_and_split, pack_pieces
from wattloom.llm.periodic_runs import with_periodic_runs
from wattloom.llm.segmentation import fit_lexicon
from wattloom.llm.simhash import SimHashSettings, as_hex, simhash_groups
from wattloom.llm.token_counts import length_histogram
from wattloom.llm.tokenization import Encoder
from wattloom.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from wattloom.sources.workspace import materialize

TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out 20% for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_fold(0, 5))
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out of training."""
    scored = with_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into training sequences and return their placements and checksums."""
    docs = read_table(spark, folder, "documents")
    pieces = tokenize_and_split(docs, Encoder(), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        *pieces.columns, *PLACEMENT_COLUMNS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    docs_with_leaks = with_leaks(docs.select("doc_id", "text"), benchmark)
    return docs_with_leaks.selectExpr(
        "doc_id", "size(leaks) > 0 as contaminated", "leaks"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a similarity fingerprint for each document."""
    return with_fingerprint(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match recurring templates and count the removed lines per document."""
    return remove_template_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and truncated totals."""
    return length_histogram(read_table(spark, folder, "documents"), Encoder())


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents using four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, NearDuplicateSettings(shingle_words=4))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and component (Hamming distance <= 4)."""
    docs = read_table(spark, folder, "documents")
    groups = simhash_groups(docs, SimHashSettings(shingle_words=4))
    return groups.select(
        "doc_id", as_hex("simhash").alias("fingerprint"), "component_id", "kept"
    )


def collapsed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_periodic_runs(docs).drop("text")


def conversation_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each turn with its validation errors and the edit that repairs its conversation."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as chat-formatted text, with the spans of assistant messages."""
    return format_conversations(read_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL with a model trained on 80% of the hosts.

    A page is labelled `unwanted` if its text contains an unwanted term. From these labels, the
    model learns which words such sites use in their URLs, including words not in the term list.
    """
    pages = read_table(spark, folder, "pages")
    rules = urls.rule_table(spark, URL_RULES)
    lexicon = fit_lexicon(
        pages, urls.lexicon_text(pages.url, pages.html), urls.UNWANTED_TERMS
    )
    labelled = pages.select(
        "page_id",
        "url",
        urls.contains_any_term(
            urls.visible_text(pages.html), urls.UNWANTED_TERMS
        ).alias("unwanted"),
        (F.crc32(urls.host_and_path(pages.url)["host"]) % 5 == 0).alias("held_out"),
    )
    labelled = materialize(labelled, "labelled-urls")
    segmented = urls.segment_urls(labelled, lexicon)
    model = urls.fit_url_model(
        labelled.filter("not held_out"), segmented, F.col("unwanted")
    )
    return urls.classify_urls(labelled, segmented, model, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "words",
        "block_score",
        "unwanted",
        "held_out",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold

"""Exact token statistics computed from a single histogram of document token counts.

The corpus is tokenized once. Totals, quantiles and truncated totals for any context limit are all
derived from suffix sums over the histogram, which has at most sqrt(2N) + 1 rows for N tokens.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.batches import with_text_columns
from wattloom.llm.tokenization import Encoder
from wattloom.operators.frames import summarize
from wattloom.sources.workspace import materialize

_LENGTHS_PER_BLOCK = 4096


def with_token_count(
    docs: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, or 0 if the text is null or empty."""
    return with_text_columns(
        docs, [text_col], "n_tokens long", lambda texts: [encoder.lengths(texts)]
    )


def length_histogram(
    docs: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct token count `n_tokens`. Duplicate input rows are all counted.

    - `documents`: number of documents of that length;
    - `documents_at_least`, `tokens_at_least`: document and token counts for that length or longer;
    - `total_documents`, `total_tokens`: document and token counts for the whole corpus;
    - `share_at_most`: fraction of documents of that length or shorter (the empirical CDF);
    - `truncated_tokens`: tokens remaining if every document is truncated to that length.
    """
    lengths = with_token_count(docs.select(text_col), encoder, text_col)
    counts = materialize(
        summarize(lengths, ["n_tokens"], documents="count(*)"), "token-lengths"
    )
    counts = counts.selectExpr(
        "*",
        "n_tokens * documents as tokens",
        f"n_tokens div {_LENGTHS_PER_BLOCK} as block",
    )

    # Compute suffix sums at two levels: within each block of lengths, and across block totals.
    across_blocks = Window.orderBy(F.desc("block"))
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_block = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    measures = ("documents", "tokens")
    block_sums = summarize(
        counts, ["block"], **{name: F.sum(name) for name in measures}
    ).select(
        "block",
        *(
            (F.sum(n).over(across_blocks) - F.col(n)).alias(f"later_{n}")
            for n in measures
        ),
        *(F.sum(n).over(all_blocks).alias(f"total_{n}") for n in measures),
    )
    suffix_sums = counts.join(block_sums, "block").withColumns(
        {
            f"{n}_at_least": F.sum(n).over(within_block) + F.col(f"later_{n}")
            for n in measures
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "total_documents",
        "total_tokens",
        "(total_documents - documents_at_least + documents) / total_documents as share_at_most",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least as truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` whose CDF reaches each `share`, or null for an empty corpus."""

    def quantile(probability: float):
        fraction = Fraction(probability).limit_denominator(1_000_000)
        cumulative_docs = F.expr("total_documents - documents_at_least + documents")
        reaches_quantile = (
            cumulative_docs * fraction.denominator
            >= F.col("total_documents") * fraction.numerator
        )
        length = F.min(F.when(reaches_quantile, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return histogram.agg(F.array(*map(quantile, probabilities)).alias("rows")).select(
        F.inline("rows")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for each `context_limit`."""

    def build_totals(limit: int):
        def sum_over_limit(suffix_sum_col: str):
            return F.coalesce(
                F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col))),
                F.lit(0),
            )

        tokens_lost = sum_over_limit("tokens_at_least") - limit * sum_over_limit(
            "documents_at_least"
        )
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            sum_over_limit("documents_at_least").alias("documents_cut"),
            (F.coalesce(F.max("total_tokens"), F.lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(F.array(*map(build_totals, limits)).alias("rows")).select(
        F.inline("rows")
    )

"""Template-based boilerplate line removal, using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017):

1. Mask obviously variable tokens, such as numbers, dates and addresses, with `<*>`.
2. Assign each line to a leaf by its token count and leading tokens. Only lines in the same leaf can
   share a template.
3. Within a leaf, a token's support is the number of distinct lines that have it in the same
   position. A line's template keeps its highest-support tokens and masks the rest with `<*>`.
4. Remove a line if its template occurs in enough distinct documents.

Frequency counting replaces the usual line-by-line clustering, so the result doesn't depend on line
order, and no leaf has to fit into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.columns import unique_column_name
from wattloom.llm.sieve import bloom_semi_join
from wattloom.operators.frames import summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

WILDCARD = "<*>"

# Matches a printable ASCII token that contains a digit, an at sign or a slash.
_VARIABLE_CHAR_PATTERN = "[0-9@/]"
_VARIABLE_TOKEN_PATTERN = (
    rf"(?<![^ ])(?=[!-~]*?{_VARIABLE_CHAR_PATTERN})[!-~]++(?![^ ])"
)
_SHAPE_KEYS = ["leaf", "shape"]


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template inference and boilerplate detection.

    Distinct lines share a template only if their `leading_tokens` match and they agree in at least
    `min_constants` positions and `constant_percent` of all positions. A template is boilerplate if
    it occurs in at least `min_documents` distinct texts. With `keep_one`, one of those texts keeps
    its matching lines.

    With `spare_copies`, a text that would lose over half of its bytes is treated as a near
    duplicate and keeps the lines it shares with its cluster. Only lines with more than twice the
    document frequency of that half, such as a site's footer, are removed from it.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    min_constants: int = 4
    min_documents: int = 5
    keep_one: bool = False
    spare_copies: bool = False


def remove_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    text: str = "text",
    output: str = "lines_removed",
) -> DataFrame:
    """Remove boilerplate lines from `text` and add the number of removed lines as `output`.

    Lines are split on U+000A. Remaining lines are unchanged, and blank lines are never removed.
    Every row is preserved, even if no line is left, and a null text stays null. Identical texts
    count as one document, so neither exact duplicates nor lines repeated within a text raise a
    template's document frequency.
    """
    texts = docs.select(
        _text_hash(F.col(text)).alias("text_key"), F.col(text).alias("text")
    )
    raw_lines = texts.select(
        "text_key", F.posexplode(_lines("text")).alias("line_no", "line")
    )
    lines = _parse_lines(raw_lines.filter(F.col("line").rlike(r"\S")), settings)
    lines = materialize(lines.select("text_key", "line_no", *_SHAPE_KEYS), "lines")

    # A template can only be frequent if its leaf is, so most lines are pruned by hash alone.
    frequent_leaves = _find_frequent_keys(lines, ["leaf"], settings).select("leaf")
    candidates = materialize(
        lookup(lines, frequent_leaves, ["leaf"], "left_semi").distinct(), "suspects"
    )
    templates = _infer_templates(
        _fetch_masked_lines(candidates, raw_lines, settings), settings
    )
    templated = lookup(candidates, templates, _SHAPE_KEYS).select(
        "text_key", "line_no", "leaf", F.coalesce("template", "shape").alias("template")
    )
    templated = materialize(templated, "templates")

    keys = ["leaf", "template"]
    flagged = lookup(
        templated, _find_frequent_keys(templated, keys, settings), keys, "inner"
    )
    if settings.keep_one:
        flagged = flagged.filter("text_key != first_text")
    return _remove_flagged_lines(docs, flagged, settings, text, output)


def _text_hash(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("string")))


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _parse_lines(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add the `masked` form of each `line`, its hash `shape`, and the hash of its `leaf`."""
    normalized = F.trim(F.regexp_replace("line", r"\s{2,}|[\t\x0B\f\r]", " "))
    has_variables = F.col("spaced").rlike(_VARIABLE_CHAR_PATTERN)
    wildcarded = F.when(
        has_variables, F.regexp_replace("spaced", _VARIABLE_TOKEN_PATTERN, WILDCARD)
    )
    # A line with only variable tokens, such as a row of numbers, is its own template.
    masked = F.when(F.col("starred").rlike(r"\p{L}"), F.col("starred")).otherwise(
        F.col("spaced")
    )
    path = F.size(F.split("masked", " ")), F.substring_index(
        "masked", " ", settings.leading_tokens
    )
    return (
        lines.withColumn("spaced", normalized)
        .withColumn("starred", wildcarded)
        .withColumn("masked", masked)
        .withColumns({"leaf": F.xxhash64(*path), "shape": F.xxhash64("masked")})
    )


def _find_frequent_keys(
    lines: DataFrame, keys: list[str], settings: TemplateSettings
) -> DataFrame:
    """Return keys found in at least `min_documents` distinct texts, with their minimum text key."""
    occurrences = lines.select(*keys, "text_key").distinct()
    counts = summarize(occurrences, keys, texts="count(*)", first_text="min(text_key)")
    return counts.filter(F.col("texts") >= settings.min_documents)


def _fetch_masked_lines(
    candidates: DataFrame, raw_lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the masked form of each distinct shape, taken from one representative line."""
    line_id = F.xxhash64("text_key", "line_no")
    example_ids = summarize(candidates, _SHAPE_KEYS, address=F.min(line_id)).select(
        "address"
    )
    keyed_lines = raw_lines.select(line_id.alias("address"), "line")
    lines = bloom_semi_join(
        keyed_lines, materialize(example_ids, "example-lines"), "address"
    )
    return materialize(
        _parse_lines(lines, settings).select(*_SHAPE_KEYS, "masked").distinct(),
        "shapes",
    )


def _infer_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `template` of each shape that shares enough tokens with others in its leaf."""
    tokenized = shapes.withColumn("tokens", F.split("masked", " "))
    min_by_percent = F.expr(
        f"cast(ceil(size(tokens) * {settings.constant_percent}L / 100) as int)"
    )
    token_positions = tokenized.select(
        *_SHAPE_KEYS,
        F.greatest(min_by_percent, F.lit(settings.min_constants)).alias("constants"),
        F.posexplode("tokens").alias("position", "token"),
    ).select(
        *_SHAPE_KEYS, "constants", F.xxhash64("leaf", "position", "token").alias("cell")
    )

    support = summarize(token_positions, ["cell"], support="count(*)").filter(
        "support > 1"
    )
    ranked = summarize(
        lookup(token_positions, support, ["cell"], "inner"),
        [*_SHAPE_KEYS, "constants"],
        cells="sort_array(collect_list(struct(support, cell)), false)",
    ).filter("size(cells) >= constants")
    constant_tokens = (
        "filter(cells, cell -> cell.support >= cells[constants - 1].support)"
    )
    return ranked.selectExpr(
        *_SHAPE_KEYS, f"xxhash64(sort_array({constant_tokens}.cell)) as template"
    )


def _remove_flagged_lines(
    docs: DataFrame,
    flagged: DataFrame,
    settings: TemplateSettings,
    text: str,
    output: str,
) -> DataFrame:
    key_col, flagged_col, lines_col = (
        unique_column_name(docs, name) for name in ("text_key", "doomed", "lines")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("texts", "line_no")), asc=False)
    per_text = flagged.groupBy(F.col("text_key").alias(key_col)).agg(
        by_frequency.alias(flagged_col)
    )
    joined = docs.withColumn(key_col, _text_hash(F.col(text)))
    joined = joined.join(materialize(per_text, "doomed-lines"), key_col, "left")

    has_flagged = F.col(flagged_col).isNotNull()
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), flagged_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col(lines_col)[i]), "\n"
    )
    results = {
        text: F.when(has_flagged, cleaned_text).otherwise(F.col(text)),
        output: F.when(has_flagged, F.size(flagged_col)).otherwise(0).cast("long"),
    }
    split = joined.withColumn(lines_col, F.when(has_flagged, _lines(text)))
    to_remove = F.col(flagged_col)
    if settings.spare_copies:
        to_remove = _select_lines_to_remove(
            to_remove, F.col(lines_col), F.octet_length(text)
        )
    return (
        split.withColumn(flagged_col, to_remove.line_no)
        .withColumns(results)
        .drop(key_col, flagged_col, lines_col)
    )


def _select_lines_to_remove(
    flagged: Column, lines: Column, text_bytes: Column
) -> Column:
    """Return all flagged lines, or only the far more frequent ones if over half the text is flagged."""

    def accumulate_bytes(acc: Column, line: Column) -> Column:
        size = acc.size + F.octet_length(lines[line.line_no]) + 1
        updated = F.struct(size.alias("size"), line.texts.alias("texts"))
        return F.when(2 * acc.size > text_bytes, acc).otherwise(updated)

    def filter_by_frequency(acc: Column) -> Column:
        cluster_size = F.when(2 * acc.size > text_bytes, acc.texts).otherwise(0)
        return F.filter(flagged, lambda line: line.texts > 2 * cluster_size)

    return F.aggregate(
        flagged,
        F.expr("struct(0L as size, 0L as texts)"),
        accumulate_bytes,
        filter_by_frequency,
    )

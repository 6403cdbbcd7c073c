"""URL filtering with explicit allow/block rules, falling back to a word-based classifier.

Tokens like `bestcasinobonus` are first segmented into words so that the classifier generalizes to
unseen hosts. A multinomial naive Bayes model then scores the words in the host and path.

Each distinct token is segmented once. Rules, words and word weights are all DataFrames joined to
the URLs, so none of them has to fit in memory.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.columns import as_text, unique_column_name
from wattloom.llm.segmentation import Lexicon
from wattloom.operators.frames import small_frame, summarize
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult content, drug, piracy and advertising sites.
UNWANTED_TERMS = (
    *("casino", "poker", "roulette", "jackpot", "bets", "betting", "gambling"),
    *("porn", "xxx", "adult", "escort", "nude"),
    *("pills", "viagra", "cialis", "steroids"),
    *("warez", "keygen", "torrents"),
    *("spam", "ads", "adserver", "clickbait"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS_COLUMNS = ["host", "path"]


@dataclass(frozen=True)
class UrlModel:
    """The `prior` log odds of blocking and an `evidence` table of per-word log-likelihood ratios."""

    prior: float
    evidence: DataFrame


def rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of `rule` and `verdict` from the likes of {"example.org/es/": "block"}."""
    if invalid_verdicts := set(verdicts.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}"
        )
    return small_frame(spark, list(verdicts.items()), "rule string, verdict string")


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL has no `://`.

    The host runs from the first `://` to the next `/`, `?` or `#`. The path ends at `?` or `#`.
    """
    host, path = (
        F.regexp_extract(as_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path}


def lexicon_text(url: Column, html: Column) -> Column:
    """Concatenate a page's word-delimited text: hyphenated host labels, path and visible text."""
    parts = host_and_path(url)
    hyphenated = F.filter(
        F.split(parts["host"], r"\."), lambda label: label.contains("-")
    )
    return F.concat_ws(" ", hyphenated, parts["path"], visible_text(html))


def visible_text(html: Column) -> Column:
    """Return the page text with HTML tags replaced by spaces."""
    return F.regexp_replace(as_text(html), "<[^<>]*>", " ")


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of `terms` as a whole word, ignoring case."""
    terms_pattern = "|".join(map(re.escape, terms)) or "(?!)"
    return text.rlike(rf"(?i)(?<!\p{{L}})(?:{terms_pattern})(?!\p{{L}})")


def segment_urls(pages: DataFrame, lexicon: Lexicon, url_col: str = "url") -> DataFrame:
    """Segment each alphabetic host or path token (`name`) into `words` and materialize the result."""
    tokens = _with_address(pages, url_col).select(
        F.explode(_extract_url_tokens()).alias("name")
    )
    return materialize(lexicon.segment(tokens), "segmented-names")


def fit_url_model(
    pages: DataFrame, segmentations: DataFrame, is_blocked: Column, url_col: str = "url"
) -> UrlModel:
    """Fit a naive Bayes model on per-class URL word counts, with Laplace (add-one) smoothing.

    `is_blocked` labels each row as true, false or null (ignored). `segmentations` must cover the
    tokens of these URLs. If there are no blocked examples, the model allows every URL.
    """
    examples = pages.select(F.col(url_col), is_blocked.cast("boolean")).toDF(
        "url", "blocked"
    )
    # Append an empty sentinel token to count the URLs themselves.
    tokens = _with_address(examples, "url").select(
        "blocked", F.explode(F.array_append(_extract_url_tokens(), "")).alias("name")
    )
    counts = summarize(
        tokens, ["name"], bad="count_if(blocked)", good="count_if(not blocked)"
    )
    token_words = lookup(counts.filter("bad + good > 0"), segmentations, ["name"])
    words = token_words.selectExpr(
        "bad", "good", "explode(if(name = '', array(''), words)) as word"
    )
    counts = materialize(
        summarize(words, ["word"], bad="sum(bad)", good="sum(good)"), "url-words"
    )

    aggs = ("sum(bad)", "sum(good)", "count(*)")
    total_exprs = (
        f"nvl({agg} filter (where word {op} ''), 0)"
        for op in ("=", "!=")
        for agg in aggs
    )
    bad_urls, good_urls, _, bad_words, good_words, vocab_size = counts.selectExpr(
        *total_exprs
    ).first()
    log_ratio = f"ln((bad + 1) / {bad_words + vocab_size}D) - ln((good + 1) / {good_words + vocab_size}D)"
    prior = math.log((bad_urls + 1) / (good_urls + 1)) if bad_urls else -math.inf
    return UrlModel(
        prior,
        counts.filter("word != ''").selectExpr("word", f"{log_ratio} as evidence"),
    )


def classify_urls(
    pages: DataFrame,
    segmentations: DataFrame,
    model: UrlModel,
    rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` (null if none matches), `verdict`, `words` and `block_score`.

    A rule is a host followed by a path prefix. It matches URLs on that host or its subdomains whose
    path starts with the prefix. The longest rule wins; ties go to the longer host, then to `block`.

    A matching rule sets the verdict. Otherwise the verdict is `block` if the score exceeds 0.5. A
    URL that is null or lacks `://` has no words, so it gets the majority class of the training
    data. Out-of-vocabulary words do not affect the score. Duplicate rows are preserved.
    """
    token_words = segmentations.selectExpr("name", "explode(words) as word")
    token_scores = summarize(
        lookup(token_words, model.evidence, ["word"]), ["name"], odds="sum(evidence)"
    )
    addresses = materialize(
        _with_address(pages, url_col).select(*_ADDRESS_COLUMNS).distinct(), "addresses"
    )
    join_key = F.md5(F.to_json(F.struct(*_ADDRESS_COLUMNS))).alias("key")
    tokens = addresses.select(
        join_key, F.posexplode(_extract_url_tokens()).alias("position", "name")
    )
    address_scores = summarize(
        lookup(tokens, segmentations.join(token_scores, "name"), ["name"], "inner"),
        ["key"],
        words="flatten(sort_array(collect_list((position, words))).words)",
        # Sum as decimals so that the result doesn't depend on row order.
        odds="double(sum(cast(odds as decimal(20, 12))))",
    )
    address_rules = addresses.join(
        _match_rules(addresses, rules), _ADDRESS_COLUMNS, "left"
    )
    log_odds = F.lit(model.prior) + F.coalesce("odds", F.lit(0.0))
    classified_df = (
        address_rules.select("*", join_key)
        .join(address_scores, "key", "left")
        .select(
            *_ADDRESS_COLUMNS,
            "rule",
            F.coalesce("verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
                "verdict"
            ),
            F.coalesce("words", F.array()).alias("words"),
            ((1 + F.tanh(log_odds / 2)) / 2).alias("block_score"),
        )
    )
    return _join_on_address(_with_address(pages, url_col), classified_df)


def _with_address(pages: DataFrame, url_col: str) -> DataFrame:
    return pages.withColumns(host_and_path(F.col(url_col)))


def _extract_url_tokens() -> Column:
    decoded = F.coalesce(F.try_url_decode("path"), "path")
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "host", decoded)), F.lit(r"\p{L}+"), 0
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each address that has a match.

    Rules are matched with equi-joins, which avoids comparing every address with every rule.
    """
    domain_expr = "substring_index(rule, '/', 1)"
    rules = rules.dropna(subset=["rule", "verdict"]).selectExpr(
        "rule",
        "verdict",
        f"lower({domain_expr}) as domain",
        f"substr(rule, length({domain_expr}) + 1) as prefix",
    )
    [max_labels] = rules.selectExpr("nvl(max(size(split(domain, '[.]'))), 1)").first()
    suffixes_expr = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    host_suffixes = addresses.selectExpr(
        "*", f"explode(array_distinct({suffixes_expr})) as domain"
    )
    prefix_lengths = summarize(rules, ["domain"], lengths="collect_set(length(prefix))")
    prefixes = lookup(host_suffixes, prefix_lengths, ["domain"], "inner").selectExpr(
        *_ADDRESS_COLUMNS,
        "domain",
        "explode(transform(lengths, n -> left(path, n))) as prefix",
    )
    matches = lookup(prefixes, rules, ["domain", "prefix"], "inner")
    best = summarize(
        matches,
        _ADDRESS_COLUMNS,
        best="max((length(rule), length(domain), verdict, rule))",
    )
    return best.select(*_ADDRESS_COLUMNS, "best.rule", "best.verdict")


def _join_on_address(pages: DataFrame, address_df: DataFrame) -> DataFrame:
    """Left join `address_df` on host and path. Its other columns replace any of the same name."""
    value_cols = address_df.drop(*_ADDRESS_COLUMNS).columns
    key_col = unique_column_name(pages, "address")
    keyed_df = address_df.select(
        F.struct(*_ADDRESS_COLUMNS).alias(key_col), *value_cols
    )
    return (
        pages.drop(*value_cols)
        .join(keyed_df, F.struct(*_ADDRESS_COLUMNS) == F.col(key_col), "left")
        .drop(key_col)
    )

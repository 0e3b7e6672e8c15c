"""URL filtering with rules and a character language model likelihood ratio, using only DataFrame operations.

URLs that match a rule take its verdict and serve as labeled data for two variable-order Markov models, one for allowed
and one for blocked URLs. Unmatched URLs are classified by their per-character log-likelihood ratio, calibrated on a
held-out fold of labeled URLs. The models are stored as tables and trained on every labeled URL outside that fold.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    translate,
    var_pop,
    when,
    xxhash64,
)

from sensorlake.llm.frames import (
    Materializer,
    broadcast_if_small,
    deduplicate_by_id,
    scratch_tables,
)
from sensorlake.session import checkpointed

VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-4


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A few rules, written like "example.com/en/", as the table that `filter_urls` takes."""
    allow_df, block_df = (
        spark.range(0, 1, 1, 1).select(
            explode(lit(list(rules)).cast("array<string>")).alias("rule")
        )
        for rules in (allow, block)
    )
    rules = allow_df.withColumn("verdict", lit("allow")).union(
        block_df.withColumn("verdict", lit("block"))
    )
    path = regexp_extract("rule", "(?s)/.*", 0)
    return rules.select(
        substring_index("rule", "/", 1).alias("host"), path.alias("path"), "verdict"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_order: int = 4,
    min_context_count: int = 2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `probability`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix.
    The longest match wins; ties go to the longer host, then to "block". Rules containing a null are ignored.

    The models predict each character from up to `max_order` preceding characters with Witten-Bell smoothing, skipping
    contexts seen fewer than `min_context_count` times. `score` is the per-character log-likelihood ratio of blocked to
    allowed. An unmatched URL is blocked if its calibrated `probability` is at least `block_threshold`. If either
    verdict lacks training or calibration examples, the probability is null and unmatched URLs are allowed.

    A null URL, or one without "://", has an empty host and path. Long URLs are not truncated for scoring. Rows are
    deduplicated by `page_id`, rows with a null `page_id` are dropped, and extra columns are ignored. Empty input
    returns no rows.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = deduplicate_by_id(pages, "page_id").select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    with scratch_tables(pages.sparkSession, "urls") as materialize:
        urls = _with_matching_rule(materialize(parsed), rules, materialize)
        urls = materialize(
            urls.withColumn(
                "held_out", pmod(xxhash64("host", "path"), lit(_NUM_FOLDS)) == 0
            )
        )
        padded = concat(lit(_START * max_order), "host", "path", lit(_END))
        ngram_array = regexp_extract_all(
            padded, lit(f"(?s)(?=(.{{{max_order + 1}}})).")
        )
        ngrams = urls.select(
            "page_id", "ruling", "held_out", explode_outer(ngram_array).alias("gram")
        )

        log_ratios = broadcast_if_small(
            _compute_log_ratios(ngrams, max_order, min_context_count, materialize)
        )
        scores = (
            ngrams.join(log_ratios, "gram")
            .groupBy("page_id")
            .agg(F.round(avg("ratio"), 9).alias("score"))
        )
        scored = checkpointed(urls.join(scores, "page_id"))
    predicted = when(col("probability") >= block_threshold, "block").otherwise("allow")
    return scored.withColumn("probability", _calibrate_score(scored)).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("ruling", predicted).alias("verdict"),
        "score",
        "probability",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add the best matching `rule` and its verdict as `ruling`. Rules are joined on each domain suffix of the host."""
    rules = rules.filter(col("verdict").isin(*VERDICTS)).dropna(subset=["host", "path"])
    rules = materialize(
        rules.select(
            _ascii_lower(col("host")).alias("domain"),
            col("path").alias("start"),
            "verdict",
        )
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = urls.withColumn("depth", explode(depths))
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -depth)"))
    rule = concat("domain", "start")
    priority = struct(
        length(rule),
        length("domain"),
        col("verdict").alias("ruling"),
        rule.alias("rule"),
    )
    best_matches = (
        domains.join(broadcast_if_small(rules), "domain")
        .filter(startswith("path", "start"))
        .groupBy("page_id")
        .agg(F.max(priority).alias("winner"))
    )
    return urls.join(
        best_matches.select("page_id", "winner.rule", "winner.ruling"),
        "page_id",
        "left",
    )


def _compute_log_ratios(
    ngrams: DataFrame, max_order: int, min_context_count: int, materialize: Materializer
) -> DataFrame:
    """Compute the block-to-allow log probability `ratio` of the last character of each distinct `gram`.

    Windows and joins group n-grams that differ in one character, so group size is bounded by the alphabet size.
    """
    count_aggs = (
        count_if(~col("held_out") & (col("ruling") == verdict)).alias(verdict)
        for verdict in VERDICTS
    )
    counts = (
        ngrams.groupBy("gram")
        .agg(*count_aggs)
        .withColumn("order", explode(sequence(lit(0), lit(max_order))))
        .groupBy("order", right("gram", col("order") + 1).alias("gram"))
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    by_context = Window.partitionBy(left("gram", "order"))
    for verdict in VERDICTS:
        total = F.sum(verdict).over(by_context)
        num_distinct = count_if(col(verdict) > 0).over(by_context)
        is_frequent = total >= max(min_context_count, 1)
        counts = counts.withColumns(
            {
                f"{verdict}_own": when(
                    is_frequent, col(verdict) / (total + num_distinct)
                ).otherwise(0.0),
                f"{verdict}_escape": when(
                    is_frequent, num_distinct / (total + num_distinct)
                ).otherwise(1.0),
            }
        )
    counts = materialize(counts.drop(*VERDICTS))

    interpolated = [
        expr(f"{verdict}_own + {verdict}_escape * {verdict} AS {verdict}")
        for verdict in VERDICTS
    ]
    probabilities = counts.filter("order = 0").withColumns(
        dict.fromkeys(VERDICTS, lit(_UNSEEN_CHAR_PROBABILITY))
    )
    for order in range(1, max_order + 1):
        lower_order = probabilities.select(col("gram").alias("tail"), *interpolated)
        higher_order = counts.filter(col("order") == order).withColumn(
            "tail", substr("gram", lit(2))
        )
        probabilities = higher_order.join(lower_order, "tail")
    return materialize(
        probabilities.select("gram", *interpolated).selectExpr(
            "gram", "ln(block / allow) AS ratio"
        )
    )


def _calibrate_score(scored: DataFrame) -> Column:
    """Return the probability of "block" given `score`, from two equal-variance Gaussians fitted to held-out scores."""
    held_out_score = when(col("held_out"), col("score"))
    class_stats = (
        scored.filter("ruling IS NOT NULL")
        .groupBy("ruling")
        .agg(
            count_if(~col("held_out")).alias("trained"),
            count(held_out_score).alias("size"),
            avg(held_out_score).alias("mean"),
            var_pop(held_out_score).alias("variance"),
        )
        .filter("trained > 0 AND size > 0")
        .collect()
    )
    if len(class_stats) < len(VERDICTS):
        return lit(None).cast("double")
    allowed, blocked = sorted(class_stats)
    variance = (allowed.size * allowed.variance + blocked.size * blocked.variance) / (
        allowed.size + blocked.size
    )
    slope = max(blocked.mean - allowed.mean, 0.0) / max(variance, _MIN_VARIANCE)
    log_odds = (col("score") - (allowed.mean + blocked.mean) / 2) * slope + math.log(
        blocked.size / allowed.size
    )
    return F.round(1 / (1 + exp(-log_odds)), 6)

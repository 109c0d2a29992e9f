"""Filtering URLs by rules and a ratio of character language models, with built-in functions only.

Rules decide the URLs they fit. Those URLs also train two variable-order Markov models, one of
allowed and one of blocked addresses, whose difference in log-likelihood decides the rest.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from daybook.functions.rows import to_struct
from daybook.llm.frames import (
    ascii_lower,
    fingerprint,
    join_lookup,
    pack,
    clean_text_column,
    unpack,
)
from daybook.llm.training import Calibration, fit_calibration
from daybook.sources.workspace import freeze

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 100
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    *,
    max_order: int = 4,
    min_context_count: int = 3,
    block_above: float = 0.5,
    hide_rules: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    Of the rules that fit, the longest wins; at equal length the one with the longer host, then a
    block. ``log_ratio`` is the log-likelihood per character under the model of blocked URLs less
    that under the model of allowed ones. The models use contexts of up to ``max_order`` characters
    that were seen ``min_context_count`` times, with Witten-Bell smoothing. Four in five of the
    distinct ruled URLs are counted into them, and the fifth calibrates the ratio. A URL that no
    rule fits is blocked if its probability exceeds ``block_above``.

    Rules on whole top-level domains or languages would teach the models little but their own text.
    With ``hide_rules``, the models see neither top-level domains, nor any part of a host that a
    rule names, nor paths as far down as the rules go. The fifth is then one of the hosts, so that
    probabilities hold for hosts that the models have never seen.

    A URL that is null or lacks ``://`` has an empty host and path. A URL without a host has no
    probability and is allowed, and so is every unruled one unless both verdicts have examples to
    calibrate on. Repeated rows are each judged but learned from once. An empty table stays empty.
    """
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")
    address = col("url")
    parsed = (
        pack(pages, url=clean_text_column(url))
        .withColumn("host", ascii_lower(regexp_extract(address, _HOST_AND_PATH, 1)))
        .withColumn("path", regexp_extract(address, _HOST_AND_PATH, 2))
        .withColumn("ruling", _best_matching_rule(rules))
        .withColumn(
            "shape",
            _normalise_url(
                _strip_rule_features(address, rules) if hide_rules else address
            ),
        )
        .withColumn("key", fingerprint("shape"))
    )
    shapes = freeze(_count_url_patterns(parsed, "host" if hide_rules else "url"))
    ratios = freeze(_compute_log_ratios(shapes, max_order, min_context_count))
    calibration = _calibrate(ratios)

    probability = lit(None).cast("double")
    if calibration:
        probability = when(col("host") != "", calibration.of_column(col("log_ratio")))
    by_model = when(probability > block_above, BLOCK).otherwise(ALLOW)
    return unpack(
        join_lookup(
            parsed, ratios.select("key", "log_ratio"), ["key"], "left", _row_salt(pages)
        ),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        log_ratio=col("log_ratio"),
        block_probability=probability,
        verdict=coalesce("ruling.verdict", by_model),
    )


def _row_salt(pages: DataFrame) -> Column:
    """What tells rows of one shape apart: their URL and any whole-number columns, such as ids."""
    numbers = [name for name, kind in pages.dtypes if kind in ("int", "bigint")]
    return xxhash64("url", *[col("row")[name] for name in numbers])


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """The winning ``rule`` and its ``verdict``, or null."""

    def if_it_fits(rule: Rule) -> Column:
        host = col("host")
        domain = ascii_lower(lit(rule.host))
        on_host = (host == domain) | host.endswith(concat(lit("."), domain))
        ruling = to_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict))
        return when(on_host & col("path").startswith(rule.path), ruling)

    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    no_ruling = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(if_it_fits, ranked), no_ruling)


def _strip_rule_features(url: Column, rules: Sequence[Rule]) -> Column:
    """The URL less what rules look at. Unruled ones lose the same parts, so as not to stand out."""
    named = [label for rule in rules for label in rule.host.lower().split(".")]
    labels = split(regexp_replace("host", r"\.[^.]*\z", ""), r"\.")
    host = array_join(F.filter(labels, lambda label: ~label.isin(named)), ".")
    depth = max((len(re.findall("[^/]+", rule.path)) for rule in rules), default=0)
    rest = regexp_extract(url, f"(?s)://[^/?#]*(?:/[^/?#]*){{0,{depth}}}(.*)", 1)
    return concat(host, rest)


def _normalise_url(url: Column) -> Column:
    """What the models read: the URL in lower case, without its scheme, every digit a zero."""
    bare = regexp_replace(ascii_lower(url), "^[a-z]+://", "")
    return translate(bare, "123456789" + _START + _END, "000000000  ")


def _count_url_patterns(parsed: DataFrame, spared_by: str) -> DataFrame:
    """Per shape, its distinct URLs of each verdict: those to learn from, and the ``spare`` ones."""
    hashes = [xxhash64("url").alias("url"), xxhash64(spared_by).alias("draw")]
    urls = parsed.select("key", "shape", "ruling.verdict", *hashes)
    is_spare = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0
    counts = [
        count_if((col("verdict") == verdict) & (is_spare == spare)).alias(
            prefix + verdict
        )
        for prefix, spare in (("", False), ("spare_", True))
        for verdict in VERDICTS
    ]
    return urls.distinct().groupBy("key", "shape").agg(*counts)


def _compute_log_ratios(
    shapes: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Per shape, the mean over its characters of their log-likelihood ratio."""
    padded = concat(lit(_START * max_order), "shape", lit(_END))
    overlapping = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    grams = shapes.withColumn("gram", explode(overlapping)).drop("shape")
    counts = freeze(grams.groupBy("gram").agg(*[F.sum(v).alias(v) for v in VERDICTS]))
    ratios = freeze(_compute_ngram_log_ratios(counts, max_order, min_context_count))
    # Decimal sums do not depend on the order of the rows.
    mean = F.sum(col("log_ratio").cast("decimal(8,5)")).cast("double") / count("*")
    return (
        join_lookup(grams, ratios, ["gram"], "inner", "key")
        .groupBy("key", *[f"spare_{verdict}" for verdict in VERDICTS])
        .agg(mean.alias("log_ratio"))
    )


def _compute_ngram_log_ratios(
    counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """For each distinct gram, the log ratio of the two probabilities of its last character."""
    order = col("order")
    steps = (
        counts.withColumn("order", explode(sequence(lit(0), lit(max_order))))
        .withColumn("ending", right("gram", order + 1))
        .withColumn("context", left("ending", order))
    )
    endings = freeze(
        steps.groupBy("context", "ending").agg(
            *[F.sum(v).alias(f"seen_{v}") for v in VERDICTS]
        )
    )
    contexts = freeze(
        endings.groupBy("context").agg(
            *[F.sum(f"seen_{v}").alias(f"total_{v}") for v in VERDICTS],
            *[count_if(col(f"seen_{v}") > 0).alias(f"kinds_{v}") for v in VERDICTS],
        )
    )
    steps = join_lookup(steps, endings.drop("context"), ["ending"], "inner", "gram")
    steps = join_lookup(steps, contexts, ["context"], "inner", "gram")

    def probability(verdict: str) -> Column:
        def interpolate(shorter: Column, step: Column) -> Column:
            seen, total, kinds = (
                step[f"{name}_{verdict}"] for name in ("seen", "total", "kinds")
            )
            smoothed = (seen + kinds * shorter) / (total + kinds)
            return when(total >= max(min_context_count, 1), smoothed).otherwise(shorter)

        return aggregate("steps", lit(1 / _ALPHABET_SIZE), interpolate)

    figures = [f"{name}_{v}" for name in ("seen", "total", "kinds") for v in VERDICTS]
    one_per_order = sort_array(collect_list(struct("order", *figures)))
    return (
        steps.groupBy("gram")
        .agg(one_per_order.alias("steps"))
        .select("gram", log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio"))
    )


def _calibrate(ratios: DataFrame) -> Calibration | None:
    """Fit the curve on a histogram of all spare URLs. Its bins are 0.01 nats wide, hence few."""
    histogram = (
        ratios.groupBy(F.round("log_ratio", 2))
        .agg(*[F.sum(f"spare_{verdict}") for verdict in VERDICTS])
        .collect()
    )
    scored = [
        (ratio, label, n) for ratio, *ns in histogram for label, n in enumerate(ns) if n
    ]
    return (
        fit_calibration(scored) if {label for _, label, _ in scored} == {0, 1} else None
    )

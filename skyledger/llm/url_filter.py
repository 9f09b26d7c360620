"""Allowing or blocking URLs by explicit rules, and otherwise by the record of their path template.

The paths of each host form a tree. Segments that vary, by their shape or because hardly any URL
shares them, become wildcards. Sibling branches whose labels cannot be told apart are merged. A
template of the resulting tree is rejected if its smoothed share of bad labels is high enough.

Only built-in functions are used. URLs are counted per path before the tree is built, and all its
levels are handled in one pass, so neither a large host nor a deep path needs special care.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql_text import double_sql
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint

# Parts of a path that vary by their very shape, in the order in which they are replaced.
VARIABLE_PATTERNS = {
    "{uuid}": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "{hex}": r"(?<!\p{Alnum})\p{XDigit}{16,}+(?!\p{Alnum})",
    "{n}": r"[0-9]+",
}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEAF_KEYS = ["host", "shape"]
_COUNT_AGGREGATES = {name: f"sum({name})" for name in ("n_urls", "n_labelled", "n_bad")}


@dataclass(frozen=True)
class Rule:
    """Gives its ``verdict`` to a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A segment that fewer than ``min_support`` URLs have at its depth is variable. Siblings merge if
    their share of bad labels is within ``max_z`` standard errors of the others'. Every template
    starts with ``prior_labels`` imagined labels, of which ``prior_purity`` are bad.
    """

    min_support: int = 3
    max_z: float = 1.96
    prior_labels: float = 2.0
    prior_purity: float = 0.25
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Each ``page_id`` with its ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    The longest fitting rule decides; of equally long ones, that with the longer host, then the
    first. Other pages are blocked if the ``purity`` of their template reaches the limit. Labels
    come from ``is_bad``, and from the rules' verdicts where that is null or not given.

    A null URL, or one without ``://``, has an empty host and path. Ids may be null or repeated, and
    a repeated row counts again. Other columns are ignored.
    """
    label = F.lit(None) if is_bad is None else is_bad
    url = F.coalesce(pages["url"], F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    split = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        label.cast("boolean").alias("label"),
    )
    urls = checkpoint(
        split.withColumns(
            {"fit": _best_matching_rule(rules), "shape": _normalise_path(F.col("path"))}
        )
    )

    bad = "coalesce(label, fit.verdict = 'block')"
    leaves = aggregate(
        urls,
        _LEAF_KEYS,
        n_urls="count(*)",
        n_labelled=f"count({bad})",
        n_bad=f"count_if({bad})",
    ).withColumn("segments", F.split("shape", "/"))
    leaves = _replace_with_wildcards(
        leaves, "depth", lambda branches: _filter_rare_branches(branches, settings)
    )
    leaves = _replace_with_wildcards(
        leaves,
        "slice(segments, 1, depth)",
        lambda branches: _filter_similar_branches(branches, settings),
    )

    judged = lookup_join(
        urls, _score_templates(leaves, settings), _LEAF_KEYS, rows_per_key="n_urls"
    )
    by_template = F.when(F.col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", by_template).alias("verdict")
    return judged.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """The name and verdict of the rule that decides, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    fits = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _normalise_path(path: Column) -> Column:
    for wildcard, pattern in VARIABLE_PATTERNS.items():
        path = F.regexp_replace(path, pattern, wildcard)
    return path


def _replace_with_wildcards(
    leaves: DataFrame, place: str, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Put ``*`` for the segments of the chosen branches.

    A branch is one segment at one ``place`` of a host; those at the same place are siblings.
    """
    leaves = checkpoint(leaves)
    steps = leaves.selectExpr(
        "*", "posexplode(segments) AS (depth, segment)"
    ).selectExpr(
        "xxhash64(host, shape) AS leaf",
        f"xxhash64(host, depth, {place}) AS parent",
        "host",
        "depth",
        "segment",
        *_COUNT_AGGREGATES,
    )
    # The empty segments, before the first slash and after a last one, are structure and stay.
    steps = steps.filter("segment != ''")
    branch = ["parent", "segment"]
    chosen = choose(aggregate(steps, branch, n_leaves="count(*)", **_COUNT_AGGREGATES))
    starred = lookup_join(
        steps,
        chosen.select(*branch, "n_leaves"),
        branch,
        "inner",
        rows_per_key="n_leaves",
    )
    depths = aggregate(starred, ["host", "leaf"], starred="collect_list(depth)")
    keyed = leaves.withColumn("leaf", F.xxhash64(*_LEAF_KEYS))
    rewritten = F.expr(
        "transform(segments, (it, at) -> if(array_contains(starred, at), '*', it))"
    )
    joined = keyed.join(depths, ["host", "leaf"], "left")
    return joined.withColumn("segments", rewritten).select(*leaves.columns)


def _filter_rare_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    return branches.filter(F.col("n_urls") < settings.min_support)


def _filter_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """The labelled branches that a two-proportion test cannot tell from their labelled siblings."""
    labelled = checkpoint(branches.filter("n_labelled > 0"))
    families = aggregate(
        labelled,
        ["parent"],
        n_siblings="count(*)",
        n_pooled="sum(n_labelled)",
        rate="sum(n_bad) / sum(n_labelled)",
    )
    compared = lookup_join(
        labelled,
        families.filter("n_siblings > 1"),
        ["parent"],
        "inner",
        rows_per_key="n_siblings",
    )
    variance = "n_labelled * rate * (1 - rate) * (1 - n_labelled / n_pooled)"
    return compared.filter(
        f"abs(n_bad - n_labelled * rate) <= {double_sql(settings.max_z)} * sqrt({variance})"
    )


def _score_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Each leaf's template, and the smoothed share of bad labels among all leaves of that."""
    named = checkpoint(leaves.withColumn("template", F.array_join("segments", "/")))
    prior_bad = double_sql(settings.prior_labels * settings.prior_purity)
    purity = f"(sum(n_bad) + {prior_bad}) / (sum(n_labelled) + {double_sql(settings.prior_labels)})"
    templates = aggregate(
        named, ["host", "template"], n_leaves="count(*)", purity=purity
    )
    joined = lookup_join(
        named, templates, ["host", "template"], rows_per_key="n_leaves"
    )
    return joined.select(*_LEAF_KEYS, "n_urls", "template", "purity")

"""URL filtering: a curated list of rules, and association rules mined from labelled URLs for the rest.

FP-growth finds combinations of URL tokens that come with a label.  Combinations that are frequent and
reliable enough become rules.  A URL is matched through an index from token to rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.sql import ascii_lower
from glyphkit.session import ensure_checkpoint_dir, ship_package

ALLOW, BLOCK = "allow", "block"
#: Share of the URLs that a combination of tokens has to occur in.
LEAST_SUPPORT = 0.01


@dataclass(frozen=True)
class SiteRule:
    """Decides all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class TokenRule:
    """URLs with all ``tokens`` have the label ``verdict`` in a share ``confidence`` of cases."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case, and the path from
    there up to ``?``, ``#`` or end.  Both are empty for null and for URLs without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def site_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> tuple[Column, Column]:
    """The text and verdict of the longest of ``rules`` that fits, else null."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its top-level domain, registered domain and full host, each label before the
    registered domain, the first two parts of its path by place and every part wherever it stands, with digits
    as one sign, and the kind of file."""
    labels = F.split(host, r"\.")
    parts = F.transform(F.filter(F.split(path, "/"), lambda p: p != ""), lambda p: F.regexp_replace(p, "[0-9]+", "0"))
    last = F.when(F.size(parts) > 0, F.element_at(parts, -1))
    named = {"tld": F.element_at(labels, -1), "domain": F.substring_index(host, ".", -2), "host": host,
             "first": F.get(parts, F.lit(0)), "second": F.get(parts, F.lit(1)),
             "file": F.nullif(F.regexp_extract(last, r"\.([A-Za-z0-9]+)$", 1), F.lit(""))}
    tokens = F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), value) for name, value in named.items())))
    below = F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0)))
    return F.array_distinct(F.concat(tokens, F.transform(below, lambda label: F.concat(F.lit("label="), label)),
                                     F.transform(parts, lambda part: F.concat(F.lit("part="), part))))


def stand_ins(labelled: DataFrame, least_support: float = LEAST_SUPPORT) -> dict[str, str]:
    """For tokens in a share ``least_support`` of ``labelled`` (``tokens``) that only occur together, the one
    that stands for all of them.  Mining the others too would double the combinations with each."""
    codes = [F.shiftright(F.xxhash64("tokens", F.lit(k)), 33).alias(f"code{k}") for k in range(2)]
    found = labelled.select(*codes, F.explode("tokens").alias("token")).groupBy("token") \
        .agg(F.count("token").alias("n"), F.sum("code0").alias("code0"), F.sum("code1").alias("code1"))
    groups = defaultdict(list)
    for r in found.where(F.col("n") >= least_support * labelled.count()).collect():
        groups[r.n, r.code0, r.code1].append(r.token)
    return {token: min(group) for group in groups.values() for token in group if token != min(group)}


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = 0.8) -> list[TokenRule]:
    """Rules from ``labelled`` (``tokens``, ``verdict``), most reliable first.

    A combination has to occur with a verdict in a share ``least_support`` of the URLs, and that verdict in
    a share ``least_confidence`` of the URLs with the combination.  URLs without a verdict count against
    both verdicts, so a rule needs more than a few labelled cases in an unlabelled site.  A rule is dropped
    if part of its tokens predict the same verdict at least as well.  Only rules that no rule with one token
    less makes needless reach the driver.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    verdict = F.array_compact(F.array(F.concat(F.lit("verdict="), "verdict")))
    baskets = labelled.select(F.concat("tokens", verdict).alias("items"))
    if baskets.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.select(F.array_sort("antecedent").alias("tokens"), F.col("consequent")[0].alias("verdict"), "confidence") \
        .where(F.col("verdict").startswith("verdict=")).checkpoint()
    parts = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    simpler = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("enough"))
    needless = rules.withColumn("part", F.explode(parts)).join(simpler, ["part", "verdict"]).where("enough >= confidence")
    found: dict[frozenset, TokenRule] = {}
    for r in sorted(rules.join(needless, ["tokens", "verdict"], "left_anti").collect(), key=lambda r: (len(r.tokens), r.tokens)):
        rule = TokenRule(tuple(r.tokens), r.verdict.removeprefix("verdict="), r.confidence)
        items = frozenset([*r.tokens, r.verdict])
        if not any(o.verdict == rule.verdict and o.confidence >= rule.confidence and part < items for part, o in found.items()):
            found[items] = rule
    return sorted(found.values(), key=lambda r: (-r.confidence, -len(r.tokens), r.tokens))


def matcher(rules: list[TokenRule]) -> Callable[[list[str]], TokenRule | None]:
    """Finds the first of ``rules`` whose tokens a URL has all of.  Each rule is listed under one of its
    tokens, the one that the fewest rules share, so a URL meets only rules that it has a token of."""
    shared = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            shared[token] += 1
    index = defaultdict(list)
    for place, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (shared[t], t))].append((place, frozenset(rule.tokens)))

    def first(tokens: list[str]) -> TokenRule | None:
        own = set(tokens)
        fits = [place for token in own for place, needed in index.get(token, ()) if needed <= own]
        return rules[min(fits)] if fits else None

    return first


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, labelled: DataFrame | None = None,
               otherwise: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict, token_rule)`` for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting site rule decides.  For other URLs the most reliable fitting token rule does, and
    ``otherwise`` stands where none fits, as for null and malformed URLs.  Token rules are mined from
    ``labelled`` (``url``, ``verdict``); without it, from the pages that the site rules decide.
    """
    ship_package(pages.sparkSession)

    def parsed(table: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return table.select(*columns, host.alias("host"), path.alias("path"))

    rule, decided = site_rule(F.col("host"), F.col("path"), rules)
    tokens = url_tokens(F.col("host"), F.col("path"))
    known = parsed(pages).withColumn("verdict", decided) if labelled is None else parsed(labelled, "verdict")
    known = known.select(tokens.alias("tokens"), "verdict")
    same = stand_ins(known)
    first = matcher(mine_rules(known.withColumn("tokens", F.array_except("tokens", F.lit(list(same)).cast("array<string>")))))

    @F.pandas_udf("verdict string, tokens string")
    def mined(tokens: pd.Series) -> pd.DataFrame:
        fits = [first([same.get(token, token) for token in t]) for t in tokens]
        return pd.DataFrame({"verdict": [f and f.verdict for f in fits],
                             "tokens": [f and " ".join(f.tokens) for f in fits]}, dtype=object)

    judged = parsed(pages, "page_id").withColumn("mined", mined(tokens))
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(decided, "mined.verdict", F.lit(otherwise)).alias("verdict"),
                         F.when(decided.isNull(), F.col("mined.tokens")).alias("token_rule"))

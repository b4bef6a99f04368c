"""Secrets in texts: regular expressions behind an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query: the sets of trigrams of which one has to occur in full.
The trigrams that the rules ask for are posted by document, postings are intersected, and only the texts
that remain are searched with the pattern.  Rules without such trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphkit.llm.sql import bitmap, in_bitmap, let, text_of
from glyphkit.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key in PEM runs from its first line through its END line, whatever stands between but another key.
#: Where END is missing, as in texts cut off, it runs through the base64 lines that follow: lines of 32 letters
#: or more, then a shorter one that ends its line or string or is padded.  Line ends may be escaped, lines quoted.
PEM_BEGIN = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
PEM_END = r"(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END [A-Z ]{0,40}PRIVATE KEY-{0,5}"
_BREAK, _QUOTE, _BASE64 = r"(?:\r?\n|(?:\\r)?\\n)", r"[\x20\t\"'>+*#,]*+", "[A-Za-z0-9+/]"
_FIELDS = rf"(?:{_QUOTE}{_BREAK}{_QUOTE}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
_LONG = rf"(?:(?:{_QUOTE}{_BREAK})*+{_QUOTE}{_BASE64}{{32,}}+={{0,2}}+)"
_SHORT = rf"{_QUOTE}{_BASE64}++(?:={{1,2}}+(?!\w)|(?=[\"']|{_QUOTE}(?:{_BREAK}|$)))"
PEM_CUT_OFF = rf"{_FIELDS}(?:{_LONG}++(?:{_QUOTE}{_BREAK}?{_SHORT})?|{_QUOTE}{_BREAK}{_SHORT})?"

BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    Rule("private_key", f"{PEM_BEGIN}(?:{PEM_END}|{PEM_CUT_OFF})"),
    Rule("hub_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Alternatives of a pattern beyond which it counts as one without mandatory trigrams.
MOST_OPTIONS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams such that every match of ``pattern`` contains all of one set.  Empty if
    some match needs no trigram."""
    options = _follow(re._parser.parse(pattern), {("", frozenset())})
    sets = {grams | _grams(tail) for tail, grams in options}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def _grams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _follow(parts, options: set[tuple[str, frozenset]]) -> set[tuple[str, frozenset]]:
    """Each option is the literal text just read and the trigrams collected before it."""
    for op, value in parts:
        name = str(op)
        if name == "LITERAL":
            options = {(tail + chr(value).lower(), grams) for tail, grams in options}
        elif name == "SUBPATTERN":
            options = _follow(value[-1], options)
        elif name == "BRANCH":
            options = set().union(*(_follow(branch, options) for branch in value[1]))
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            options = options | _follow(value[2], options)
        else:
            if name == "MAX_REPEAT" and value[0] > 0:
                options = _follow(value[2], options)
            options = {("", grams | _grams(tail)) for tail, grams in options}
        if len(options) > MOST_OPTIONS:
            options = {("", frozenset())}
    return options


SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """``(start, rank, kind, end)`` of the rule's leftmost non-overlapping matches that are long enough;
    offsets in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(between.alias("gap"), whole.alias("match"),
                         (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole).alias("value"))
    none = F.array().cast(SPANS)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs`` (``doc_id``, ``text``): all matches of ``rules``, as
    ``(start, rank, kind, end)`` by start, then in the order of the rules.

    Null and empty texts have no spans; repeated rows get equal results.  ``keep`` names the columns of
    ``docs`` to return in place of ``doc_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    queries = {rank: trigram_query(rule.pattern) for rank, rule in enumerate(rules)}
    kept = F.struct(*[F.col(c) for c in keep or ["doc_id"]]).alias("kept")
    rows = docs.select(kept, F.xxhash64("doc_id", "text").alias("key"), text_of().alias("text"))

    def all_spans(text: Column, ranks: list[int], asked: Column | None = None) -> Column:
        none = F.array().cast(SPANS)
        found = [_spans(text, rules[k], k) for k in ranks]
        if asked is not None:
            found = [F.when(F.array_contains(asked, k), f).otherwise(none) for k, f in zip(ranks, found, strict=True)]
        return F.concat(none, *found)

    scanned = rows.withColumn("spans", all_spans(F.col("text"), [k for k, query in queries.items() if not query])) \
        .drop("text")
    indexed = [k for k, query in queries.items() if query]
    if indexed:
        texts = rows.select("key", "text")
        asked = _candidates(texts, queries).checkpoint()
        searched = texts.where(in_bitmap(bitmap(asked, F.col("key")), F.col("key"))).join(asked, "key") \
            .select("key", all_spans(F.col("text"), indexed, F.col("ranks")).alias("more")) \
            .where(F.size("more") > 0).dropDuplicates(["key"])
        scanned = scanned.join(searched, "key", "left") \
            .withColumn("spans", F.concat("spans", F.coalesce("more", F.array().cast(SPANS))))
    return scanned.select("kept.*", F.array_sort("spans").alias("spans"))


def _candidates(texts: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """``(key, ranks)``: the texts whose trigrams satisfy the query of some rule, and those rules."""
    wanted = sorted({gram for query in queries.values() for grams in query for gram in grams})
    grams = F.array(*map(F.lit, wanted))
    posted = let(F.lower("text"), lambda text: F.filter(grams, lambda gram: F.contains(text, gram)))
    postings = texts.select("key", F.explode(posted).alias("gram")).distinct()
    terms = [F.struct(F.lit(rank).alias("rank"), F.lit(option).alias("option"), F.lit(len(grams)).alias("size"), F.lit(gram).alias("gram"))
             for rank, query in queries.items() for option, grams in enumerate(query) for gram in sorted(grams)]
    asked = texts.sparkSession.range(1).select(F.inline(F.array(*terms)))
    return postings.join(F.broadcast(asked), "gram").groupBy("key", "rank", "option", "size").agg(F.count("gram").alias("n")) \
        .where("n = size").groupBy("key").agg(F.collect_set("rank").alias("ranks"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; overlapping secrets are
    replaced as one.  ``n_chars``, where there is such a column, follows the new text."""
    found = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("row")), rules, ["row"])
    text = F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    row = F.col("row").withField("text", masked)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(masked).cast("long"))
    return found.select(F.when(F.size("spans") > 0, row).otherwise(F.col("row")).alias("row")).select("row.*")

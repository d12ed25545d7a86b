"""Credentials in whole texts, found through a trigram index.

Each rule's regular expression gives a Boolean trigram query
(``trigrams.trigram_query``). The index holds a posting for every document and
trigram that some query asks for; a rule's regular expression then runs only over
documents whose postings satisfy its query. Rules without mandatory trigrams, such
as bare hexadecimal runs, scan every text.

Everything here is DataFrame functions. Spans are offsets in code points, end
exclusive, and leftmost and non-overlapping within a rule. Null and empty texts
have none; repeated rows and ids each get their own spans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.llm.tables import read_table, saved
from blendline.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """A kind of secret: matches count if ``group`` has ``least`` characters.

    Rules with ``whole`` match blocks in which other rules may match parts.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    whole: bool = False


#: Key assignments, cloud access keys and hexadecimal digests.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: What may stand between the lines of a key, also where it is quoted in code or mail.
BETWEEN = r"""(?:[\x20\t\r\n>#*"',+]|\\[nr])"""
#: From the BEGIN line to the END line. If that is missing, the key ends with its base64
#: lines, of which the last may be short; header fields may precede them.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:"
    r"(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|"
    rf"(?:{BETWEEN}*+(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash):[^\r\n]*+)*+"
    rf"(?:(?:{BETWEEN}*+[A-Za-z0-9+/=]{{24,}}+)++"
    rf"(?:{BETWEEN}++(?:[A-Za-z0-9+/]+={{1,2}}|[A-Za-z0-9+/]+(?=[\x20\t]*(?:[\r\n]|$))))?+"
    rf"(?:{BETWEEN}++=[A-Za-z0-9+/]{{4}})?+)?+)")
#: Publicly documented formats of service tokens and private keys.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY, whole=True),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[baprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_api_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES
REDACTED = "[REDACTED]"
#: Lengths are summed in blocks of 2**7 matches, so that long lists stay cheap.
BLOCK_BITS = 7


def build_index(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the trigrams that the rules ask for."""
    wanted = sorted({trigram for rule in rules for clause in trigram_query(rule.pattern)
                     for option in clause for trigram in option})
    low = documents.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(
        F.when(F.contains("low", F.lit(trigram)), F.lit(trigram)) for trigram in wanted)))
    return low.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents whose postings satisfy some rule's query, with those ``kinds``."""
    held = F.col("held")

    def satisfied(clauses) -> Column:
        every = lambda option: reduce(Column.__and__, (
            F.array_contains(held, trigram) for trigram in sorted(option)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(every, clause))
                                       for clause in clauses))

    kinds = [F.when(satisfied(clauses), F.lit(rule.kind)) for rule in rules
             if (clauses := trigram_query(rule.pattern))]
    return index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held")).select(
        "doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(kinds: Column, text: Column, rule: Rule) -> Column:
    """All matches of a rule, or null where its trigram query rules them out."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.when(F.array_contains(kinds, rule.kind), found) \
        if trigram_query(rule.pattern) else found


def accepted(match: Column, rule: Rule) -> Column:
    """Whether a matched text is long enough for its rule."""
    part = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return F.length(part) >= rule.least


def span_total(steps: Column) -> Column:
    return F.aggregate(steps, F.lit(0), lambda sum_, s: sum_ + s["gap"] + s["length"])


def spans(text: Column, found: Column, rule: Rule, order: int) -> Column:
    """Where a rule's matches lie, from their lengths and those of the gaps between."""
    gaps = F.slice(F.split(text, rule.pattern), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"),
        accepted(match, rule).alias("ok")))

    def place(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.shiftright(F.size(steps) - 1, BLOCK_BITS))
        blocks = F.transform(numbers, lambda b: span_total(
            F.slice(steps, F.shiftleft(b, BLOCK_BITS) + 1, F.lit(1 << BLOCK_BITS))))

        def span(blocks: Column, step: Column, i: Column) -> Column:
            block = F.shiftright(i, BLOCK_BITS)
            start = step["gap"] + F.aggregate(
                F.slice(blocks, F.lit(1), block), F.lit(0), lambda a, b: a + b) + span_total(
                F.slice(steps, F.shiftleft(block, BLOCK_BITS) + 1,
                        i.bitwiseAND((1 << BLOCK_BITS) - 1)))
            return F.when(step["ok"], F.struct(
                start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                (start + step["length"]).alias("end")))

        return bind(blocks, lambda sums: F.transform(steps, lambda s, i: span(sums, s, i)))

    return F.array_compact(bind(steps, place))


def with_kinds(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents as one struct column, with the kinds that the index leaves open."""
    index = saved(build_index(documents, rules), "secret-postings")
    wanted = candidates(index, rules).withColumnRenamed("doc_id", "its_id")
    packed = documents.select(F.struct(*(f"`{c}`" for c in documents.columns)).alias("document"))
    return packed.join(wanted, F.col("document.doc_id").eqNullSafe(F.col("its_id")), "left"
                       ).select("document", "kinds")


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: an array of (start, order, kind, end), by start and rule order."""
    text = F.coalesce("document.text", F.lit(""))

    def spans_of(order: int, rule: Rule) -> Column:
        return bind(matches(F.col("kinds"), text, rule), lambda found: F.when(
            F.size(found) > 0, spans(text, found, rule, order)))

    each = [spans_of(order, rule) for order, rule in enumerate(rules)]
    found = F.array_sort(F.flatten(F.array_compact(F.array(*each))))
    kept = [f"document.`{c}`" for c in documents.columns if c != "secrets"]
    return with_kinds(documents, rules).select(*kept, found.alias("secrets"))


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by a marker, rule after rule, whole blocks first."""
    def cleaner(rule: Rule) -> Callable[[Column], Column]:
        def clean(text: Column) -> Column:
            def join(found: Column) -> Column:
                parts = F.zip_with(F.split(text, rule.pattern), found, lambda gap, match: F.array(
                    gap, F.when(accepted(match, rule), F.lit(REDACTED)).otherwise(match)))
                return F.when(F.size(found) > 0, F.array_join(F.flatten(parts), "")
                              ).otherwise(text)

            return bind(matches(F.col("kinds"), text, rule), join)

        return clean

    text = F.col("document.text")
    for rule in sorted(rules, key=lambda rule: not rule.whole):
        text = bind(text, cleaner(rule))
    kept = [text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns]
    return with_kinds(documents, rules).select(*kept)


def spelled(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, a digest of
    their spans, and the spans of all kinds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found, base = F.col("secrets"), len(BASE_RULES)
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long")
              .alias(f"n_{rule.kind}") for rule in BASE_RULES]
    digest = F.sha2(spelled(F.filter(found, lambda s: s["order"] < base)), 256)
    return find_secrets(documents).select(
        "doc_id", *counts, digest.alias("base_sha256"), spelled(found).alias("spans"))

"""Finding secrets in text with a trigram index and Spark's own expressions.

For each rule, the trigrams that its matches cannot do without are derived from
its regular expression.  The index lists, for those trigrams, the documents that
hold them.  Intersecting the lists gives each rule its candidate documents, and
the regular expression runs on these alone.  A rule whose matches need no
trigram runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.trigram_query import trigram_clauses
from quarry.session import table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What may stand between the pieces of a key: white space and its escapes, quotes and quoting marks.
_BETWEEN = r"""(?:[\s"',>#*]|\\+[nrt])"""
#: A private key up to its end line.  Without one, up to the last of its base64 pieces: those of 16 characters and more, and
#: one shorter piece if it ends its line or holds a character that words do not.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-{1,4}[^-]++)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}++[A-Za-z-]+:\x20\S+)*+(?:{_BETWEEN}*+[A-Za-z0-9+/]{{16,}}+={{0,2}})*+"
    rf"(?:{_BETWEEN}*+(?:(?=[A-Za-z]*[0-9+/])[A-Za-z0-9+/]++={{0,2}}|[A-Za-z0-9+/]++(?:=|(?![^\r\n\\\"']))={{0,2}}))?+)"
)

#: Kinds in order of precedence.  Matches are leftmost and do not overlap within a kind.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # The same matches as runs of any length with those under 16 characters left out.
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_service", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches: code point offsets, end exclusive, in order.

    The lengths of the stretches between matches, and of the matches, add up to the offsets.
    """
    pattern = F.lit(rule.pattern)
    sizes = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda match, value: F.struct(F.length(match).alias("match"), F.length(value).alias("value")),
    )
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.zip_with(sizes, F.slice(gaps, 1, F.size(sizes)), lambda s, gap: F.struct(s["match"], s["value"], gap.alias("gap")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["match"]
        found = F.array(F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(step["value"] >= rule.least, F.concat(state["found"], found)).otherwise(state["found"]).alias("found")
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(steps, start, add, lambda state: state["found"])


def postings(docs: DataFrame, trigrams: list[str], text: str = "_text", key: str = "_key") -> DataFrame:
    """The index: ``(trigram, key)`` for every document and each of the ``trigrams`` in its lower-cased text."""
    lower = docs.select(key, F.lower(text).alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(key, F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, clauses: list[tuple[str, frozenset[str]]]) -> DataFrame:
    """``(key, rules)``: the rules that may match a document, as it is in all posting lists of one of their clauses."""
    wanted = index.sparkSession.createDataFrame(
        [(n, rule, len(clause), t) for n, (rule, clause) in enumerate(clauses) for t in sorted(clause)],
        "clause int, rule string, size int, trigram string",
    )
    met = index.join(F.broadcast(wanted), "trigram").groupBy("_key", "clause", "rule", "size").count()
    return met.where(F.col("count") == F.col("size")).groupBy("_key").agg(F.collect_set("rule").alias("_rules"))


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets``: kind, start and end of every secret in each whole text, by start and then by rule order.

    A null or empty text has none.  All columns and all rows stay, repeated ones included.
    """
    own = [c for c in docs.columns if c.lower() != "secrets"]
    # Equal keys of different documents would only add candidates, which the expression then turns down.
    keyed = docs.select(
        *[F.col(f"`{c}`") for c in own], F.coalesce(F.col(text), F.lit("")).alias("_text"),
        F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if c in own and not kind.startswith("map")]).alias("_key"),
    )
    clauses = [(r.kind, clause) for r in rules for clause in trigram_clauses(r.pattern)]
    scanned = {rule for rule, clause in clauses if not clause}
    indexed = [(rule, clause) for rule, clause in clauses if rule not in scanned]
    trigrams = sorted(set().union(*[clause for _, clause in indexed]))
    marked = keyed.join(candidates(postings(keyed, trigrams), indexed), "_key", "left") if trigrams else keyed.withColumn(
        "_rules", F.array().cast("array<string>")
    )
    none = F.array().cast(SPANS)
    found = []
    for rule in rules:
        may = F.col("_text").rlike(rule.pattern)
        if rule.kind not in scanned:
            may = F.coalesce(F.array_contains("_rules", rule.kind), F.lit(False)) & may
        found.append(F.when(may, spans(F.col("_text"), rule)).otherwise(none))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    placed = F.transform(F.concat(*found), lambda s: F.struct(s["start"], order[s["kind"]].alias("place"), s["end"], s["kind"]))
    tidy = F.transform(F.array_sort(placed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return marked.select(*[F.col(f"`{c}`") for c in own], tidy.alias("secrets"))


def redact(docs: DataFrame, text: str = "text", mark: str = "<secret>") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping secrets share one."""

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int"))
        longer = F.concat(state["out"], F.when(s["start"] >= state["at"], F.concat(kept, F.lit(mark))).otherwise(F.lit("")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), longer.alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"].cast("int") + 1, F.length(text)))

    own = {c: text if c == text else f"_own{i}" for i, c in enumerate(docs.columns)}
    found = find_secrets(docs.toDF(*own.values()), text)
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, add, rest)).otherwise(F.col(text))
    return found.select(*[(clean if c == text else F.col(made)).alias(c) for c, made in own.items()])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in RULES[:3]]

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(kind) for kind in base],
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )

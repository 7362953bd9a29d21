"""Search for secrets in texts by regular expressions, narrowed by an inverted index of trigrams."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STRINGS = 64
#: Matches of a text that are placed together; an aggregate's state is copied at every step.
SPAN_CHUNK = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    The pattern must mean the same to Python, which derives the trigrams, and to Java, which searches.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("web_login", r"https?://[^\s:/@]+:[^\s:/@]+@"),
)

Query = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """A Boolean query that every text with a match satisfies: one of the sets, with all its trigrams.

    Trigrams are in lower case.  The pattern is read as a sequence; neighbouring parts with
    few possible strings are multiplied out, and each such run asks for the trigrams of one
    of its strings.  Of all runs the one with the most telling sets is taken.  An empty
    query means that no trigram is mandatory, so that every text has to be searched.
    """
    runs: list[Query] = []

    def close(strings: set[str]) -> None:
        clauses = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in clauses:
            runs.append(frozenset(c for c in clauses if not any(d < c for d in clauses)))

    def exact(node) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        kind, value = node
        if kind is ops.LITERAL:
            return {chr(value)}
        if kind is ops.IN:
            letters: set[str] = set()
            for k, v in value:
                span = range(v, v + 1) if k is ops.LITERAL else range(v[0], v[1] + 1) if k is ops.RANGE else range(MOST_STRINGS + 1)
                if len(span) > MOST_STRINGS:
                    return None
                letters |= {chr(c) for c in span}
            return letters if len(letters) <= 8 else None
        if kind is ops.SUBPATTERN:
            return sequence(value[-1])
        if kind is ops.BRANCH:
            parts = [sequence(branch) for branch in value[1]]
            return None if any(p is None for p in parts) else set().union(*parts)
        if kind is ops.MAX_REPEAT and value[1] <= 2:
            inner = sequence(value[2])
            if inner is not None:
                out = {""} if value[0] == 0 else set()
                for n in range(max(value[0], 1), value[1] + 1):
                    out |= joined([inner] * n) or set()
                return out
        return None

    def joined(parts: list[set[str]]) -> set[str] | None:
        out = {""}
        for part in parts:
            out = {a + b for a in out for b in part}
            if len(out) > MOST_STRINGS:
                return None
        return out

    def sequence(nodes) -> set[str] | None:
        parts = [exact(n) for n in nodes]
        return None if any(p is None for p in parts) else joined(parts)

    open_ = {""}
    for node in parser.parse(pattern):
        strings = exact(node)
        longer = joined([open_, strings]) if strings is not None else None
        if longer is None:
            close(open_)
            longer = strings or {""}
        open_ = longer
    close(open_)
    return max(runs, key=lambda q: (min(map(len, q)), -len(q)), default=frozenset())


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of these trigrams: ``trigram`` and ``doc_id`` of every text that has it, in any case."""
    lower = docs.select("doc_id", F.lower("text").alias("text"))
    there = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("doc_id", F.explode(there).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``, the rules whose trigram query the document's postings satisfy."""
    clauses = [(r.kind, i, sorted(c)) for r in rules for i, c in enumerate(sorted(trigram_query(r.pattern), key=sorted))]
    rows = [(kind, i, t, 1 << at, (1 << len(c)) - 1) for kind, i, c in clauses for at, t in enumerate(c)]
    wanted = docs.sparkSession.createDataFrame(rows, "kind string, clause int, trigram string, bit bigint, all_bits bigint")
    found = postings(docs, sorted({r[2] for r in rows})).join(F.broadcast(wanted), "trigram")
    met = found.groupBy("doc_id", "kind", "clause", "all_bits").agg(F.bit_or("bit").alias("bits")).where("bits = all_bits")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """The leftmost matches of a rule, none overlapping, as an array of ``start`` and ``end``.

    Positions count code points from 0, the end is exclusive.  The text between the
    matches gives them: a match starts where the texts and matches before it end.  Runs of
    matches are placed by themselves first and then moved to where their run starts.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1), matches, judged)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["0"])
        end = begin + F.coalesce(F.length(piece["1"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(piece["2"]) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def runs(all_pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(SPAN_CHUNK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(all_pieces, first, SPAN_CHUNK), nothing, step))

    def moved(all_runs: Column) -> Column:
        starts = F.aggregate(all_runs, F.array(F.lit(0)), lambda found, run: F.concat(found, F.array(F.element_at(found, -1) + run["at"])))
        placed = F.zip_with(all_runs, F.slice(starts, 1, F.size(all_runs)), lambda run, start: F.transform(
            run["spans"], lambda s: F.struct((s["start"] + start).alias("start"), (s["end"] + start).alias("end"))))
        return F.flatten(placed)

    # A lambda's argument is computed once, however often the lambda reads it.
    return F.transform(F.transform(F.array(pieces), runs), moved)[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``start``, ``end`` and ``kind`` by start and order of the rules.

    Rules with mandatory trigrams are searched only in documents that the inverted index
    names; the others are searched in all.  A null text has no secrets.  Rows equal in
    ``doc_id`` share their candidates and are searched each; all columns are passed on.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    names = [c for c in docs.columns if c != "secrets"]
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("rest"))
    if indexed:
        named = candidates(docs, indexed).withColumnRenamed("doc_id", "named")
        rows = rows.join(named, F.col("doc_id").eqNullSafe(F.col("named")), "left")
    kind_type = "array<struct<start:int,place:int,end:int,kind:string>>"
    none = F.array().cast(kind_type)

    def marked(place: int, rule: Rule) -> Column:
        named = lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))
        search = F.rlike("text", F.lit(rule.pattern))
        if rule in indexed:
            search = F.array_contains("kinds", rule.kind) & search
        return F.when(search, F.transform(spans(F.col("text"), rule), named)).otherwise(none)

    found = [marked(place, rule) for place, rule in enumerate(rules)]
    ordered = F.array_sort(F.concat(*found))
    slim = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select(*[F.col(f"rest.`{c}`").alias(c) for c in names], slim.alias("secrets"))

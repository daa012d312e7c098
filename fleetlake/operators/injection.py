"""Finding rows whose text columns hold something that looks like injected SQL.

A value is a hit if it holds one of a few tokens and one of the patterns
matches it. All patterns are merged into one regular expression, all columns
are tested in one scan, and each hit becomes a row with its column's name.

Patterns use Java regex syntax. Word boundaries, ``\\s`` and ``\\w`` are
ASCII: ``\\b`` is rewritten into ASCII lookarounds because the JVM's own
``\\b`` also treats non-ASCII letters as word characters. Back-references
are rejected because merging patterns renumbers groups, and repeated groups
that could exhaust the stack on a long value are rejected or rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of which a value must hold at least one, unless a scan asks for the patterns alone.
SUSPICIOUS_TOKENS = ["'", ";", "--", "/*", "("]

DEFAULT_COLUMNS = ["vin", "manufacturer", "model"]

_W = "[A-Za-z0-9_]"
_ASCII_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
_ASCII_NON_BOUNDARY = f"(?:(?<={_W})(?={_W})|(?<!{_W})(?!{_W}))"
_BACKREF = re.compile(r"(?<!\\)(?:\\\\)*\\(?:[1-9]|k<)")


def ascii_pattern(pattern: str) -> str:
    """Rewrite ``\\b`` and ``\\B`` outside character classes into ASCII lookarounds."""
    if _BACKREF.search(pattern):
        raise ValueError(f"back-references are not supported in scan patterns: {pattern!r}")
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if not in_class and nxt == "b":
                out.append(_ASCII_BOUNDARY)
            elif not in_class and nxt == "B":
                out.append(_ASCII_NON_BOUNDARY)
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    return "".join(out)


#: Quoted text with doubled quotes inside. Whether it occurs is the same question as whether two quotes do.
_QUOTED = re.compile(r"'\((?:\?:)?(?:\[\^'\]\|''|''\|\[\^'\])\)\*'")
_UNBOUNDED = re.compile(r"(?:[*+]|\{\d+,\})(\+?)")


def stack_safe_pattern(pattern: str) -> str:
    """The pattern, if no value, however long, can exhaust the stack of the regex engine.

    The engine calls itself for every turn of a repeated group that holds
    alternatives or repetitions. Such groups raise an error, unless they are
    possessive (``(?:a|b)*+``), which needs no calls. Quoted text with
    doubled quotes is rewritten.
    """
    pattern = _QUOTED.sub("'[^']*'", pattern)
    groups, varied, i, in_class = [], False, 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 1
        elif in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
            i += len(re.match(r"\^?\]?", pattern[i + 1 :])[0])
        elif ch == "(":
            groups.append(varied)
            varied = False
            i += pattern.startswith("(?", i)
        elif ch == ")" and groups:
            repeated = _UNBOUNDED.match(pattern, i + 1)
            if varied and repeated and not repeated[1]:
                raise ValueError(
                    f"a long value could exhaust the stack in the repeated group of scan pattern {pattern!r}; "
                    "write it as a character class, or possessively as in (?:a|b)*+"
                )
            varied = groups.pop() or varied or repeated is not None
            i += len(repeated[0]) if repeated else 0
        elif ch in "|*+?{":
            varied = True
        i += 1
    return pattern


def merged_pattern(patterns: Sequence[str]) -> str:
    """One regex matching wherever any of ``patterns`` matches.

    Each pattern becomes a non-capturing group, so inline flags such as
    ``(?i)`` stay scoped to their own pattern.
    """
    if not patterns:
        raise ValueError("no scan patterns given")
    return "|".join(f"(?:{ascii_pattern(stack_safe_pattern(p))})" for p in patterns)


def has_token(value: Column, tokens: Sequence[str] = SUSPICIOUS_TOKENS) -> Column:
    cond = F.lit(False)
    for t in tokens:
        cond = cond | value.contains(t)
    return cond


def column_hit(value: Column, regex: str, token_filter: bool = True) -> Column:
    """True when a non-NULL value holds a token (if filtering) and matches ``regex``.

    The token test comes first, so most values never meet the regex.
    """
    text = value.cast("string")
    cond = text.isNotNull()
    if token_filter:
        cond = cond & has_token(text)
    return cond & text.rlike(regex)


def injection_hits(
    rows: DataFrame,
    patterns: Sequence[str],
    columns: Sequence[str] = DEFAULT_COLUMNS,
    token_filter: bool = True,
) -> DataFrame:
    """One row per (input row, inspected column) whose value is a hit.

    Output: the input columns, then ``violating_column``. One scan, a
    filter, and an explode of only the matching rows; no shuffle.
    """
    if not columns:
        raise ValueError("no columns to inspect given")
    regex = merged_pattern(patterns)
    hits = [F.when(column_hit(F.col(c), regex, token_filter), F.lit(c)) for c in columns]
    flagged = rows.withColumn("__hits", F.filter(F.array(*hits), lambda x: x.isNotNull()))
    return (
        flagged.where(F.size("__hits") > 0)
        .select(*rows.columns, F.explode("__hits").alias("violating_column"))
    )


def sort_hits(hits: DataFrame) -> DataFrame:
    """Report order: date, hour, violating_column, then vin and timestamp, NULLs last.

    The last two let Spark range the hits of one busy hour over many tasks.
    """
    return hits.orderBy(*map(F.asc_nulls_last, ("date", "hour", "violating_column", "vin", "timestamp")))


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n): each distinct non-NULL value of each column with its row count.

    Aggregating first means each pattern is evaluated once per distinct
    value, not per row; the partial aggregate absorbs hot values map-side.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        rows.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def pattern_hits(rows: DataFrame, patterns: Sequence[tuple[int, str, bool]], columns: Sequence[str] = DEFAULT_COLUMNS):
    """Per (pattern_id, column_name): matching rows and distinct matching values, zeros included.

    ``patterns`` are (pattern_id, pattern, enabled) triples from the small
    pattern table; each becomes a literal regex, compiled once per task.
    """
    counts = _value_counts(rows, columns)
    aggs = []
    for i, (_, pattern, _) in enumerate(patterns):
        m = F.col("value").rlike(ascii_pattern(pattern))
        aggs.append(F.sum(F.when(m, F.col("n")).otherwise(0)).alias(f"r{i}"))
        aggs.append(F.count_if(m).alias(f"d{i}"))
    per_column = counts.groupBy("column_name").agg(*aggs)
    entries = []
    for i, (pid, _, enabled) in enumerate(patterns):
        entries.append(
            F.struct(
                F.lit(pid).cast("long").alias("pattern_id"),
                F.lit(bool(enabled)).alias("enabled"),
                F.col(f"r{i}").cast("long").alias("rows"),
                F.col(f"d{i}").cast("long").alias("distinct_values"),
            )
        )
    found = per_column.select("column_name", F.explode(F.array(*entries)).alias("e")).select("column_name", "e.*")
    skeleton = rows.sparkSession.createDataFrame(
        [(int(pid), c, bool(en)) for pid, _, en in patterns for c in columns],
        "pattern_id long, column_name string, enabled boolean",
    )
    return skeleton.join(found.drop("enabled"), ["pattern_id", "column_name"], "left").select(
        "pattern_id",
        "column_name",
        "enabled",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
    )


def token_suspects(rows: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS, tokens: Sequence[str] = SUSPICIOUS_TOKENS):
    """Per (column_name, token): rows and distinct values holding the token, zeros included."""
    counts = _value_counts(rows, columns)
    aggs = []
    for i, t in enumerate(tokens):
        m = F.col("value").contains(t)
        aggs.append(F.sum(F.when(m, F.col("n")).otherwise(0)).alias(f"r{i}"))
        aggs.append(F.count_if(m).alias(f"d{i}"))
    per_column = counts.groupBy("column_name").agg(*aggs)
    entries = [
        F.struct(
            F.lit(t).alias("token"),
            F.col(f"r{i}").cast("long").alias("rows"),
            F.col(f"d{i}").cast("long").alias("distinct_values"),
        )
        for i, t in enumerate(tokens)
    ]
    found = per_column.select("column_name", F.explode(F.array(*entries)).alias("e")).select("column_name", "e.*")
    skeleton = rows.sparkSession.createDataFrame(
        [(c, t) for c in columns for t in tokens], "column_name string, token string"
    )
    return skeleton.join(found, ["column_name", "token"], "left").select(
        "column_name",
        "token",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
    )

"""Landed API reply bodies: parsing, quarantine, schema drift and re-landed copies.

Bodies are parsed with Spark's JSON variant type, which keeps each value's
JSON type: a field is taken only when its JSON type matches the declared
message schema (year, timestamp and velocity an integer number, latitude
and longitude any number, wipersState a boolean, the rest strings), and
is NULL otherwise. Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schema import MESSAGE_FIELDS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# JSON kind each declared field must have, and the Spark type it is read as.
FIELD_KINDS = {
    "vin": "string",
    "manufacturer": "string",
    "year": "integer",
    "model": "string",
    "latitude": "number",
    "longitude": "number",
    "timestamp": "integer",
    "velocity": "integer",
    "frontLeftDoorState": "string",
    "wipersState": "boolean",
    "gearPosition": "string",
    "driverSeatbeltState": "string",
}


END_MARK = "end of reply"


def _kind_ok(kind: str, typ: Column) -> Column:
    if kind == "integer":
        return typ.isin(*_INTEGER_TYPES)
    if kind == "number":
        return typ.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
    if kind == "boolean":
        return typ == "BOOLEAN"
    return typ == "STRING"


def _parsed(responses: DataFrame) -> DataFrame:
    """Parse each body together with an end mark: text after the body's own value would part the two.

    Of a key that an object repeats, the last value counts; Spark needs a session setting for that.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]')))
    parts = F.try_variant_get(marked, "$", "array<variant>")
    whole = (F.size(parts) == 2) & (F.try_variant_get(parts[1], "$", "string") == END_MARK)
    return responses.withColumn("__v", F.when(whole, parts[0])).withColumn(
        "__elems", F.try_variant_get("__v", "$", "array<variant>")
    )


def quarantine_reason() -> Column:
    return (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("__v").isNull(), F.lit("invalid_json"))
        .when(F.col("__elems").isNull(), F.lit("not_array"))
    )


def quarantined(responses: DataFrame) -> DataFrame:
    """Bodies that are NULL, not valid JSON or not a JSON array, with the reason."""
    return (
        _parsed(responses)
        .withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("response_id", "source_file", "landed_at", "reason", "body")
    )


def _elements(responses: DataFrame) -> DataFrame:
    """One row per object element of a valid array body, with its 0-based position."""
    return (
        _parsed(responses)
        .where(F.col("__elems").isNotNull())
        .select("response_id", "landed_at", F.posexplode("__elems").alias("position", "__e"))
        .withColumn("__obj", F.try_variant_get("__e", "$", "map<string,variant>"))
        .where(F.col("__obj").isNotNull())
    )


def parse_messages(responses: DataFrame) -> DataFrame:
    """Flat messages of the valid bodies: response_id, position, landed_at and the 12 fields."""
    elems = _elements(responses)
    cols = []
    for name, dtype in MESSAGE_FIELDS:
        raw = F.col("__obj")[name]
        typ = F.schema_of_variant(raw)
        value = F.variant_get(raw, "$", dtype.simpleString())
        cols.append(F.when(raw.isNotNull() & _kind_ok(FIELD_KINDS[name], typ), value).cast(dtype).alias(name))
    return elems.select("response_id", F.col("position").cast("int"), "landed_at", *cols)


def schema_drift(responses: DataFrame) -> DataFrame:
    """Per (field, issue): elements with an unknown, missing or wrongly typed field, and their responses."""
    elems = _elements(responses)
    declared = F.array(*[F.lit(n) for n in FIELD_KINDS])
    keys = F.map_keys("__obj")
    unknown = F.transform(
        F.filter(keys, lambda k: ~F.array_contains(declared, k)),
        lambda k: F.struct(k.alias("field"), F.lit("unknown").alias("issue")),
    )
    per_field = []
    for name, kind in FIELD_KINDS.items():
        raw = F.col("__obj")[name]
        typ = F.schema_of_variant(raw)
        issue = F.when(raw.isNull(), F.lit("missing")).when((typ != "VOID") & ~_kind_ok(kind, typ), F.lit("wrong_type"))
        per_field.append(F.struct(F.lit(name).alias("field"), issue.alias("issue")))
    declared_issues = F.filter(F.array(*per_field), lambda s: s["issue"].isNotNull())
    issues = elems.select("response_id", F.explode(F.concat(unknown, declared_issues)).alias("i"))
    return issues.groupBy("i.field", "i.issue").agg(
        F.count("*").alias("messages"), F.count_distinct("response_id").alias("responses")
    )


def _digests(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("body").isNotNull()).select(
        "response_id",
        "landed_at",
        F.sha2(F.col("body"), 256).alias("digest"),
        F.length("body").alias("n"),
    )


def _by_body(digests: DataFrame) -> DataFrame:
    first = F.min(F.struct("landed_at", "response_id"))["response_id"]
    return digests.groupBy("digest", "n").agg(F.count("*").alias("copies"), first.alias("first_response_id"))


def first_copies(responses: DataFrame) -> DataFrame:
    """Per distinct body (its digest and length): the response that landed first, ties to the smaller id."""
    return _by_body(_digests(responses)).select("digest", "n", F.col("first_response_id").alias("response_id"))


def relanded(responses: DataFrame) -> DataFrame:
    """Responses whose exact body landed two or more times; the first copy by landed_at, response_id.

    Bodies are grouped by their SHA-256 digest with their length, so only a
    fixed-size key is shuffled, not the body text. Copies are counted by an
    aggregate and joined back, so no task has to hold all copies of one body.
    """
    keyed = _digests(responses)
    return (
        keyed.join(_by_body(keyed).where(F.col("copies") > 1), ["digest", "n"])
        .select(
            "response_id",
            "first_response_id",
            "copies",
            (F.col("response_id") == F.col("first_response_id")).alias("is_first"),
        )
    )

"""Parse JSON messages into raw events, validate them against the raw table's constraints, and deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.messages import (
    EXACT_DECIMAL_TYPE,
    is_simple_payload,
    normalize_payload,
)
from quaywatch.operators import rules
from quaywatch.operators.joins import fingerprints, join_salted, narrow_to, split_by
from quaywatch.schemas import (
    EVENT_FEED_SCHEMA,
    EVENT_MAX_LENGTHS,
    EVENT_POSITIVE_COLUMNS,
    EVENT_ACCEPTED_VALUES,
    VESSEL_EVENTS_SCHEMA,
    build_in_predicate,
)
from quaywatch.session import get_shuffle_partitions
from quaywatch.sources.scratch import materialize

MESSAGE_FIELDS = {
    name: data_type
    for name, data_type in VESSEL_EVENTS_SCHEMA.items()
    if name != "ingested_at"
}
OPTIONAL_FIELDS = ("shipping_line", "source")
DEFAULT_SOURCE = "synthetic"

# `reason` is null for a line accepted as a new event; `field` is set only when the reason is 'invalid'.
REJECTED_LINES_SCHEMA = {
    "line_id": "bigint",
    "received_at": "timestamp",
    "reason": "string",
    "field": "string",
    "payload": "string",
}
CLASSIFIED_LINES_SCHEMA = {**REJECTED_LINES_SCHEMA, **MESSAGE_FIELDS}

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each message into typed columns, setting `reason` if it is 'malformed' or 'invalid'.

    Fields are read as variants to distinguish the number 7 from the string "7". The rare messages that
    Spark might not parse losslessly are first normalized in Python; all others stay in the JVM.
    """
    is_simple = is_simple_payload("payload", [*MESSAGE_FIELDS, "seal"])
    normalized = lines.filter(~is_simple).withColumn(
        "rewritten", F.ifnull(normalize_payload("payload", MESSAGE_FIELDS), F.lit(""))
    )
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the payload in
    # an array followed by a checksum sentinel (`seal`), which is the second element only for a single complete value.
    checksum = "xxhash64(payload)"
    wrapped = F.expr(
        f"""concat('[', coalesce(rewritten, payload), ',{{"seal":', {checksum}, '}}]')"""
    )
    item_schema = ", ".join(f"{name}: variant" for name in (*MESSAGE_FIELDS, "seal"))
    is_object = f"size(items) = 2 AND get(items, 0) IS NOT NULL AND try_cast(get(items, 1).seal AS bigint) = {checksum}"
    # Repartition first: parsing costs far more than a shuffle, and a batch often arrives as a single file.
    messages = (
        lines.filter(is_simple)
        .unionByName(normalized, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(lines.sparkSession), "line_id")
        .withColumn(
            "items", F.from_json(wrapped, f"array<struct<{item_schema}>>", _STRICT_JSON)
        )
        .selectExpr(
            *EVENT_FEED_SCHEMA,
            f"({is_object}) IS TRUE AS is_object",
            "slice(items, 1, 1) AS message",
        )
        .selectExpr(
            "*",
            f"inline_outer(message) AS ({', '.join(f'sent_{name}' for name in MESSAGE_FIELDS)}, seal)",
        )
    )
    typed = messages.selectExpr(
        "*",
        *(
            f"{_cast_field_sql(name, data_type)} AS {name}"
            for name, data_type in MESSAGE_FIELDS.items()
        ),
    )
    validated = typed.withColumn(
        "field", F.when(F.col("is_object"), rules.first_violation(_build_field_rules()))
    )
    reason = F.expr(
        "CASE WHEN NOT is_object THEN 'malformed' WHEN field IS NOT NULL THEN 'invalid' END"
    )
    return validated.withColumn("reason", reason).selectExpr(*CLASSIFIED_LINES_SCHEMA)


def _cast_field_sql(name: str, data_type: str) -> str:
    """Return SQL that casts a message field to its column type, or null if it does not fit. Only decimals are rounded."""
    value = f"sent_{name}"
    text = f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"
    if data_type == "string":
        return f"lower({text})" if name == "event_id" else text
    if data_type == "timestamp":
        extended_iso = (
            f"regexp_replace({text}, r'{_ISO_8601}', '$1-$2-$3T$4:$5:$6.$70$8')"
        )
        return f"if({text} RLIKE r'{_ISO_8601}', try_cast(replace({extended_iso}, ':.', ':00.') AS timestamp), NULL)"
    is_number = f"schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN')"
    number = f"try_cast({value} AS {EXACT_DECIMAL_TYPE})"
    is_castable = (
        is_number
        if data_type.startswith("decimal")
        else f"{is_number} AND {number} = floor({number})"
    )
    return f"if({is_castable}, try_cast({number} AS {data_type}), NULL)"


def _build_field_rules() -> rules.Rules:
    checks = {name: f"{name} IS NOT NULL" for name in MESSAGE_FIELDS}
    checks["event_id"] = f"event_id RLIKE r'{_UUID}'"
    checks |= {
        name: f"length({name}) <= {max_length}"
        for name, max_length in EVENT_MAX_LENGTHS.items()
    }
    checks |= {
        name: build_in_predicate(name, values)
        for name, values in EVENT_ACCEPTED_VALUES.items()
    }
    checks |= {name: f"{name} > 0" for name in EVENT_POSITIVE_COLUMNS}
    for name in OPTIONAL_FIELDS:
        checks[name] += f" OR sent_{name} IS NULL OR is_variant_null(sent_{name})"
    return checks


def classify_lines(
    parsed: DataFrame, stored_events: DataFrame, bulk: bool = False
) -> DataFrame:
    """Reject valid lines that duplicate a stored event ('already_stored') or an earlier line ('repeated').

    The payload of accepted lines is set to null. `parsed` is read more than once, so callers should cache or
    materialize it. With `bulk`, the duplicate event ids are materialized first, so that only lines that may
    match them go through the join.
    """
    first_occurrences = (
        parsed.filter("reason IS NULL")
        .groupBy("event_id")
        .agg(
            F.expr("min(struct(received_at, line_id)) AS first_line"),
            F.expr("count(*) AS lines"),
        )
    )
    stored_ids = stored_events.selectExpr("event_id", "true AS is_stored")
    candidate_stored_ids = narrow_to(
        stored_ids, fingerprints(parsed, ["event_id"]), ["event_id"]
    ).distinct()
    reason = """CASE WHEN reason IS NOT NULL THEN reason
                     WHEN is_stored THEN 'already_stored'
                     WHEN first_line < struct(received_at, line_id) THEN 'repeated' END"""
    duplicates = first_occurrences.join(
        candidate_stored_ids, "event_id", "left"
    ).filter("lines > 1 OR is_stored")
    if bulk:
        duplicates = materialize(duplicates)
        possible_duplicates, non_duplicates = split_by(
            parsed, fingerprints(duplicates, ["event_id"]), ["event_id"]
        )
        joined = join_salted(
            possible_duplicates, duplicates, "event_id", spread_by="line_id", how="left"
        )
        joined = joined.unionByName(non_duplicates, allowMissingColumns=True)
    else:
        joined = join_salted(
            parsed, duplicates, "event_id", spread_by="line_id", how="left"
        )
    return (
        joined.withColumn("reason", F.expr(reason))
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        .selectExpr(*CLASSIFIED_LINES_SCHEMA)
    )


def accepted_events(classified: DataFrame) -> DataFrame:
    """Return the accepted lines as raw events."""
    defaults = {
        "source": F.expr(f"coalesce(source, {DEFAULT_SOURCE!r})"),
        "ingested_at": F.expr("received_at"),
    }
    return (
        classified.filter("reason IS NULL")
        .withColumns(defaults)
        .selectExpr(*VESSEL_EVENTS_SCHEMA)
    )


def refused_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and payload."""
    return classified.filter("reason IS NOT NULL").selectExpr(*REJECTED_LINES_SCHEMA)

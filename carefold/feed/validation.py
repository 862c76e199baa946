"""Parse request bodies and report validation errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from carefold.feed.requests import TEXT_LIST, RequestKind, build_kind_filter
from carefold.functions.dates import parse_day, parse_instant
from carefold.functions.json_text import parse_json_strict, read_members
from carefold.operators.frames import matching_condition_names
from carefold.plans.lookups import known_codes
from carefold.sources.database import Database

VALID_CONDITION = "size(faults) = 0"

# Parsers for a member's raw string, keyed by data type. Malformed input yields null.
TYPE_PARSERS = {
    "string": expr,
    "bigint": lambda text: expr(
        rf"try_cast(regexp_substr({text}, r'\A-?[0-9]+\z') AS bigint)"
    ),
    "date": parse_day,
    "timestamp": parse_instant,
    "boolean": lambda text: expr(
        f"IF({text} IN ('true', 'false'), {text} = 'true', NULL)"
    ),
    TEXT_LIST: lambda text: parse_json_strict(text, TEXT_LIST),
}


def validate(
    db: Database, requests: DataFrame, kinds: Sequence[RequestKind]
) -> DataFrame:
    """Add each request's members as typed columns, plus a `faults` array that is empty if valid.

    Each body is parsed once, regardless of the number of `kinds`. Unmatched lookups and key
    conflicts depend on table state and are not validation errors, so each request is validated
    independently of the others.
    """
    members = {member.name: member for kind in kinds for member in kind.members}
    parsed_df = requests.withColumn("body", read_members("corps", members)).withColumns(
        {
            name: TYPE_PARSERS[member.type](f"body.{name}")
            for name, member in members.items()
        }
    )
    violations = when(
        expr(f"NOT {build_kind_filter(kinds)}"), lit(["unlisted_request"])
    )
    violations = violations.when(isnull("body"), lit(["not_a_json_object"]))
    for kind in kinds:
        violations = violations.when(expr(kind.test), _build_violations_column(kind))
    validated_df = _look_up_codes(db, parsed_df, kinds).withColumn("faults", violations)
    return validated_df.selectExpr(*requests.columns, *members, "faults")


def _build_violations_column(kind: RequestKind) -> Column:
    checks = {}
    for member in kind.members:
        name, raw_value = member.name, f"body.{member.name}"
        if member.default:
            is_present = f"array_contains(json_object_keys(corps), '{name}')"
            checks[f"explicit_null:{name}"] = f"{raw_value} IS NULL AND {is_present}"
        elif member.required:
            checks[f"missing:{name}"] = f"{raw_value} IS NULL"
        if member.type != "string":
            checks[f"malformed:{name}"] = f"{raw_value} IS NOT NULL AND {name} IS NULL"
        if member.allowed:
            allowed = ", ".join(f"'{value}'" for value in member.allowed)
            checks[f"not_allowed:{name}"] = f"{name} NOT IN ({allowed})"
    for index, code in enumerate(kind.codes):
        checks[f"unknown_code:{code.name}"] = (
            f"{code.name} IS NOT NULL AND _known_{index} IS NULL"
        )
    checks |= {f"check:{name}": f"NOT ({sql})" for name, sql in kind.checks.items()}
    return matching_condition_names({name: expr(sql) for name, sql in checks.items()})


def _look_up_codes(
    db: Database, df: DataFrame, kinds: Sequence[RequestKind]
) -> DataFrame:
    """Add a `_known_<index>` column for each code member, null if the code is unknown."""
    code_lists = sorted({code.parent for kind in kinds for code in kind.codes})
    if not code_lists:
        return df
    codes_df = known_codes(db, code_lists).selectExpr("liste || ' ' || code")
    for index in range(max(len(kind.codes) for kind in kinds)):
        branches = [
            (kind.test, kind.codes[index]) for kind in kinds if len(kind.codes) > index
        ]
        cases = " ".join(
            f"WHEN {condition} THEN '{code.parent} ' || {code.name}"
            for condition, code in branches
        )
        match_column = f"_known_{index}"
        df = df.join(
            codes_df.toDF(match_column),
            expr(f"CASE {cases} END = {match_column}"),
            "left",
        )
    return df

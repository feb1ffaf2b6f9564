"""Definitions, validation and schema-based parsing for the three raw JSON feeds.

In a valid payload, a value of the wrong type is parsed as null without affecting other values. Numbers may be quoted,
so the schemas declare them as strings and ``dugout.functions`` casts them.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dugout.functions.once import evaluate_once
from dugout.operators.ranking import first_per_key

LATEST_PAYLOAD_ORDER = "fetched_at DESC, payload_id DESC"


@dataclass(frozen=True)
class Feed:
    """The definition of one type of JSON response.

    ``request`` names the columns that identify a request, and ``items`` the array that a valid payload must contain.
    ``schema`` maps each top-level field to its type. ``texts`` lists the fields, at any depth, that must be strings.
    """

    name: str
    request: tuple[str, ...]
    items: str
    schema: Mapping[str, str]
    texts: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.name}_payloads"


MARKET = Feed(
    "market",
    request=("division_id",),
    items="atletas",
    schema={
        "clubes": "MAP<STRING, STRUCT<id: STRING, nome_fantasia: STRING>>",
        "posicoes": "MAP<STRING, STRUCT<id: STRING, nome: STRING>>",
        "status": "MAP<STRING, STRUCT<id: STRING, nome: STRING>>",
        "atletas": """ARRAY<STRUCT<
            atleta_id: STRING, apelido: STRING, clube_id: STRING, posicao_id: STRING, status_id: STRING>>""",
    },
    texts=("nome_fantasia", "nome", "apelido"),
)
MATCH = Feed(
    "match",
    request=("division_id", "round_id"),
    items="partidas",
    schema={
        "partidas": "ARRAY<STRUCT<clube_casa_id: STRING, clube_visitante_id: STRING>>"
    },
)
HISTORY = Feed(
    "history",
    request=("athlete_id",),
    items="rodadas",
    schema={
        "preco": "STRING",
        "mpv": "STRING",
        "rodadas": """ARRAY<STRUCT<
            rodada: STRING, status_pre: STRING, entrou_em_campo: VARIANT, mpv: STRING,
            preco: STRUCT<open: STRING>, pontos: STRUCT<num: STRING>, scouts: MAP<STRING, STRING>>>""",
    },
    texts=("status_pre",),
)
FEEDS = (MARKET, MATCH, HISTORY)

_STRICT_JSON_OPTIONS = """map('columnNameOfCorruptRecord', 'corrupt',
                      'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""


def _parse(json_expr: str, schema: Mapping[str, str]) -> str:
    """Build SQL that parses the payload in an array between two sentinels, setting ``corrupt`` on any parse error.

    Spark stops reading after the first JSON value, so trailing text is only detectable inside an array. The sentinel
    (``seal``) is the payload's hash, which the payload cannot contain, so text that closes the array early or opens
    another is also detected.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in {"seal": "STRING", **schema}.items()
    )
    wrapped_expr = f"""concat('{{"sealed":[{{"seal":', seal, '}},', {json_expr}, ',{{"seal":', seal, '}}]}}')"""
    return f"from_json({wrapped_expr}, 'sealed ARRAY<STRUCT<{fields_ddl}>>, corrupt STRING', {_STRICT_JSON_OPTIONS})"


def _is_intact(parsed_expr: str) -> str:
    sentinels_match = f"get({parsed_expr}.sealed, 0).seal = seal AND get({parsed_expr}.sealed, 2).seal = seal"
    return f"{parsed_expr}.corrupt IS NULL AND size({parsed_expr}.sealed) = 3 AND {sentinels_match}"


def _parse_by_element(json_expr: str, schema: Mapping[str, str]) -> str:
    """Build SQL that parses top-level arrays and maps element by element, so only invalid elements become null."""
    shallow_schema, fields = {}, []
    for name, data_type in schema.items():
        shallow_schema[name], field = data_type, f"raw.{name}"
        if match := re.fullmatch("(ARRAY<|MAP<STRING, )(.*)>", data_type, re.DOTALL):
            prefix = (
                f"transform({field}, item"
                if data_type.startswith("ARRAY")
                else f"transform_values({field}, (_, item)"
            )
            shallow_schema[name], field = (
                f"{match[1]}STRING>",
                f"{prefix} -> from_json(item, '{match[2]}'))",
            )
        fields.append(f"{field} AS {name}")
    body_expr = f"IF(raw IS NULL, NULL, struct(raw.seal, {', '.join(fields)}))"
    # An empty schema rules out type mismatches, so only malformed JSON is flagged as corrupt.
    is_well_formed = (
        f"exists(array({_parse('payload', {})}), bare -> {_is_intact('bare')})"
    )
    return f"IF({is_well_formed}, get(transform({_parse(json_expr, shallow_schema)}.sealed, raw -> {body_expr}), 1), NULL)"


def _key_pattern(name: str) -> str:
    """Build a regex for a JSON key, excluding its quotes, in which any character may be a Unicode escape."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def _with_body(
    payloads: DataFrame, schema: Mapping[str, str], string_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``body``: the payload parsed with ``schema``, or null unless it is exactly one well-formed JSON object."""
    # A STRING field accepts any JSON value, so first blank the key of any of string_fields with a non-string value.
    # VARIANT could distinguish the types, but Spark decodes it in the JVM's default charset, which can garble accents.
    non_string_pattern = (
        rf'"(?:{"|".join(map(_key_pattern, string_fields))})"(?=\s*:\s*[^"\s])'
    )
    json_expr = (
        f"""regexp_replace(payload, r'{non_string_pattern}', '""')"""
        if string_fields
        else "payload"
    )
    # One invalid element makes from_json discard the whole array, so reparse the few corrupt payloads by element.
    body_expr = f"IF({_is_intact('parsed')}, parsed.sealed[1], {_parse_by_element(json_expr, schema)})"
    return (
        payloads.selectExpr("*", "string(xxhash64(payload)) AS seal")
        .selectExpr("*", f"{evaluate_once(_parse(json_expr, schema))} AS parsed")
        .selectExpr("* EXCEPT (seal, parsed)", f"{evaluate_once(body_expr)} AS body")
    )


def with_rejection_reason(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Add ``reason``: why the payload is invalid, or null for a JSON object containing the feed's required array."""
    return _with_body(payloads, {feed.items: "ARRAY<STRUCT<>>"}).selectExpr(
        "* EXCEPT (body)",
        rf"""CASE WHEN body IS NOT NULL THEN IF(body.{feed.items} IS NULL, 'missing_list', NULL)
                  WHEN payload RLIKE r'[^ \t\r\n]' THEN 'not_an_object'
                  ELSE 'empty' END AS reason""",
    )


def parsed(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Replace the raw ``payload`` column with ``body``, parsed with the feed's full schema."""
    return _with_body(payloads, feed.schema, feed.texts).drop("payload")


def parse_usable(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Parse the payloads and return the valid ones."""
    return parsed(payloads, feed).filter(f"body.{feed.items} IS NOT NULL")


def get_latest_raw_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid payload per request, unparsed. A failed refetch never supersedes a valid payload."""
    valid_df = (
        with_rejection_reason(payloads, feed).filter("reason IS NULL").drop("reason")
    )
    return first_per_key(valid_df, feed.request, LATEST_PAYLOAD_ORDER)


def newest_usable(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Parse the latest valid payload per request. The others are only validated, and are pruned map-side."""
    return parsed(get_latest_raw_payloads(payloads, feed), feed)


def validate_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return every payload with its rejection ``reason`` and raw text, in a schema common to all feeds."""
    return with_rejection_reason(payloads, feed).selectExpr(
        f"'{feed.name}' AS feed",
        "payload_id",
        "league_id",
        f"{feed.request[0]} AS request_id",
        "round_id" if "round_id" in feed.request else "CAST(NULL AS INT) AS round_id",
        "fetched_at",
        "reason",
        "payload",
    )


def rejected(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct invalid payloads, in the output schema of ``validate_payloads``."""
    return validate_payloads(payloads, feed).filter("reason IS NOT NULL").distinct()

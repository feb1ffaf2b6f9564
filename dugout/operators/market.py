"""Parse market snapshots into athlete listings and track changes in club, position and availability."""

from pyspark.sql import DataFrame

from dugout.functions.json_values import variant_to_integer
from dugout.operators.ranking import first_per_key
from dugout.operators.relational import aggregate
from dugout.sources.payloads import MARKET, LATEST_PAYLOAD_ORDER, parsed, parse_usable

# Lookup kind -> (payload field holding the entries, label field of an entry, foreign key field of a listing).
LOOKUPS = {
    "club": ("clubes", "nome_fantasia", "clube_id"),
    "position": ("posicoes", "nome", "posicao_id"),
    "status": ("status", "nome", "status_id"),
}
LOOKUP_IDS = tuple(f"{kind}_id" for kind in LOOKUPS)
IS_UNRESOLVED = " OR ".join(f"bad_{kind}" for kind in LOOKUPS)


def _entries(kind: str) -> str:
    """Return SQL for a payload's lookup entries of one kind, sorted with each id's smallest non-null label first."""
    entries_field, label_field, _ = LOOKUPS[kind]
    label_field = f"entry.{label_field}"
    return f"""sort_array(transform(map_values(body.{entries_field}), entry ->
        struct({variant_to_integer("entry.id")} AS lookup_id, {label_field} IS NULL AS unlabelled, {label_field} AS label)))"""


def _explode_listings(markets: DataFrame) -> DataFrame:
    """Explode payloads into one row per listing. Lookup ids are resolved within each payload to avoid a join."""
    with_entries = markets.selectExpr(
        "payload_id",
        "league_id",
        "fetched_at",
        "body",
        *(f"{_entries(kind)} AS {kind}_entries" for kind in LOOKUPS),
    )
    exploded = with_entries.selectExpr(
        "* EXCEPT (body)", "posexplode_outer(body.atletas) AS (element, listing)"
    )
    typed = exploded.selectExpr(
        "*",
        f"{variant_to_integer('listing.atleta_id')} AS athlete_id",
        *(
            f"{variant_to_integer(f'listing.{foreign_key}')} AS {kind}_id"
            for kind, (_, _, foreign_key) in LOOKUPS.items()
        ),
    )
    index_exprs = {
        kind: f"nullif(CAST(array_position({kind}_entries.lookup_id, {kind}_id) AS INT), 0)"
        for kind in LOOKUPS
    }
    return typed.filter("athlete_id IS NOT NULL").selectExpr(
        "athlete_id",
        "league_id",
        "payload_id",
        "fetched_at",
        "element",
        "listing.apelido AS nickname",
        *LOOKUP_IDS,
        *(
            f"element_at({kind}_entries, {index_exprs[kind]}).label AS {kind}"
            for kind in LOOKUPS
        ),
        *(f"{index_exprs[kind]} IS NULL AS bad_{kind}" for kind in LOOKUPS),
    )


def get_latest_listings(latest_markets: DataFrame) -> DataFrame:
    """Return each athlete's latest listing, even if unresolved, from each division's latest usable raw payload."""
    listings = _explode_listings(parsed(latest_markets, MARKET))
    return first_per_key(
        listings, ["athlete_id"], f"{LATEST_PAYLOAD_ORDER}, element DESC"
    ).drop("element")


def roster(latest_markets: DataFrame) -> DataFrame:
    """Return athletes whose latest listing has a known club, position and status, with the listing's timestamp."""
    resolved = get_latest_listings(latest_markets).filter(f"NOT ({IS_UNRESOLVED})")
    return resolved.selectExpr(
        "athlete_id",
        "league_id",
        "nickname",
        "club_id",
        "club",
        "position",
        "status",
        "fetched_at AS listed_at",
    )


def sightings(market_payloads: DataFrame) -> DataFrame:
    """Return each athlete's last listing in every distinct usable payload, including historical payloads."""
    listings = _explode_listings(parse_usable(market_payloads, MARKET))
    return first_per_key(listings, ["athlete_id", "payload_id"], "element DESC").drop(
        "element"
    )


def extract_lookup_entries(market_payloads: DataFrame) -> DataFrame:
    """Extract the club, position and status entries with a non-null id from every usable payload."""
    entries_by_kind = ", ".join(f"'{kind}', {_entries(kind)}" for kind in LOOKUPS)
    return (
        parse_usable(market_payloads, MARKET)
        .selectExpr(
            "league_id",
            "payload_id",
            "fetched_at",
            f"explode(map({entries_by_kind})) AS (kind, entries)",
        )
        .selectExpr("* EXCEPT (entries)", "inline(entries)")
        .filter("lookup_id IS NOT NULL")
    )


def _merge_unchanged_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's consecutive intervals with identical lookup ids, numbering the results in ``version``."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from, payload_id)"
    ids_struct = f"struct({', '.join(LOOKUP_IDS)})"
    with_change_flag = intervals.selectExpr(
        "*", f"{ids_struct} IS DISTINCT FROM lag({ids_struct}) {window} AS opens"
    )
    return aggregate(
        with_change_flag.selectExpr(
            "*", f"CAST(count_if(opens) {window} AS INT) AS version"
        ),
        [*keys, "version", *LOOKUP_IDS],
        "sum(sightings) AS sightings",
        "min(valid_from) AS valid_from",
        "min(payload_id) FILTER (WHERE opens) AS payload_id",
    )


def versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each athlete's club, position and status, each valid until the next begins.

    Intervals are merged within each day first, so the window over an athlete's full history processes only one row
    per day and change, regardless of how often the market is fetched.
    """
    intervals = observations.selectExpr(
        "athlete_id",
        *LOOKUP_IDS,
        "1L AS sightings",
        "fetched_at AS valid_from",
        "payload_id",
        "unix_seconds(fetched_at) DIV 86400 AS day",
    )
    daily_intervals = _merge_unchanged_intervals(intervals, ["athlete_id", "day"]).drop(
        "day", "version"
    )
    return _merge_unchanged_intervals(daily_intervals, ["athlete_id"]).selectExpr(
        "* EXCEPT (payload_id)",
        "lead(valid_from) OVER (PARTITION BY athlete_id ORDER BY version) AS valid_to",
    )

"""Safe casts for scalar fields of a parsed JSON payload. Type mismatches return null instead of raising."""

from dugout.functions.numbers import MAX_AMOUNT, number


def variant_to_integer(field: str, sql_type: str = "BIGINT") -> str:
    """Cast a field, such as an id or round, to an integer. 7.0 and 0.7e1 become 7, but 7.5 becomes null."""
    value = f"try_cast({field} AS DOUBLE)"
    return f"""coalesce(try_cast({field} AS {sql_type}), try_cast(regexp_replace({field}, '[.]0+$', '') AS {sql_type}),
        IF({number(field)} % 1 = 0 AND abs({value}) < {MAX_AMOUNT}D, try_cast({value} AS {sql_type}), NULL))"""


def variant_to_flag(field: str) -> str:
    """Cast a variant containing a JSON boolean, 0 or 1 to a 0/1 flag."""
    return f"""IF(schema_of_variant({field}) = 'BOOLEAN', CAST({field} AS INT),
                  CASE try_cast({field} AS DOUBLE) WHEN 1 THEN 1 WHEN 0 THEN 0 END)"""

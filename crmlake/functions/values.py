"""Integer casts, text flags, JSON option parsing and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_integer(raw: Column | str, type_name: str = "bigint") -> Column:
    """Decimal integer text (outer spaces allowed) as ``type_name``; NULL otherwise."""
    text = F.trim(_col(raw))
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast(type_name))


def _strict(raw: Column | str, type_name: str, what: str) -> Column:
    col = _col(raw)
    value = try_integer(col, type_name)
    message = F.concat(F.lit(f"not a {type_name} in {what}: "), col)
    # coalesce evaluates the cast once; only non-NULL text that failed it raises.
    return F.coalesce(value, F.when(col.isNotNull(), F.raise_error(message)).cast(type_name))


def strict_long(raw: Column | str, what: str) -> Column:
    """64-bit id from decimal text; NULL stays NULL and any other text fails the job."""
    return _strict(raw, "bigint", what)


def strict_int(raw: Column | str, what: str) -> Column:
    """32-bit id from decimal text; NULL stays NULL and any other text fails the job."""
    return _strict(raw, "int", what)


def text_flag(raw: Column | str, token: str) -> Column:
    """1 when the lower-cased, untrimmed text equals ``token``, else 0 (NULL gives 0)."""
    return F.when(F.lower(_col(raw)) == token, F.lit(1)).otherwise(F.lit(0))


def json_array_elements(raw: Column | str) -> Column:
    """The elements of a JSON array, each as a variant.

    NULL for anything that is not a well-formed array: empty text, truncated JSON, text
    after the array or a bare object.  An object can be read member by member and any other
    element simply has no members.
    """
    whole = F.concat(F.lit('{"a":'), _col(raw), F.lit("}"))
    return F.from_json(whole, "a array<variant>", {"mode": "PERMISSIVE"})["a"]


def json_member(element: Column | str, member: str) -> Column:
    """A member of a JSON object as text, escapes decoded; missing or '' gives NULL."""
    return F.nullif(F.try_variant_get(_col(element), f"$.{member}", "string"), F.lit(""))


def surrogate_key(entity_id: Column | str, valid_from: Column | str) -> Column:
    """Deterministic 64-bit version key of (entity id, version start).

    The key is ``0x1`` followed by the first 15 hex digits of the MD5 of
    ``"<id>|<yyyy-MM-dd HH:mm:ss>"`` (a NULL id is written as the empty string).  It is
    always positive and never 0, equal inputs give equal keys, and any SQL engine with
    ``md5`` can recompute it, which keeps keys portable between systems.
    """
    text = F.concat(
        F.coalesce(_col(entity_id).cast("string"), F.lit("")),
        F.lit("|"),
        F.substring(_col(valid_from).cast("string"), 1, 19),
    )
    return F.conv(F.concat(F.lit("1"), F.substring(F.md5(text), 1, 15)), 16, 10).cast("bigint")

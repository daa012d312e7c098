"""Decoding of the free-text gear position into an integer gear."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.text import unicode_trim

# ASCII white space allowed around a number: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]*"
_DECIMAL = rf"^{_WS}[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?{_WS}$"
_HEX = rf"^{_WS}0[xX]([0-9a-fA-F]+){_WS}$"
_BINARY = rf"^{_WS}0[bB]([01]+){_WS}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _without_separators(raw: Column, digit: str) -> Column:
    """The text without single underscores between two digits; all others stay, and make it no number."""
    return F.when(raw.contains("_"), F.regexp_replace(raw, f"(?<={digit})_(?={digit})", "")).otherwise(raw)


def _spellings(raw: Column) -> tuple[Column, Column]:
    """The text as a decimal or binary number, and as a hexadecimal one."""
    return _without_separators(raw, "[0-9]"), _without_separators(raw, "[0-9a-fA-F]")


def reads_as_number(raw) -> Column:
    """True when the text is a decimal number (sign, fraction, exponent) or unsigned 0x hex or 0b binary."""
    plain, hexadecimal = _spellings(_col(raw))
    return plain.rlike(_DECIMAL) | plain.rlike(_BINARY) | hexadecimal.rlike(_HEX)


def _unsigned(text: Column, pattern: str, base: int, max_digits: int) -> Column:
    digits = F.regexp_replace(F.regexp_extract(text, pattern, 1), "^0+", "")
    return F.when(F.length(digits) == 0, F.lit(0).cast("long")).when(
        F.length(digits) <= max_digits, F.conv(digits, base, 10).cast("long")
    )


def _number_to_int(raw: Column) -> Column:
    # The pattern has checked the text, and Spark's casts trim the ASCII white
    # space around it. Plain integers take the fast integer cast; the rest go
    # through decimal(38,0), which rounds half away from zero from the exact value.
    plain, hexadecimal = _spellings(raw)
    decimal_value = F.coalesce(plain.try_cast("int"), plain.try_cast("decimal(38,0)"))
    return (
        F.when(plain.rlike(_DECIMAL), decimal_value.try_cast("int"))
        .when(hexadecimal.rlike(_HEX), _unsigned(hexadecimal, _HEX, 16, 15).try_cast("int"))
        .when(plain.rlike(_BINARY), _unsigned(plain, _BINARY, 2, 60).try_cast("int"))
    )


def decode_gear(raw="gearPosition") -> Column:
    """Gear as an integer: 'reverse' -1, 'neutral' 0 (any case, space-padded),
    otherwise the text read as a number rounded half away from zero, NULL when
    it is not a number or falls outside the 32-bit range."""
    raw = _col(raw)
    word = F.lower(unicode_trim(raw))
    return (
        F.when(word == "reverse", F.lit(-1))
        .when(word == "neutral", F.lit(0))
        .otherwise(_number_to_int(raw))
        .cast("int")
    )

"""Scalar column functions: safe casts, keys, image URLs and display labels.

Each function takes and returns a ``Column`` built from built-in expressions, so it
stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of the image service that serves logos, posters and stills; a path is appended.
DEFAULT_IMAGE_BASE = "https://img.catalog.example/w92"

# Decimal numbers with an optional exponent; casts alone also take suffixes and hexadecimal digits.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    ntz = _col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ntz))


def safe_double(c) -> Column:
    """Text (or a number rendered as text) read as a double; null when not a finite number."""
    text = F.trim(_col(c).cast("string"))
    casted = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.isnan(casted) | (F.abs(casted) == float("inf")), F.lit(None).cast("double")).otherwise(casted)


def valid_date(text) -> Column:
    """A date when the text is a valid ``yyyy-MM-dd`` date, otherwise null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


# Image sizes the image service offers besides the default thumbnail width.
IMAGE_SIZES = ("w92", "w185", "original")


def image_url(path, base: str = DEFAULT_IMAGE_BASE, size: str | None = None) -> Column:
    """The image base followed by the path; null for a null or empty path.

    ``size`` swaps the base's last segment (its width) for another offered size.
    """
    if size is not None:
        base = base.rsplit("/", 1)[0] + "/" + size
    return F.concat(F.lit(base), F.nullif(_col(path), F.lit("")))


def pad2(n) -> Column:
    """A whole number as text, zero-padded to at least two digits and never truncated."""
    s = _col(n).cast("string")
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def season_key(content_id, season_number) -> Column:
    """``{id}_S01``; null when any part is null."""
    return F.concat(_col(content_id), F.lit("_S"), pad2(season_number))


def episode_key(content_id, season_number, episode_number) -> Column:
    """``{id}_S01_E02``; null when any part is null."""
    return F.concat(season_key(content_id, season_number), F.lit("_E"), pad2(episode_number))


def characters_text(c) -> Column:
    """Character names joined by ', ' in array order, without brackets."""
    return F.array_join(_col(c), ", ")


def role_label(c) -> Column:
    """``casting_director`` -> ``Casting Director``: underscores become spaces, words capitalised."""
    return F.initcap(F.translate(_col(c), "_", " "))


def type_label(c) -> Column:
    """``Movie`` when the type mentions movie in any case, otherwise ``TV-Series`` (null included)."""
    return F.when(F.upper(_col(c)).contains("MOVIE"), F.lit("Movie")).otherwise(F.lit("TV-Series"))


def duration_label(minutes) -> Column:
    """``-`` for null, ``45m`` under an hour, ``2h`` for whole hours, else ``2h 5m``."""
    m = _col(minutes)
    h = F.floor(m / 60).cast("bigint")
    r = (m % 60).cast("bigint")
    return (
        F.when(m.isNull(), F.lit("-"))
        .when(m < 60, F.concat(m.cast("bigint").cast("string"), F.lit("m")))
        .when(r == 0, F.concat(h.cast("string"), F.lit("h")))
        .otherwise(F.concat(h.cast("string"), F.lit("h "), r.cast("string"), F.lit("m")))
    )


def unified_runtime(own_minutes, avg_episode_minutes) -> Column:
    """The title's own runtime label, or the episode average's when the title has none."""
    return duration_label(F.coalesce(_col(own_minutes), _col(avg_episode_minutes)))


def short_text(c, n: int = 300) -> Column:
    """The text when shorter than ``n`` characters, else its first ``n`` characters plus ``..``."""
    t = _col(c)
    return F.when(F.length(t) >= n, F.concat(F.substring(t, 1, n), F.lit(".."))).otherwise(t)


def or_dash(c) -> Column:
    """``-`` in place of null; an empty string stays empty."""
    return F.coalesce(_col(c), F.lit("-"))


def movement_label(change) -> Column:
    """A rank change shown as movement: -3 -> ``+3``, 2 -> ``-2``, 0 or null -> empty text."""
    c = _col(change)
    return (
        F.when(c < 0, F.concat(F.lit("+"), F.abs(c).cast("string")))
        .when(c > 0, F.concat(F.lit("-"), c.cast("string")))
        .otherwise(F.lit(""))
    )


def countdown_label(start, end) -> Column:
    """Years, months and days from ``start`` to ``end`` as ``1 yrs 2 mths 3 days``.

    Years drop by one when the start's month and day, placed in the end's year
    (29 February becoming 1 March), fall after the end. Only positive parts print;
    with none the text is ``Same Day``. A null end gives null.
    """
    s, e = _col(start), _col(end)
    anniversary = F.date_add(F.make_date(F.year(e), F.month(s), F.lit(1)), F.dayofmonth(s) - 1)
    years = F.year(e) - F.year(s) - F.when(anniversary > e, 1).otherwise(0)
    months = F.pmod(F.month(e) - F.month(s) + 12 - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0), F.lit(12))
    days = F.datediff(e, F.add_months(s, years * 12 + months))
    text = F.concat_ws(
        " ",
        F.when(years > 0, F.concat(years.cast("string"), F.lit(" yrs"))),
        F.when(months > 0, F.concat(months.cast("string"), F.lit(" mths"))),
        F.when(days > 0, F.concat(days.cast("string"), F.lit(" days"))),
    )
    return F.when(e.isNull() | s.isNull(), F.lit(None).cast("string")).when(text == "", F.lit("Same Day")).otherwise(text)


def date_label(c, fmt: str = "dd-MM-yyyy") -> Column:
    """A date rendered with a fixed pattern (``dd-MM-yyyy`` or ``dd/MM/yyyy``)."""
    return F.date_format(_col(c), fmt)


def _one_decimal(value: Column, divisor: int) -> Column:
    """The value in units of ``divisor``, rounded once, before it is divided."""
    rounded = F.round(value.cast("decimal(32,6)"), 2 - len(str(divisor)))
    return (rounded / F.lit(divisor)).cast("decimal(38,1)").cast("string")


def compact_number(c, prefix: str = "", spaced: bool = False) -> Column:
    """A number scaled by magnitude to one decimal: ``999``, ``1.3K``, ``2.5M``, ``1.0B``.

    Rounding is half away from zero. ``prefix`` puts ``$`` in front for money;
    ``spaced`` puts a space before the suffix.
    """
    v = _col(c)
    sep = " " if spaced else ""
    a = F.abs(v)
    body = (
        F.when(a < 1000, F.round(v.cast("decimal(38,6)"), 0).cast("decimal(38,0)").cast("string"))
        .when(a < 1_000_000, F.concat(_one_decimal(v, 1000), F.lit(sep + "K")))
        .when(a < 1_000_000_000, F.concat(_one_decimal(v, 1_000_000), F.lit(sep + "M")))
        .otherwise(F.concat(_one_decimal(v, 1_000_000_000), F.lit(sep + "B")))
    )
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit(prefix), body))


def ratio_label(c, percent: bool = False) -> Column:
    """A ratio with two decimals, or times 100 with one decimal and a leading percent sign.

    Negative percentages put the minus sign first: ``-%3.0``.
    """
    v = _col(c)
    if not percent:
        return F.round(v.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    pct = F.round((v * 100).cast("decimal(38,10)"), 1).cast("decimal(38,1)")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(pct < 0, F.lit("-")).otherwise(F.lit("")), F.lit("%"), F.abs(pct).cast("string"))
    )

"""URL parts by plain text rules, tolerant of URLs without a scheme."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_schemes(url: Column, schemes) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme), F.lit(""))
    return url


def url_host(url: Column | str) -> Column:
    """Host (with any port): drop 'android-app://', 'http://', 'https://', cut at '/' then '?'."""
    rest = _strip_schemes(_col(url), ["android-app://", "http://", "https://"])
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Text after the first '/', up to '?'; a '#fragment' stays, a bare host comes back unchanged."""
    rest = _strip_schemes(_col(url), ["http://", "https://"])
    slash = F.instr(rest, "/")
    query = F.instr(rest, "?")
    after = (
        F.when(slash > 0, F.substring(rest, slash + 1, 1 << 30))
        .when(query > 0, F.substring(rest, query, 1 << 30))
        .otherwise(rest)
    )
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(url: Column | str, name: str) -> Column:
    """Text after the first 'name=' up to '&'; empty or absent gives NULL (plain substring match)."""
    u = _col(url)
    marker = f"{name}="
    rest = F.substring(u, F.instr(u, marker) + len(marker), 1 << 30)
    value = F.split_part(rest, F.lit("&"), F.lit(1))
    return F.when(F.instr(u, marker) > 0, F.nullif(value, F.lit("")))

"""Enrichment joins and interval attribution.

Dimensions are joined plainly: Spark broadcasts a side whose measured size is
below its threshold, and otherwise shuffles both and splits hot fact keys. The attribution join turns the time band into an equi
key (ten-minute buckets), so a tracking id with many clicks never pairs every
click with every conversion before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.numbers import strict_int


def enrich_sites(events: DataFrame, sites: DataFrame, site_col: str = "siteId",
                 columns: tuple[str, ...] = ("site_name", "zone_name")) -> DataFrame:
    """Left-join the site dimension; a siteId outside INT, unknown or NULL
    matches nothing. ``site_id`` is unique, so no event gains rows."""
    dim = sites.select("site_id", *columns)
    key = strict_int(F.col(site_col))
    joined = events.join(dim, key == dim["site_id"], "left")
    return joined.drop(dim["site_id"])


def enrich_users(events: DataFrame, users: DataFrame, user_col: str = "userId",
                 columns: tuple[str, ...] = ("nickname", "city", "level")) -> DataFrame:
    """Left-join the user dimension on user_id; unique keys, one row per event."""
    dim = users.select("user_id", *columns)
    joined = events.join(dim, F.col(user_col) == dim["user_id"], "left")
    return joined.drop(dim["user_id"])


def enrich_needed_keys(events: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       columns: tuple[str, ...]) -> DataFrame:
    """Enrich from a dimension too large to cache: only dimension rows whose
    keys occur in ``events`` are read into the join (a semi join on the
    distinct fact keys), then joined by a shuffle join."""
    keys = events.select(F.col(fact_key).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
    needed = dim.select(dim_key, *columns).join(keys, dim_key, "left_semi")
    joined = events.join(needed, events[fact_key] == needed[dim_key], "left")
    return joined.drop(needed[dim_key])


def enrich_site_versions(events: DataFrame, versions: DataFrame, ts_col: str = "ts", site_col: str = "siteId") -> DataFrame:
    """Left-join each event to the site version valid at its time (epoch ms):
    ``valid_from <= ts < valid_to`` (open-ended when valid_to is NULL)."""
    # The history is derived from the change log; adaptive execution turns
    # the join into a broadcast once the history's measured size is small.
    dim = versions.select(
        F.col("site_id").alias("_site"), "site_name", "zone_name",
        F.unix_millis("valid_from").alias("_from"), F.unix_millis("valid_to").alias("_to"),
    )
    cond = (
        (strict_int(F.col(site_col)) == dim["_site"])
        & (dim["_from"] <= F.col(ts_col))
        & (dim["_to"].isNull() | (F.col(ts_col) < dim["_to"]))
    )
    return events.join(dim, cond, "left").drop("_site", "_from", "_to")


def interval_pairs(clicks: DataFrame, conversions: DataFrame, lookback: int = 600, key: str = "tid",
                   ts: str = "ts") -> DataFrame:
    """Every (conversion, click) of equal ``key`` with
    ``conversion.ts - lookback <= click.ts <= conversion.ts``.

    Clicks fall in buckets of ``lookback`` seconds; a conversion probes the two
    buckets its band can touch. The join key is (key, bucket), so candidate
    pairs stay within one band even for a very active key. Output columns are
    the click's columns prefixed ``click_`` and the conversion's prefixed
    ``conv_``.
    """
    c = clicks.select(*[F.col(x).alias(f"click_{x}") for x in clicks.columns]).withColumn(
        "_bucket", F.floor(F.col(f"click_{ts}") / F.lit(lookback))
    )
    v = conversions.select(*[F.col(x).alias(f"conv_{x}") for x in conversions.columns])
    first = F.floor((F.col(f"conv_{ts}") - F.lit(lookback)) / F.lit(lookback))
    last = F.floor(F.col(f"conv_{ts}") / F.lit(lookback))
    v = v.withColumn("_bucket", F.explode(F.sequence(first, last)))
    cond = (
        (c[f"click_{key}"] == v[f"conv_{key}"]) & (c["_bucket"] == v["_bucket"])
        & (c[f"click_{ts}"] >= v[f"conv_{ts}"] - F.lit(lookback)) & (c[f"click_{ts}"] <= v[f"conv_{ts}"])
    )
    return c.join(v, cond, "inner").drop("_bucket")

"""Change-data capture from binlog messages.

A message is a JSON envelope with ``data`` (array of row objects, values as
text), ``old`` (previous values of changed columns, aligned with ``data``),
``database``, ``table``, ``type``, ``isDdl``, ``es`` (binlog time, epoch ms),
``ts`` (capture time) and ``id``. DDL, other types and unparseable messages
give no change rows; they never fail the job.

Current state is a keyed ``max_by`` over a total change order, which Spark
aggregates partially on the map side, so a hot key does not gather its
changes into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.jsonvals import field_bigint, field_text, json_object
from clickwell.functions.numbers import strict_bigint, strict_int
from clickwell.functions.once import compute_once
from clickwell.functions.timefmt import epoch_millis_to_timestamp

CHANGE_TYPES = ["INSERT", "UPDATE", "DELETE"]
ROW_SCHEMA = "array<map<string,string>>"

PRODUCT_TABLE = "groupon_merchandise"
SITE_TABLE = "site_zone"

# Columns of a product offer row: name and type.
PRODUCT_COLUMNS = [
    ("groupon_id", "bigint"),
    ("main_site_id", "bigint"),
    ("merchandise_id", "bigint"),
    ("category_id", "bigint"),
    ("category_title", "string"),
    ("merchandise_activity_type", "bigint"),
    ("max_quantity", "bigint"),
    ("limit_quantity", "bigint"),
    ("groupon_sale_price_avg", "bigint"),
    ("merchtype_supplyprice_avg", "bigint"),
    ("deleted", "bigint"),
    ("soldout", "bigint"),
    ("is_operation", "bigint"),
    ("is_supcon", "bigint"),
    ("is_special", "bigint"),
    ("is_direct_partner", "bigint"),
    ("update_time", "string"),
]

CHANGE_ORDER = ["es", "log_partition", "log_offset", "pos"]


def change_rows(binlog: DataFrame, body: str = "message") -> DataFrame:
    """One row per changed database row, in message order."""
    parsed = compute_once(binlog, {"obj": json_object(F.col(body))}, ["log_partition", "log_offset"])
    obj = F.col("obj")
    envelope = parsed.where(obj.isNotNull()).select(
        "log_partition", "log_offset",
        field_text(obj, "database").alias("database"),
        field_text(obj, "table").alias("table_name"),
        field_text(obj, "type").alias("op"),
        F.try_variant_get(obj.getItem("isDdl"), "$", "boolean").alias("_ddl"),
        field_bigint(obj, "es").alias("es"),
        field_bigint(obj, "ts").alias("msg_ts"),
        field_bigint(obj, "id").alias("msg_id"),
        F.try_variant_get(obj.getItem("data"), "$", ROW_SCHEMA).alias("_data"),
        F.try_variant_get(obj.getItem("old"), "$", ROW_SCHEMA).alias("_old"),
    )
    dml = envelope.where(F.col("op").isin(CHANGE_TYPES) & ~F.coalesce(F.col("_ddl"), F.lit(False)))
    exploded = dml.select("*", F.posexplode("_data").alias("pos", "row"))
    return exploded.select(
        "log_partition", "log_offset", "database", "table_name", "op", "es", "msg_ts", "msg_id",
        F.col("pos").cast("int").alias("pos"), "row", F.get(F.col("_old"), F.col("pos")).alias("old"),
    )


def typed_product(row: str = "row") -> list:
    """Typed product columns read from a row map."""
    m = F.col(row)
    return [
        (m.getItem(name) if kind == "string" else strict_bigint(m.getItem(name))).alias(name)
        for name, kind in PRODUCT_COLUMNS
    ]


def append_only_products(changes: DataFrame) -> DataFrame:
    """Inserts and updates of product rows as plain new rows; no state kept."""
    kept = changes.where((F.col("table_name") == PRODUCT_TABLE) & F.col("op").isin("INSERT", "UPDATE"))
    return kept.select(*typed_product(), "es", "op")


def current_products(changes: DataFrame) -> DataFrame:
    """Current product table: per groupon_id the last change by (es,
    log_partition, log_offset, pos) decides; a final DELETE removes the key."""
    keyed = changes.where(F.col("table_name") == PRODUCT_TABLE).withColumn(
        "_gid", strict_bigint(F.col("row").getItem("groupon_id"))
    ).where(F.col("_gid").isNotNull())
    last = keyed.groupBy("_gid").agg(
        F.max_by(F.struct("op", "row"), F.struct(*CHANGE_ORDER)).alias("_last")
    )
    live = last.where(F.col("_last.op") != "DELETE").select(F.col("_last.row").alias("row"))
    return live.select(*typed_product())


def site_changes(changes: DataFrame) -> DataFrame:
    """New names and zones of sites, each valid from its binlog time."""
    of_sites = changes.where((F.col("table_name") == SITE_TABLE) & F.col("op").isin("UPDATE", "INSERT"))
    return of_sites.select(
        strict_int(strict_bigint(F.col("row").getItem("site_id"))).alias("site_id"),
        F.col("row").getItem("site_name").alias("site_name"),
        F.col("row").getItem("zone_name").alias("zone_name"),
        epoch_millis_to_timestamp(F.col("es")).alias("valid_from"),
        "log_partition", "log_offset",
    )


def site_versions(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Version history of each site: the dimension row is its first version,
    each site change a later one valid from its binlog time."""
    initial = sites.select(
        "site_id", "site_name", "zone_name", F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("int").alias("log_partition"), F.lit(None).cast("bigint").alias("log_offset"),
    )
    known = site_changes(changes).join(sites.select("site_id"), "site_id", "left_semi")
    versions = initial.unionByName(known).where(F.col("valid_from").isNotNull())
    distinct = versions.groupBy("site_id", "valid_from", "site_name", "zone_name").agg(
        F.min(F.struct("log_partition", "log_offset")).alias("_pos")
    )
    order = Window.partitionBy("site_id").orderBy(
        F.col("valid_from"), F.col("_pos.log_partition").asc_nulls_first(), F.col("_pos.log_offset").asc_nulls_first()
    )
    following = F.lead(F.col("valid_from")).over(order)
    return distinct.select(
        "site_id", "site_name", "zone_name", "valid_from",
        following.alias("valid_to"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_current"),
    )


def product_versions(changes: DataFrame) -> DataFrame:
    """``op`` and the typed columns of each product offer's states, with the time
    from which each holds (``es``) and that of the next one (``until``, null for
    the last). Of changes at one time the last one counts. A deletion is a state too."""
    keyed = changes.where((F.col("table_name") == PRODUCT_TABLE) & F.col("es").isNotNull()).withColumn("_gid", strict_bigint(F.col("row").getItem("groupon_id")))
    states = keyed.where("_gid is not null").groupBy("_gid", "es").agg(F.max_by(F.struct("op", "row"), F.struct("log_partition", "log_offset", "pos")).alias("_state"))
    until = F.lead("es").over(Window.partitionBy("_gid").orderBy("es"))
    return states.select("es", until.alias("until"), "_state.*").select("es", "until", "op", *typed_product())


def price_changes(changes: DataFrame) -> DataFrame:
    """Every sale-price change of a product offer, re-sent messages once."""
    updates = changes.where(
        (F.col("table_name") == PRODUCT_TABLE) & (F.col("op") == "UPDATE")
        & F.map_contains_key(F.coalesce(F.col("old"), F.create_map().cast("map<string,string>")),
                             "groupon_sale_price_avg")
    ).select(
        strict_bigint(F.col("row").getItem("groupon_id")).alias("groupon_id"),
        "es",
        F.struct(
            strict_bigint(F.col("old").getItem("groupon_sale_price_avg")).alias("old_price"),
            strict_bigint(F.col("row").getItem("groupon_sale_price_avg")).alias("new_price"),
        ).alias("_prices"),
        F.struct("log_partition", "log_offset", "pos").alias("_pos"),
    )
    once = updates.groupBy("groupon_id", "es").agg(F.min_by("_prices", "_pos").alias("_prices"))
    return once.select(
        "groupon_id", epoch_millis_to_timestamp(F.col("es")).alias("changed_at"),
        "_prices.old_price", "_prices.new_price",
    )

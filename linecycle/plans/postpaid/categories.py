"""Standard categories for the free-text attributes of postpaid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, upper, when

from linecycle.functions.labels import label_by_substring, recode
from linecycle.plans import defaults
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, POSTPAID

# Recognised commercial types, and the subset that map directly to a plan family.
PLAN_TYPES = ("BROADBAND", "MOBILE", "B2B")
FAMILY_TYPES = ("BROADBAND", "B2B")

# Maps substrings of the upper-cased plan name to plan families, in order of precedence.
PLAN_FAMILIES = {
    "PLAN XS": "PLAN XS",
    "PLAN S": "PLAN S",
    "AA 25_GB": "PLAN S",
    "PLAN M": "PLAN M",
    "ILI_GB": "PLAN ILIMITADO",
    "ILIM_GB": "PLAN ILIMITADO",
    "ILIMI_GB": "PLAN ILIMITADO",
    "PLAN L": "PLAN L",
    "PLAN XL": "PLAN XL",
    "MÓVIL": "INT MÓVIL",
}

# Days of the month on which a billing cycle closes, in order of precedence.
BILLING_DAYS = (1, 5, 10, 15, 20, 25)

# Maps dealer channels to reporting labels.
CHANNELS = {
    "Tiendas": "Shops",
    "Fuerza De Venta Indirecta": "Dealers",
    "Outbound": "Outbound",
    "Inbound": "Inbound",
    "Kioscos": "Kiosks",
    "Ventas Online": "eCommerce",
    "Tiendas Express": "Express Shops",
    "Cadenas": "Retail",
}

# Maps a client's home department to its sales region.
REGIONS = {
    "Capital D.C.": "Capital",
    "Capital, D.C.": "Capital",
    "Valdora": "Regional Norte",
    "Montelar": "Regional Norte",
    "Ilmería": "Regional Sur",
    "Peñalta": "Regional Sur",
}

# Operators reported by name, followed by the labels for other operators and for lines that were not ported in.
MAIN_COMPETITORS = ("ALFA", "BETA", "GAMA")
OTHER = "OTROS"
NOT_PORTED = "LINEA NUEVA"


def postpaid_plan_families(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Map the plan name, plan type and billing cycle of every postpaid row to standard categories."""
    warehouse = Warehouse(spark, source)
    return warehouse.with_plan(warehouse.movements(POSTPAID, period)).select(
        "row_id", LINE_ID, *plan_categories()
    )


def postpaid_channel_region(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Standardise the sales channel, region, origin operator and gender of every postpaid row."""
    warehouse = Warehouse(spark, source)
    movements = warehouse.with_dealer(
        warehouse.movements(POSTPAID, period), "channel", "region"
    )
    return movements.select("row_id", LINE_ID, *sale_categories())


def plan_categories() -> list[Column]:
    """Return the ``plan_family``, ``plan_type`` and ``cycle`` expressions. Requires plan columns."""
    plan_type = upper("commercial_type")
    family_from_name = label_by_substring(upper("plan_name"), PLAN_FAMILIES, OTHER)
    return [
        when(plan_type.isin(*FAMILY_TYPES), plan_type)
        .otherwise(family_from_name)
        .alias("plan_family"),
        when(plan_type.isin(*PLAN_TYPES), plan_type)
        .otherwise("SIN DEFINIR")
        .alias("plan_type"),
        label_by_substring(
            "bill_cycle", {f"{day:02}": day for day in BILLING_DAYS}, 0
        ).alias("cycle"),
    ]


def sale_categories() -> list[Column]:
    """Return ``channel``, ``region``, ``origin`` and ``gender``. Requires the dealer's channel and region columns."""
    dealer_region = recode("region", {"-2": "IND", None: "REV"}, col("region"))
    origin_mapping = {
        **{operator: operator for operator in MAIN_COMPETITORS},
        None: NOT_PORTED,
    }
    return [
        recode("channel", CHANNELS, OTHER).alias("channel"),
        recode("client_region", REGIONS, dealer_region).alias("region"),
        recode("port_origin", origin_mapping, OTHER).alias("origin"),
        coalesce(upper("client_gender"), lit("SIN CLASIFICAR")).alias("gender"),
    ]

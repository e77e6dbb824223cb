"""Values of country groups computed from their members, and inequality inside countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ordering import exact_quantiles, pin
from panelforge.operators.regional import countries_of, uniquely_named
from panelforge.operators.series import SERIES_KEY, parse_years, rows_per_year

#: Group whose members are all countries.
WORLD = "World"
GROUP = ["group_kind", "group_name"]
#: Names of countries and groups that are sent to every task; more are joined by a shuffle.
BROADCAST_NAMES = 1 << 17


def group_members(economies: DataFrame) -> DataFrame:
    """(group_kind, group_name, country_name): the world, regions and income groups with their countries."""
    kinds = {"region": F.col("region"), "income_group": F.col("income_group"), "world": F.lit(WORLD)}
    groups = F.array(*(F.struct(F.lit(kind).alias("group_kind"), name.alias("group_name")) for kind, name in kinds.items()))
    return countries_of(economies).select(F.col("table_name").alias("country_name"), F.inline(groups)).where("group_name is not null")


def rows_of_groups(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """The panel rows that group figures need: those named like a country or like a group.

    Up to ``BROADCAST_NAMES`` names go to every task, so that no other row is shuffled.
    """
    members = group_members(economies)
    names = pin(members.select(F.explode(F.array("country_name", "group_name")).alias("country_name")).distinct())
    few = names.count() <= BROADCAST_NAMES
    return panel.join(F.broadcast(names) if few else names, "country_name", "left_semi")


def aggregate_groups(clean: DataFrame, economies: DataFrame, series: DataFrame, weight: str) -> DataFrame:
    """Every indicator for every group and year, as the indicator's aggregation method says.

    ``clean`` has one wide row per country_name and indicator_name, with a
    column per year; see :func:`rows_of_groups` for the rows it needs.
    Methods: sum, median, and average weighted by the indicator ``weight`` of
    the same country and year. ``countries`` contributed to a value, ``members`` are
    all countries of the group, ``reported`` is the group's own figure, if any.

    Rows stay wide until they are summed up, and groups and indicators are
    numbered, so that what is stored on the way is smaller than the rows.
    """
    parsed, values = parse_years(clean, SERIES_KEY)
    parsed = pin(parsed)
    members = pin(group_members(economies))
    groups = pin(members.groupBy(*GROUP).agg(F.count("*").alias("members")).withColumn("group", F.monotonically_increasing_id()))
    methods = series.groupBy("indicator_name").agg(F.count("*").alias("rows"), F.first("aggregation_method").alias("method"))
    methods = pin(methods.where("rows = 1").select("indicator_name", "method", F.monotonically_increasing_id().alias("indicator")))
    of_country = members.join(groups, GROUP).groupBy("country_name").agg(F.collect_list("group").alias("groups"))
    weights = parsed.where(F.col("indicator_name") == weight).select(
        "country_name", *(F.when(v > 0, v).alias(f"__w{year}") for year, v in values.items())
    )
    rows = parsed.join(methods, "indicator_name").join(of_country, "country_name").join(weights, "country_name", "left")
    weighted = F.col("method") == "Weighted average"
    cells = {}
    for year, v in values.items():
        w = F.col(f"__w{year}")
        used = v.isNotNull() & (F.col("method").isin("Sum", "Median") | (weighted & w.isNotNull()))
        cells[year] = F.when(used, F.struct(v.alias("value"), w.alias("weight")))
    by_year = rows_per_year(rows.withColumn("country", F.xxhash64("country_name")), ["country", "indicator", "method", "groups"], cells, "cell")
    found = by_year.where("cell is not null").select(F.explode("groups").alias("group"), "indicator", "year", "method", "country", "cell.*")
    keys = ["group", "indicator", "year"]
    medians = exact_quantiles(found.where("method = 'Median'"), keys, "value", (0.5,), ("median",), F.col("country"))
    sums = found.groupBy(*keys, "method").agg(
        F.count("*").alias("countries"),
        F.sum("value").alias("total"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("average"),
    )
    value = F.when(F.col("method") == "Sum", F.col("total")).when(F.col("method") == "Median", F.col("median")).otherwise(F.col("average"))
    own = parsed.join(F.broadcast(groups.select(F.col("group_name").alias("country_name")).distinct()), "country_name", "left_semi")
    reported = rows_per_year(own, SERIES_KEY, values, "reported").withColumnRenamed("country_name", "group_name")
    return (
        sums.join(medians, keys, "left")
        .join(groups, "group")
        .join(methods.drop("method"), "indicator")
        .join(reported, ["group_name", "indicator_name", "year"], "left")
        .select(*GROUP, "indicator_name", "year", value.alias("value"), "countries", "members", "reported")
    )


def district_inequality(values: DataFrame, economies: DataFrame) -> DataFrame:
    """Weighted variance of a measure among each country's districts, and the part that lies between provinces.

    ``values`` has country_name (of a district), measure, value and weight,
    the last two not null and the weight above 0. Countries with a single
    district for a measure are left out; ``between_share`` is null where all
    districts are equal. Means are known before deviations are summed, so
    large values lose no digits.
    """
    codes = economies.select("country_code", "level", "parent_code").distinct()
    provinces = codes.where("level = 'Province'").select(F.col("country_code").alias("province"), F.col("parent_code").alias("country"))
    countries = codes.where("level = 'Country'").select(F.col("country_code").alias("country"))
    districts = uniquely_named(economies).where("level = 'District'").select(F.col("table_name").alias("country_name"), F.col("parent_code").alias("province"))
    placed = pin(values.join(districts, "country_name").join(provinces.join(countries, "country"), "province"))
    by = ["country", "measure"]
    weighted = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    means = placed.groupBy(*by).agg(weighted.alias("mean"), F.count("*").alias("districts"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    province_means = placed.groupBy(*by, "province").agg(weighted.alias("province_mean"))
    known = placed.join(province_means, [*by, "province"]).join(means, by)

    def variance(column: str) -> Column:
        off = F.col(column) - F.col("mean")
        return F.sum(F.col("weight") * off * off) / F.sum("weight")

    spread = known.groupBy(*by, "districts", "mean", "lo", "hi").agg(variance("value").alias("variance"), variance("province_mean").alias("between"))
    return spread.where("districts > 1").select(
        F.col("country").alias("country_code"),
        "measure",
        "districts",
        "mean",
        F.round("variance", 9).alias("variance"),
        F.round("between", 9).alias("between_provinces"),
        F.round(F.when(F.col("lo") < F.col("hi"), F.col("between") / F.col("variance")), 9).alias("between_share"),
    )

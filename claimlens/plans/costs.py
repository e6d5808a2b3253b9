"""What lies behind a difference in cost: the mix of services, prices, volume, or how much care is used.

Three comparisons, each an exact decomposition:

* ``mix_adjusted_cost`` prices every provider's own services at the national
  average, so that a costly mix of procedures doesn't look like a costly provider,
* ``payment_growth_drivers`` splits each procedure's yearly change into volume,
  price and codes that appear or vanish,
* ``geographic_cost_drivers`` splits a state's cost against the nation into
  payment rates and utilization, by means of standardized payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.joins import join_on_keys, sized
from claimlens.plans.gold import smallest_value

PRICE_KEYS = ["hcpcs_code", "place_of_service", "source_year"]


def national_prices(silver: DataFrame) -> DataFrame:
    """Average payment per service of each code, place of service and year, over all priced lines."""
    priced = silver.where(_priced())
    return priced.groupBy(*PRICE_KEYS).agg(
        (F.sum("est_total_medicare_payment") / F.sum("total_services")).alias("national_price"))


def _priced() -> Column:
    return (F.col("total_services") > 0) & F.col("est_total_medicare_payment").isNotNull()


def mix_adjusted_cost(silver: DataFrame) -> DataFrame:
    """Per provider and year: actual payments, the same services at national prices, and their ratio.

    Providers are summed straight from the priced lines, in one shuffle.  The
    specialty is the one of the whole provider-year, lines without a price included.
    """
    prices = sized(national_prices(silver))  # bounded by the codes, not by the lines
    lines = silver.select("rendering_npi", "provider_specialty", *PRICE_KEYS, "total_services", "est_total_medicare_payment",
                          _priced().alias("priced"))
    summed = join_on_keys(lines, prices, PRICE_KEYS, "left").groupBy("rendering_npi", "source_year").agg(
        smallest_value("provider_specialty").alias("provider_specialty"),
        F.sum(F.when(F.col("priced"), F.col("est_total_medicare_payment"))).alias("actual_payment"),
        F.sum(F.when(F.col("priced"), F.col("total_services") * F.col("national_price"))).alias("expected_payment"))
    return summed.where("actual_payment is not null").withColumn("cost_index", safe_divide("actual_payment", "expected_payment"))


def payment_growth_drivers(procedures: DataFrame) -> DataFrame:
    """Change of each procedure's payment against the year before, by volume, price, and entry or exit.

    ``procedures`` has one row per code and year with ``total_services`` and
    ``total_medicare_payment``.  Each row counts once as its own year and once as
    the base of the next year that has any code, so codes that appear or vanish
    need no outer join.
    """
    of_year = procedures.select("hcpcs_code", "source_year", F.coalesce("total_services", F.lit(0)).alias("s"),
                                F.coalesce("total_medicare_payment", F.lit(0.0)).alias("m"))
    years = procedures.select("source_year").distinct()
    by_year = Window.orderBy("source_year")
    steps = F.broadcast(years.select("source_year", F.lag("source_year").over(by_year).alias("before"),  # one row per year
                                     F.lead("source_year").over(by_year).alias("after")))
    none = F.lit(0)
    roles = F.inline(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("source_year")).alias("year"),
                 F.col("s").alias("s1"), F.col("m").alias("m1"), none.cast("bigint").alias("s0"), none.cast("double").alias("m0")),
        F.struct(F.col("after").alias("year"), none.cast("bigint").alias("s1"), none.cast("double").alias("m1"),
                 F.col("s").alias("s0"), F.col("m").alias("m0"))))
    both = (of_year.join(steps, "source_year").select("hcpcs_code", roles).where("year is not null")
            .groupBy("hcpcs_code", "year").agg(*[F.sum(c).alias(c) for c in ("s1", "m1", "s0", "m0")]))
    s1, m1, s0, m0 = map(F.col, ("s1", "m1", "s0", "m0"))
    lasting = (s0 > 0) & (s1 > 0)
    split = lambda effect: F.coalesce(F.when(lasting, effect), F.lit(0.0))
    return both.select(
        "hcpcs_code", F.col("year").alias("source_year"), (m1 - m0).alias("payment_change"),
        split((s1 - s0) * F.try_divide(m0, s0)).alias("volume_effect"),
        split(m1 - s1 * F.try_divide(m0, s0)).alias("price_effect"),
        F.when(lasting, F.lit(0.0)).otherwise(m1 - m0).alias("entry_exit_effect"))


def geographic_cost_drivers(silver: DataFrame) -> DataFrame:
    """Each state's cost per beneficiary line against the nation, as a price index times a utilization index.

    Standardized payments leave out local payment rates, so they compare the use of
    care.  A provider-year belongs to one state, the smallest of its lines' states.
    """
    services = F.col("total_services")
    known = (services.isNotNull() & F.col("total_beneficiaries").isNotNull() & F.col("avg_medicare_payment_amt").isNotNull()
             & F.col("avg_medicare_standardized_amt").isNotNull())
    total = lambda x: F.sum(F.when(known, x))
    sums = ["actual", "standardized", "beneficiaries"]
    providers = silver.groupBy("rendering_npi", "source_year").agg(
        smallest_value("provider_state").alias("provider_state"),
        total(services * F.col("avg_medicare_payment_amt")).alias("actual"),
        total(services * F.col("avg_medicare_standardized_amt")).alias("standardized"),
        total(F.col("total_beneficiaries").cast("bigint")).alias("beneficiaries"))
    states = (providers.where("provider_state != '' and beneficiaries is not null").groupBy("provider_state", "source_year")
              .agg(*[F.sum(c).alias(c) for c in sums]))
    nation = Window.partitionBy("source_year")
    both = states.select("*", *[F.sum(c).over(nation).alias(f"national_{c}") for c in sums])
    ratios = {"payment_per_beneficiary": ("actual", "beneficiaries"),
              "standardized_payment_per_beneficiary": ("standardized", "beneficiaries"), "payment_rate": ("actual", "standardized")}
    indexes = dict(zip(("relative_cost", "utilization_index", "price_index"), ratios.values()))
    return both.select(
        "provider_state", "source_year", *[safe_divide(a, b).alias(name) for name, (a, b) in ratios.items()],
        *[safe_divide(safe_divide(a, b), safe_divide(f"national_{a}", f"national_{b}")).alias(name) for name, (a, b) in indexes.items()])

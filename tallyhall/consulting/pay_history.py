"""Historical payroll, computed from each month's pay terms and the rates in effect at the time.

A month closes at the start of the next month and is paid using the latest terms recorded before then.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from tallyhall.consulting.payroll import REQUIRED_CODES, with_total_pay
from tallyhall.functions.arithmetic import decimal_lit, percent_of, round_to_pesos
from tallyhall.functions.dates import as_of_date, truncate_to_month
from tallyhall.functions.periods import in_period
from tallyhall.operators.lookups import lookup, with_labels
from tallyhall.operators.merging import max_row_per_group
from tallyhall.sources.scratch import materialize

_PAYSLIP_KEYS = ["professional_id", "pay_month"]
_VERSION_ORDER = ["recorded_at", "terms_id"]
_TERM_COLUMNS = [*(f"{name}_id" for name in REQUIRED_CODES), "salary", "commission"]


def compute_back_pay(
    pay_terms: DataFrame, rate_history: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return the months in which pay under the latest terms differs from pay at month close.

    ``paid`` and ``owed`` are 0 if terms are missing or have an unknown code, and null if the salary
    matches no band. ``balance`` is the running total of a professional's non-null adjustments.
    """

    def pay_for_side(side: str) -> Column:
        on_payroll = col("side") == side
        amount = F.max(when(on_payroll, col("total_pay")))
        return when(bool_or(on_payroll), amount).otherwise(0).alias(side)

    # Each professional has one row per month, so window partitions stay small.
    running_total = F.sum("adjustment").over(
        Window.partitionBy("professional_id").orderBy("pay_month")
    )
    return (
        _with_historical_pay(
            _get_paid_and_owed_terms(pay_terms), rate_history, code_labels
        )
        .groupBy(*_PAYSLIP_KEYS)
        .agg(pay_for_side("paid"), pay_for_side("owed"))
        .filter(~col("paid").eqNullSafe(col("owed")))
        .withColumn("adjustment", col("owed") - col("paid"))
        .withColumn("balance", coalesce(running_total, lit(0)))
    )


def compute_cost_by_month(
    pay_terms: DataFrame, rate_history: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Aggregate paid and owed payroll cost by month, profession and contract type.

    Paid and owed amounts are each grouped by the codes in their own terms, so a late contract change
    moves the cost between rows. A salary that matches no band counts toward the headcount and
    ``unpriced``, but is excluded from the totals.
    """

    def build_aggregates(side: str) -> list[Column]:
        matches_side = col("side") == side
        pay = col("total_pay")
        return [
            count_if(matches_side).alias(f"{side}_headcount"),
            count_if(matches_side & pay.isNull()).alias(f"{side}_unpriced"),
            coalesce(F.sum(when(matches_side, pay)), lit(0)).alias(side),
        ]

    return (
        _with_historical_pay(
            _get_paid_and_owed_terms(pay_terms), rate_history, code_labels
        )
        .groupBy("pay_month", "profession_id", "contract_type_id")
        .agg(*build_aggregates("paid"), *build_aggregates("owed"))
        .withColumn("adjustment", col("owed") - col("paid"))
    )


def compute_monthly_pay_changes(
    pay_terms: DataFrame,
    rate_history: DataFrame,
    code_labels: DataFrame,
    month_before: date,
    month_after: date,
) -> DataFrame:
    """Compare each professional's pay at two month closes and break down the change by cause.

    ``salary_effect`` uses the old rates and ``band_effect`` uses the new salary. ``contract_effect``
    is the change in transport bonus, and ``other_effect`` is the residual from commission and rounding.
    """
    in_month_before, in_month_after = (
        in_period(pay_terms, "pay_month", month.year, month.month)
        for month in (month_before, month_after)
    )
    on_time_terms = _truncate_pay_month(
        pay_terms.filter(in_month_before | in_month_after)
    ).filter(_is_recorded_before_close())
    closing_terms = max_row_per_group(
        on_time_terms, _PAYSLIP_KEYS, _VERSION_ORDER + _TERM_COLUMNS
    )

    def pay_at_close(month: date) -> Column:
        pay_components = struct(
            "salary", "commission", "fee_pct", "transport_bonus", "total_pay"
        )
        return F.max(
            when(
                col("pay_month") == truncate_to_month(as_of_date(month)), pay_components
            )
        )

    old, new = col("old"), col("new")
    pay_change = new["total_pay"] - old["total_pay"]
    salary_change = new["salary"] - old["salary"]
    commission = coalesce(old["commission"], decimal_lit(0))
    effects = {
        "salary_effect": round_to_pesos(
            salary_change * (1 + commission) + percent_of(salary_change, old["fee_pct"])
        ),
        "band_effect": round_to_pesos(
            percent_of(new["salary"], new["fee_pct"] - old["fee_pct"])
        ),
        "contract_effect": new["transport_bonus"] - old["transport_bonus"],
    }
    effects["other_effect"] = pay_change - sum(effects.values())
    status = when(old.isNull(), "joined").when(new.isNull(), "left").otherwise("stayed")
    return (
        _with_historical_pay(closing_terms, rate_history, code_labels)
        .groupBy("professional_id")
        .agg(
            pay_at_close(month_before).alias("old"),
            pay_at_close(month_after).alias("new"),
        )
        .select(
            "professional_id",
            status.alias("status"),
            old["total_pay"].alias("pay_before"),
            new["total_pay"].alias("pay_after"),
            pay_change.alias("pay_change"),
            *(
                when(pay_change.isNotNull(), effect).alias(name)
                for name, effect in effects.items()
            ),
        )
    )


def _get_paid_and_owed_terms(pay_terms: DataFrame) -> DataFrame:
    """Return each month's terms by ``side``: latest at close (``paid``) and latest overall (``owed``)."""
    version = struct(*_VERSION_ORDER, *_TERM_COLUMNS)
    return (
        _truncate_pay_month(pay_terms)
        .groupBy(*_PAYSLIP_KEYS)
        .agg(
            F.max(when(_is_recorded_before_close(), version)).alias("paid"),
            F.max(version).alias("owed"),
        )
        .unpivot(_PAYSLIP_KEYS, ["paid", "owed"], "side", "version")
        .select(*_PAYSLIP_KEYS, "side", "version.*")
    )


def _truncate_pay_month(pay_terms: DataFrame) -> DataFrame:
    return pay_terms.withColumn("pay_month", truncate_to_month("pay_month"))


def _is_recorded_before_close() -> Column:
    return col("recorded_at") < add_months("pay_month", 1).cast("timestamp_ntz")


def _with_historical_pay(
    terms: DataFrame, rate_history: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Keep terms with known codes and add their pay. A salary matching multiple bands fails the job."""
    terms = materialize(terms)
    labeled_terms = with_labels(terms, code_labels, *REQUIRED_CODES)
    bands = _get_bands_by_month(rate_history, terms)
    terms_with_bands = lookup(
        labeled_terms, bands, "pay_month", "left", skew_from=terms
    )
    matching_bands = F.filter(
        "bands", lambda band: col("salary").between(band["low"], band["high"])
    )
    error_message = concat_ws(
        " ", lit("salary"), "salary", lit("lies in several bands")
    )
    fee_pct = when(size(matching_bands) > 1, raise_error(error_message)).otherwise(
        get(matching_bands, 0)["pct"]
    )
    return with_total_pay(terms_with_bands.withColumn("fee_pct", fee_pct))


def _get_bands_by_month(rate_history: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the salary bands in effect on the first day of each pay month in ``terms``."""
    months = terms.agg(collect_set("pay_month")).scalar()
    month_start = col("pay_month").cast("timestamp_ntz")
    band = struct(
        col("salary_min").alias("low"), col("salary_max").alias("high"), "pct"
    )
    return materialize(
        rate_history.filter(col("kind") == "salary_band")
        .withColumn("pay_month", explode(months))
        .filter((col("valid_from") <= month_start) & (month_start < col("valid_to")))
        .groupBy("pay_month")
        .agg(collect_list(band).alias("bands"))
    )

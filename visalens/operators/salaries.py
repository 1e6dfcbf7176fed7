"""Salary reports and the salary-versus-approval-rate regression.

The regression is fitted per year from sufficient statistics (``regr_*``
aggregates) in one grouped aggregation: no model object, no driver loop over
years, and the work is a partially aggregated shuffle of a few numbers per
task.  The two-sided p-value of the slope uses the regularized incomplete
beta function of the JVM's commons-math, called through ``reflect``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.operators import quantiles as Q
from visalens.operators.petitions import after_2011, initial_rate, rekeyed_sums

SIGNIFICANCE = 0.05
SENSITIVITY_STEP = 0.1  # the effect of a 10% change


def median_salary(clean_filings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lower median salary per (year, state, employer key).

    ``percentile_approx`` keeps a bounded sketch per group, so even a group
    holding a large share of all filings costs fixed memory; groups under
    ``accuracy`` rows get the exact lower median.
    """
    return clean_filings.groupBy("year", "state", "employer").agg(
        F.percentile_approx("base_salary", 0.5, accuracy).cast("long").alias("salary_median")
    )


def exact_median_salary(clean_filings: DataFrame) -> DataFrame:
    """Exact lower median salary per (year, state, employer key), computed without gathering a group."""
    keys = ["year", "state", "employer"]
    med = Q.exact_lower_median(clean_filings.select(*keys, "base_salary"), keys, "base_salary", "salary_median")
    return med.select(*keys, F.col("salary_median").cast("long"))


def filings_by_year_role(clean_filings: DataFrame) -> DataFrame:
    return clean_filings.groupBy("year", "job_title").agg(F.count(F.lit(1)).cast("long").alias("filings"))


def box_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 x IQR whiskers and outlier count per group.

    Quartiles are exact (``operators.quantiles``, no group in one task); the group
    figures are then joined back to the values (one row per group, so the
    side is small and AQE broadcasts it) for the whisker pass, which also
    carries the quartiles to the output.
    """
    q = Q.exact_quantiles(df.select(*keys, col), keys, col, (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    v = F.col(col).cast("double")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # The group figures ride along through the second pass (one value per
    # group), so no join back to the first aggregate is needed.
    return df.join(q, list(keys), "inner").groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(F.col(col).isNotNull() & ~inside).cast("long").alias("outliers"),
    )


def employer_rates_for_salary(year_state_rates: DataFrame) -> DataFrame:
    """Rates keyed by the salary employer key, one row per raw spelling (not regrouped)."""
    return year_state_rates.select(
        "fiscal_year", "state", F.col("employer").alias("employer_raw"),
        K.employer_key("employer", K.SALARY).alias("employer"), "approval_rate",
    )


def employer_rates_regrouped(clean: DataFrame) -> DataFrame:
    """Rates with counts re-summed per (year, state, salary key), so keys are unique."""
    g = rekeyed_sums(
        after_2011(clean), ["fiscal_year", "state"], K.SALARY, ["initial_approvals", "initial_denials"],
    )
    g = g.withColumn("approval_rate", initial_rate("initial_approvals", "initial_denials"))
    return g.filter(F.col("approval_rate") > 0)


def median_rate_observations(medians: DataFrame, rates: DataFrame) -> DataFrame:
    """(year, median, rate) per match of a median group and a rate row; '' never joins."""
    m = medians.filter(F.col("employer") != F.lit(""))
    r = rates.filter(F.col("employer") != F.lit("")).select(
        F.col("fiscal_year").alias("year"), "state", "employer", "approval_rate"
    )
    return m.join(r, ["year", "state", "employer"], "inner").select(
        "year", F.col("salary_median").cast("double").alias("x"), F.col("approval_rate").alias("y")
    )


def two_sided_t_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom: I_{v/(v+t^2)}(v/2, 1/2)."""
    x = dof / (dof + t * t)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2.0).cast("double"),
        F.lit(0.5).cast("double"),
    ).cast("double")


#: Residuals below this share of the variation are rounding errors of points on a line.
ROUNDING = 1e-12


def ols_by_group(obs: DataFrame, group: str = "year") -> DataFrame:
    """Per group: least-squares fit of y on x with n, mean x, slope, intercept, MSE, R^2, p-value.

    Groups with n < 3, constant x or zero residuals keep n and the mean of x
    and null elsewhere.
    """
    g = obs.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("x").alias("_mean_x"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_syy("y", "x").alias("_syy"),
        F.avg("y").alias("_mean_y"),
    )
    n = F.col("n").cast("double")
    sxx, sxy, syy = F.col("_sxx"), F.col("_sxy"), F.col("_syy")
    sse = syy - F.try_divide(sxy * sxy, sxx)
    ok = (F.col("n") >= 3) & (sxx > 0) & (sse > ROUNDING * syy)
    slope = F.try_divide(sxy, sxx)
    dof = n - 2.0
    t = F.try_divide(slope, F.sqrt(F.try_divide(F.try_divide(sse, dof), sxx)))
    p = two_sided_t_p(t, dof)
    fit = g.select(
        group, "n",
        F.round("_mean_x", 2).alias("mean_salary"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_mean_y") - slope * F.col("_mean_x")).alias("intercept"),
        F.when(ok, F.try_divide(sse, n)).alias("mse"),
        F.when(ok, 1.0 - F.try_divide(sse, syy)).alias("r2"),
        F.when(ok, p).alias("p_value"),
        "_mean_x",
    )
    return fit.select(
        group, "n", "mean_salary", "slope", "intercept", "mse", "r2", "p_value",
        (F.col("p_value") < SIGNIFICANCE).alias("significant"),
        (F.col("slope") * SENSITIVITY_STEP).alias("sensitivity"),
        (F.col("slope") * SENSITIVITY_STEP * F.col("_mean_x")).alias("effect_at_mean"),
    )


def salary_rate_regression(clean_filings: DataFrame, salary_rates: DataFrame) -> DataFrame:
    """Per year, does an employer's median salary predict its approval rate?"""
    obs = median_rate_observations(exact_median_salary(clean_filings), salary_rates)
    return ols_by_group(obs.filter(F.col("y") != 0), "year").orderBy("year")

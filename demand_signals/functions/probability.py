"""Tail probabilities, computed in the JVM by the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def f_test_p_value(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic, or null where it is undefined."""
    x = F.try_divide(denominator_dof, denominator_dof + numerator_dof * statistic).cast(
        "double"
    )
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        denominator_dof / 2.0,
        numerator_dof / 2.0,
    )
    return F.when(
        x.between(0, 1) & (numerator_dof > 0) & (denominator_dof > 0),
        beta.cast("double"),
    )


def t_test_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_test_p_value(statistic * statistic, F.lit(1), degrees_of_freedom)

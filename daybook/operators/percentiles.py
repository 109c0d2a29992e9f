"""Exact percentiles per group, without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from daybook.operators.joins import salted_join
from daybook.operators.ordering import running_totals
from daybook.sources.workspace import freeze


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's row count (``entries``) and the named percentiles of a non-null column.

    Percentile p of n values is the one at position ceiling(p * n / 100) in ascending order.
    """
    histogram = freeze(_build_histogram(df, by, value))
    cumulative = running_totals(histogram, {"_reached": "_rows"}, [value], by)
    group_sizes = histogram.groupBy(*by).agg(F.sum("_rows").alias("_size"))
    joined = salted_join(
        cumulative,
        group_sizes,
        by,
        left_id=value,
        nulls_match=True,
        left_keys_like=histogram,
    )
    return joined.groupBy(*by).agg(*_summary_aggregates(value, percents))


def day_count_percentiles(
    df: DataFrame, by: Sequence[str], days: str, percents: Mapping[str, int]
) -> DataFrame:
    """Like ``exact_percentiles``, plus the ``mean``, for a date difference in days.

    Day counts have bounded cardinality within a group, so a single window is enough.
    """
    window = Window.partitionBy(*by)
    histogram = _build_histogram(df, by, days).withColumns(
        {
            "_reached": F.sum("_rows").over(window.orderBy(days)),
            "_size": F.sum("_rows").over(window),
        }
    )
    mean = F.sum(col(days) * col("_rows")) / F.sum("_rows")
    return histogram.groupBy(*by).agg(
        *_summary_aggregates(days, percents), mean.alias("mean")
    )


def _build_histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*by, value).agg(count("*").alias("_rows"))


def _summary_aggregates(value: str, percents: Mapping[str, int]) -> list[Column]:
    def percentile(percent: int) -> Column:
        return F.min(when(col("_reached") * 100 >= col("_size") * percent, col(value)))

    percentile_cols = [
        percentile(percent).alias(name) for name, percent in percents.items()
    ]
    return [F.sum("_rows").alias("entries"), *percentile_cols]

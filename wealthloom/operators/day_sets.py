"""Sets of calendar days per key, stored as bitmasks with one bit per day and one row per month.

Rosters and presence checks only need a boolean per day. Packing deduplicates such data and
shrinks it about 30x in the first aggregation, which keeps downstream joins and windows small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
    when,
)

from wealthloom.functions.dates import month_start

_DAYS_IN_MONTH = 31


def day_bit(day: Column | str) -> Column:
    """Return a bitmask with only the bit for this day of the month set."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def pack_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to ``(keys, month, days)``, where ``days`` has a bit set for each ``dt``."""
    by_month = df.groupBy(*keys, month_start("dt").alias("month"))
    return by_month.agg(bit_or(day_bit("dt")).alias("days"))


def merge_days(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the day bitmasks for each key and month with a bitwise OR."""
    return packed.groupBy(*keys, "month").agg(bit_or("days").alias("days"))


def contains_day(mask: Column | str, day: Column | str) -> Column:
    """Check whether a month's bitmask includes ``day``, which must fall in that month."""
    return bit_get(mask, dayofmonth(day) - 1) == 1


def consecutive_day_ranges(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, first_dt, last_dt)`` for each maximal range of consecutive days."""
    mask = col("days")
    starts = bitmask_to_dates(mask.bitwiseAND(bitwise_not(shiftleft(mask, 1))))
    ends = bitmask_to_dates(mask.bitwiseAND(bitwise_not(shiftright(mask, 1))))
    segments = packed.select(
        *keys, inline(arrays_zip(starts, ends)).alias("first_dt", "last_dt")
    )

    # Ranges are split at month boundaries, so merge adjacent segments (gaps and islands).
    window = Window.partitionBy(*keys).orderBy("first_dt")
    follows_gap = datediff("first_dt", lag("last_dt").over(window)) > 1
    return (
        segments.withColumn("after_pause", follows_gap)
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"))
        .drop("run")
    )


def bitmask_to_dates(mask: Column) -> Column:
    """Convert set bits to dates. Most months have one range, so a single bit skips the search."""
    offsets = sequence(lit(0), lit(_DAYS_IN_MONTH - 1))
    set_offsets = F.filter(offsets, lambda offset: bit_get(mask, offset) == 1)
    day_offsets = when(bit_count(mask) == 1, array(bit_count(mask - 1))).otherwise(
        set_offsets
    )
    return transform(day_offsets, lambda offset: date_add("month", offset))

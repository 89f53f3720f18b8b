"""Payment delays of offices from small stored summaries.

A summary is a quantile sketch of an office's delays. Sketches merge, so the delays
of any set of offices are answered from the stored table alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.parsing import wall_clock_micros
from loanscope.operators.scoring import DEFAULT_CATEGORY, filter_category, typed_lines

#: Sketch size; the rank error is about 0.3 % of the rows, also after merging.
SKETCH_SIZE = 1000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
MICROS_PER_DAY = 86_400_000_000


def delay_summaries(ledger: DataFrame, uploads: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One small row per office: ``(oficina, n, sketch)`` of days from due to paid.

    Early payments count as negative, fractions of days count; repeated lines count
    once. Lines of workbooks without an office are left out.
    """
    lines = typed_lines(filter_category(ledger, category), keep=["source_file"]).where("due IS NOT NULL AND paid IS NOT NULL").dropDuplicates(["seq"])
    delay = (wall_clock_micros(F.col("paid")) - wall_clock_micros(F.col("due"))) / MICROS_PER_DAY
    offices = uploads.select("source_file", "oficina").where("oficina IS NOT NULL")
    return lines.select("source_file", delay.alias("delay")).join(offices, "source_file").groupBy("oficina").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch")
    )


def delay_quantiles(summaries: DataFrame, by: Sequence[str] = (), quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """``(by..., p, n, delay_days)``: quantiles over all summaries of each ``by`` together."""
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")).where("n > 0")
    answers = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("delay_days")) for p in quantiles])
    return merged.select(*by, "n", F.inline(answers)).select(*by, "p", "n", "delay_days")


def compare_offices(summaries: DataFrame) -> DataFrame:
    """Delay quantiles of every office, ``own``, and of all the ``others`` together.

    The others of an office are those before it and those after it in order of name.
    """
    order = Window.orderBy("oficina")
    sides = [order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)]
    parts = [summaries.select("oficina", F.lit("own").alias("scope"), "n", "sketch")]
    for side in sides:
        merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(side)
        parts.append(summaries.select("oficina", F.lit("others").alias("scope"), F.sum("n").over(side).alias("n"), merged.alias("sketch")).where("n IS NOT NULL"))
    together = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return delay_quantiles(together, ["oficina", "scope"]).select("oficina", "scope", "p", "n", "delay_days")

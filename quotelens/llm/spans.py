"""Merge and cut out byte ranges of texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def merge_spans(spans: DataFrame, keys: Sequence[str], filler: Column) -> DataFrame:
    """Per key, ``cuts``: the maximal runs covered by the rows' ranges ``[start, end)``, in order.

    Each run has ``start``, ``end`` and the ``filler`` of the range that opens it.
    """
    in_order = Window.partitionBy(*keys).orderBy("start", desc("end"), "filler")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens_run = coalesce(col("start") > reach, lit(True))
    flagged = spans.withColumn("filler", filler).withColumn("opens_run", opens_run)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("run", count_if("opens_run").over(so_far))
    runs = numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max(when(col("opens_run"), col("filler"))).alias("filler"),
    )
    cuts = sort_array(collect_list(struct("start", "end", "filler")))
    return runs.groupBy(*keys).agg(cuts.alias("cuts"))


def replace_spans(text: Column, cuts: Column) -> Column:
    """The UTF-8 bytes of ``text`` with each run of ``merge_spans`` replaced by its filler."""

    def rebuild(data: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return data.substr(start + 1, coalesce(end, length(data)) - start).cast(
                "string"
            )

        def from_cut(cut: Column, number: Column) -> Column:
            return concat(
                cut["filler"], between(cut["end"], get(cuts, number + 1)["start"])
            )

        head = between(lit(0), get(cuts, 0)["start"])
        return concat(head, array_join(transform(cuts, from_cut), ""))

    # As the variable of a lambda the bytes are copied once, and not once for every cut.
    rebuilt = transform(array(text.cast("binary")), rebuild)[0]
    return when(cuts.isNull(), text).otherwise(rebuilt).cast("binary")

"""Mixing sources to target weights along a training run whose mix changes over time.

Every source has a schedule: its weight at evenly spaced moments of the run, linear between
them.  The schedule's integral says how many of the source's words must have been used by any
moment.  Documents of a source are lined up in a fixed random order; where a document lies in
that line is inverted through the integral into the moment at which the run reaches it.
Sorting by that moment gives the training order.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.operators.numbering import number_rows, prefix_sums

#: Weights at the start, middle and end of the run, given to the sources in turn.  Over the
#: whole run they come to 3, 1 and 2: the first kind fades out, the second comes in late.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))
#: Documents that one running sum covers on average; hot sources are spread over many sums.
DOCUMENTS_A_SUM = 10_000


def word_count(text: str | Column = "text") -> Column:
    """Words set apart by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weight_of(schedule: Sequence[float]) -> float:
    """The schedule's mean over the run."""
    return sum(a + b for a, b in zip(schedule, schedule[1:])) / 2 / (len(schedule) - 1)


def moment_of(share: Column, schedule: Sequence[float]) -> Column:
    """The moment (0 to 1) by which a source must have given this share (0 to 1) of its words."""
    steps, before, moment = len(schedule) - 1, 0.0, F.lit(0.0)
    for a, b in zip(schedule, schedule[1:]):
        area = (a + b) / 2
        want = F.least(F.greatest(share * weight_of(schedule) * steps - before, F.lit(0.0)), F.lit(area))
        # The root of a*x + (b - a)/2*x*x = want, in the form that holds for a = b as well.
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * want, F.lit(0.0)))
        moment += F.when(want > 0, F.least(2 * want / (a + root), F.lit(1.0))).otherwise(0.0) / steps
        before += area
    return moment


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float, repeats: float) -> DataFrame:
    """Adds ``_kind`` (the schedule's number) and ``target`` to one row per source.

    Targets are in proportion to weight but at most ``repeats`` times the source's size; what
    a full source can't give is shared among the others by weight until none is above.
    """
    weights = F.array(*[F.lit(weight_of(s)) for s in schedules])
    ranked = (number_rows(sizes, [F.col("_source")], "_rank", start=0)
              .withColumn("_kind", (F.col("_rank") % len(schedules)).cast("int"))
              .withColumns({"_weight": F.element_at(weights, F.col("_kind") + 1), "_most": F.col("source_size") * float(repeats)}))
    # Sources fill up in the order of size to weight.  With the first ones full, the rest share
    # what is left at one rate; the right number of full sources gives the highest rate that fits.
    filled = prefix_sums(ranked, [F.col("_most") / F.col("_weight"), F.col("_source")], ["_most", "_weight"])
    total, weight = ranked.agg(F.sum("source_size") * float(share), F.sum("_weight")).first()
    rate = (F.lit(total or 0.0) - F.col("_most_before")) / (F.lit(weight or 1.0) - F.col("_weight_before"))
    fits = filled.select(rate.alias("rate"), "_most", "_weight").where("rate * _weight <= _most")
    best = fits.agg(F.max("rate")).first()[0]
    target = F.col("_most") if best is None else F.least("_most", F.lit(best) * F.col("_weight"))
    return ranked.select("_source", "source_size", "_kind", target.alias("target"))


def plan_mix(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = 1.5,
             repeats: float = 2.0, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``moments`` to every document.

    Schedules go to the sources by code point, those without a source last as one of their
    own.  All targets together are ``share`` times all words.  Documents are taken whole:
    as often as the target holds the source, and once more for the first of them until the
    rest is met to within half a document.  ``moments`` has one entry (0 to 1) per copy.
    Null and blank texts have size 0 and add nothing; an empty table gives an empty result.
    Equal inputs give equal results however they are partitioned; columns already named
    like the new ones are replaced.
    """
    sums = max(256, -(-docs.count() // DOCUMENTS_A_SUM))
    sized = docs.withColumns({
        "size": word_count(text), "_order": F.xxhash64(F.col(key), F.col(text)),
        "_source": F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source)))})
    sized = sized.withColumn("_part", F.pmod("_order", F.lit(sums)))
    parts = sized.groupBy("_source", "_part").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_source", "_part", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    targets = source_targets(parts.groupBy("_source").agg(F.sum("_words").alias("source_size")), schedules, share, repeats)
    within = Window.partitionBy("_source", "_part").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
    # One row per source and running sum: it meets the documents where their running sums are made.
    known = starts.join(targets, "_source")
    placed = (sized.drop("source_size", "target", "copies", "taken", "moments").join(known, ["_source", "_part"])
              .withColumn("_start", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    copies = whole + (F.col("_start") + F.col("size") / 2 < rest).cast("int")
    placed = placed.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))

    def moment(copy: Column) -> Column:
        place = (copy * F.col("source_size") + F.col("_start") + F.col("size") / 2) / F.col("target")
        result = moment_of(place, schedules[-1])
        for kind, schedule in enumerate(schedules[:-1]):
            result = F.when(F.col("_kind") == kind, moment_of(place, schedule)).otherwise(result)
        return result

    moments = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment)).otherwise(F.array())
    return placed.withColumn("moments", moments).drop("_order", "_source", "_part", "_before", "_start", "_kind")


def in_training_order(planned: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per copy that the mix takes, range-sorted by ``moment``."""
    return (planned.withColumn("moment", F.explode("moments")).drop("moments")
            .orderBy("moment", key))

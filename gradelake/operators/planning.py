"""Course demand in a coming term, for planning rooms and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.reports import course_enrollment_by_term, term_index
from gradelake.sources.tables import stored
from gradelake.sources.warehouse import Warehouse

#: Weight of a term in a course's share of demand, against the term after it.
FADING = 0.95


def expected_total(totals: dict[int, int], target: int) -> float:
    """All attempts expected in the term ``target``, from those of earlier ones.

    The last term of the same semester grows by as much per year as the last
    term did; where a year before is missing, it is taken as it was.
    ``totals`` is keyed by ``term_index``: two a year.
    """
    if not totals:
        return 0.0
    last = max(totals)
    growth = totals[last] / totals[last - 2] if last - 2 in totals else 1.0
    alike = max((t for t in totals if (target - t) % 2 == 0), default=last)
    return totals[alike] * growth ** ((target - alike) // 2)


def course_demand_forecast(wh: Warehouse, term: str) -> DataFrame:
    """(course_code, forecast) for each stored course: its share of earlier
    attempts, recent terms counting more, of the total expected in ``term``.

    ``term`` is a label such as 'Genap 2024/2025' and needn't be stored yet.
    Only earlier terms count; those without a year or semester don't.  A course
    never taken has the forecast 0.
    """
    semester, years = term.split(" ")
    target = 2 * int(years.split("/")[0]) + (semester == "Genap")
    at = term_index(F.col("academic_year"), F.col("semester"))
    times = wh.term_dim.where("semester is not null").groupBy("term_label").agg(F.min(at).alias("at")).where(F.col("at") < target)
    demand = stored(course_enrollment_by_term(wh).join(times, "term_label").select("course_code", "at", "attempts"), "demand")
    # One number per term of the calendar.
    totals = {r["at"]: r["n"] for r in demand.groupBy("at").agg(F.sum("attempts").alias("n")).collect()}
    faded = F.sum(F.col("attempts") * F.pow(F.lit(FADING), F.lit(target) - F.col("at")))
    whole = sum(n * FADING ** (target - t) for t, n in totals.items())
    shares = demand.groupBy("course_code").agg((faded / (whole or 1.0)).alias("share"))
    forecast = F.coalesce(F.col("share") * expected_total(totals, target), F.lit(0.0))
    return wh.course_dim.select("course_code").distinct().join(shares, "course_code", "left").select("course_code", forecast.alias("forecast"))

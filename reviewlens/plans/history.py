"""How ratings and complaints change over time.

Reviews are first summed up by day, month or quarter. What follows compares these few sums
of an app, so that an app with very many reviews costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.common import utc_date
from reviewlens.operators.features import with_terms
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.records import nouns_from_tags
from reviewlens.operators.stats import top_per_group
from reviewlens.plans.common import current_values, job_folder, materialize, stopword_list
from reviewlens.sources.tables import Tables

BEFORE = (Window.unboundedPreceding, -1)
#: Products of two whole numbers stay exact up to 38 digits.
WHOLE = "decimal(19,0)"


def turning_points(reviews: DataFrame) -> DataFrame:
    """The day that best divides each app's ratings into an earlier and a later level.

    ``reviews`` has ``app_id, score, at``; rows without a score or time are ignored. Of all ways to
    cut an app's days in two, the one is chosen that explains most of the variance of its scores. An
    app whose mean never changes, or with one day only, has no turning point.
    """
    days = (reviews.where("score IS NOT NULL AND at IS NOT NULL").groupBy("app_id", utc_date("at").alias("turning_day"))
            .agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    app = Window.partitionBy("app_id")
    earlier = app.orderBy("turning_day").rowsBetween(*BEFORE)
    cuts = days.select(
        "app_id", "turning_day", F.sum("n").over(earlier).alias("n_earlier"), F.sum("total").over(earlier).alias("earlier"),
        F.sum("n").over(app).alias("n_all"), F.sum("total").over(app).alias("all")).where("n_earlier IS NOT NULL")
    cuts = cuts.select("app_id", "turning_day", "n_earlier", "earlier", (F.col("n_all") - F.col("n_earlier")).alias("n_later"),
                       (F.col("all") - F.col("earlier")).alias("later"))
    whole = lambda name: F.col(name).cast(WHOLE)
    gap = (whole("later") * whole("n_earlier") - whole("earlier") * whole("n_later")).cast("double")
    valued = cuts.withColumn("value", gap * gap / F.col("n_earlier") / F.col("n_later"))
    # Values that differ only by rounding count as equal, and the earliest day decides.
    best = valued.withColumn("best", F.max("value").over(app)).where("value > 0 AND value >= best * (1 - 1e-9D)")
    first = best.groupBy("app_id").agg(F.min(F.struct("turning_day", "n_earlier", "earlier", "n_later", "later")).alias("c"))
    return first.select("app_id", "c.turning_day", "c.n_earlier", (F.col("c.earlier") / F.col("c.n_earlier")).alias("mean_earlier"),
                        "c.n_later", (F.col("c.later") / F.col("c.n_later")).alias("mean_later"))


def rating_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date the bad release or campaign that changed an app's ratings most."""
    return turning_points(current_values(Tables(spark, tables_dir).store_reviews, "app_id", "score", "at"))


def _month_number(ts: str) -> Column:
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def ratings_as_known(records: DataFrame) -> DataFrame:
    """Each app's rating as it stood at the end of every month, from records fetched until then.

    A review is in the state of its newest record until a later month brings another. So each such
    record adds its review to its app in one month and takes it away in another, and running sums over
    these changes give all months without repeating a review for each. ``n_new`` counts reviews
    first fetched in the month; ``n_rescored`` those whose score, null included, was another in
    the month before.
    """
    fetched = _month_number("fetched_at")
    last = records.agg(F.max(fetched)).first()[0] or 0
    monthly = records.withColumn("review_id", F.struct("review_id", fetched.alias("month")))
    known = current_values(monthly, "app_id", "score").select("review_id.*", "app_id", "score")
    review = Window.partitionBy("review_id").orderBy("month")
    first = F.lag("month").over(review).isNull()
    versions = known.select(
        "app_id", "month", "score", F.lead("month").over(review).alias("until"), first.cast("int").alias("is_new"),
        (~first & ~F.lag("score").over(review).eqNullSafe(F.col("score"))).cast("int").alias("is_rescored"))

    rated, score, none = F.col("score").isNotNull().cast("int"), F.coalesce("score", F.lit(0)), F.lit(0)

    def change(month: str, sign: int, new: Column, rescored: Column) -> Column:
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("n"), (sign * rated).alias("rated"),
                        (sign * score).alias("total"), new.alias("new"), rescored.alias("rescored"))

    both = F.array(change("month", 1, F.col("is_new"), F.col("is_rescored")), change("until", -1, none, none))
    sums = ("n", "rated", "total", "new", "rescored")
    changes = (versions.select("app_id", F.inline(both)).where("month IS NOT NULL").groupBy("app_id", "month")
               .agg(*(F.sum(c).alias(c) for c in sums)))
    app = Window.partitionBy("app_id").orderBy("month")
    upto = app.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select("app_id", "month", "new", "rescored", *(F.sum(c).over(upto).alias(c) for c in sums[:3]),
                            F.coalesce(F.lead("month").over(app) - 1, F.lit(last)).alias("through")).where("n > 0")
    # A month without changes keeps the state before.
    every = states.withColumn("at", F.explode(F.sequence("month", "through")))
    changed = F.col("at") == F.col("month")
    return every.select(
        "app_id", F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("month"),
        F.col("n").alias("n_reviews"), F.try_divide("total", "rated").alias("mean_score"),
        F.when(changed, F.col("new")).otherwise(0).alias("n_new"),
        F.when(changed, F.col("rescored")).otherwise(0).alias("n_rescored"))


def rating_as_known_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past ratings as a reader saw them then, before later fetches and edits changed them."""
    return ratings_as_known(Tables(spark, tables_dir).store_reviews)


def rising_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per app and quarter, the ``k`` terms whose share of reviews rose most over all earlier quarters.

    ``reviews`` has ``app_id, at, filtered_nouns_str``. A review counts once for each of its terms.
    Only rises are listed, and an app's first quarter has nothing to compare with. Within a quarter all
    differences have one common denominator, so their numerators are compared, exactly.
    """
    day = utc_date("at")
    rows = with_terms(reviews.where("at IS NOT NULL")).select(
        "app_id", (F.year(day) * 4 + F.quarter(day) - 1).alias("number"), F.array_distinct("terms").alias("terms"))
    app, term = (Window.partitionBy(*keys).orderBy("number").rowsBetween(*BEFORE) for keys in (["app_id"], ["app_id", "term"]))
    quarters = (rows.groupBy("app_id", "number").agg(F.count("*").alias("n"))
                .withColumn("n_before", F.sum("n").over(app)).where("n_before IS NOT NULL"))
    counts = (rows.select("app_id", "number", F.explode("terms").alias("term")).groupBy("app_id", "number", "term")
              .agg(F.count("*").alias("has")).withColumn("had", F.coalesce(F.sum("has").over(term), F.lit(0))))
    whole = lambda name: F.col(name).cast(WHOLE)
    risen = (counts.join(quarters, ["app_id", "number"])
             .withColumn("rise", whole("has") * whole("n_before") - whole("had") * whole("n")).where("rise > 0"))
    return top_per_group(risen, ("app_id", "number"), [F.desc("rise"), F.col("term")], k).select(
        "app_id", F.format_string("%04dQ%d", F.floor(F.col("number") / 4), F.col("number") % 4 + 1).alias("quarter"),
        "rank", "term", (F.col("has") / F.col("n")).alias("share"), (F.col("had") / F.col("n_before")).alias("earlier_share"))


def emerging_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot new problems: nouns that low-rated reviews mention more than they used to."""
    tables, keep = Tables(spark, tables_dir), ("app_id", "score", "at")
    prep = prepare_reviews(current_values(tables.store_reviews, *keep), nouns_from_tags(tables.review_tags),
                           stopword_list(tables), keep)
    return rising_terms(materialize(prep.where("label = 0"), job_folder(spark, "emerging_complaints"), "low_rated"))

"""The rating audit: lexicon, polarity counts, contradiction flags, ratings.

A review *contradicts* its stars when its words lean the other way: an
*inflated* review has four or five stars but more negative than positive
lexicon words; a *deflated* review has one to three stars but more positive
words. This is a heuristic: the lexicon is learned from the same stars it then
judges, so flagged reviews are "contradictory", not "fake".

The lexicon is at most vocabulary-sized, so it is broadcast (after a size
check); per-review counts are an explode, a broadcast join and a regrouping
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import split_tokens
from reviewlens.operators.joins import bounded_broadcast

INFLATED = "inflated"
DEFLATED = "deflated"


def polarity_lexicon(coefficients: DataFrame, coef_col: str = "coefficient") -> DataFrame:
    """``term, polarity``: +1 above zero, -1 below; exact zeros are left out.

    The whole vocabulary takes part; there is no magnitude cut-off.
    """
    return (coefficients.where(F.col(coef_col) != 0)
            .select("term", F.signum(coef_col).cast("int").alias("polarity"), coef_col))


def closed_form_lexicon(stats: DataFrame) -> DataFrame:
    """``term, polarity, coefficient`` from label-split counts of kept terms.

    ``stats`` holds ``term, n_pos, n_neg`` (occurrences in rows labelled 1 and
    0). With totals P, N over the kept terms and V kept terms, the sign of
    ``d = (p+1)(N+V) - (n+1)(P+V)`` is the polarity, computed exactly in
    decimal integers; ``coefficient = ln((p+1)(N+V) / ((n+1)(P+V)))``. Terms
    with ``d = 0`` are left out. The totals are a one-row aggregate used as a
    scalar.
    """
    totals = stats.agg(F.sum("n_pos").alias("P"), F.sum("n_neg").alias("N"),
                       F.count("*").alias("V")).first()
    big_p, big_n, v = int(totals["P"] or 0), int(totals["N"] or 0), int(totals["V"] or 0)
    dec = "decimal(38,0)"
    p1 = (F.col("n_pos") + 1).cast(dec)
    n1 = (F.col("n_neg") + 1).cast(dec)
    d = p1 * F.lit(big_n + v).cast(dec) - n1 * F.lit(big_p + v).cast(dec)
    coef = (F.log(F.col("n_pos") + 1) + F.lit(_ln(big_n + v))
            - F.log(F.col("n_neg") + 1) - F.lit(_ln(big_p + v)))
    return (stats.select("term", d.alias("_d"), coef.alias("coefficient"))
            .where(F.col("_d") != 0)
            .select("term", F.when(F.col("_d") > 0, 1).otherwise(-1).cast("int").alias("polarity"),
                    "coefficient"))


def _ln(x: int) -> float:
    import math
    return math.log(x) if x > 0 else float("-inf")


def polarity_counts(prepared: DataFrame, lexicon: DataFrame,
                    text_col: str = "filtered_nouns_str",
                    keep=("app_id", "score")) -> DataFrame:
    """``review_id, keep..., pos, neg``: lexicon hits per review, repeats counted.

    Tokens are the whitespace-separated pieces of ``text_col`` compared exactly
    with lexicon terms. A review without hits, or with empty text, gets 0 and 0.
    Tokens are exploded and looked up in the size-checked broadcast lexicon;
    a review's tokens are adjacent, so the regrouping is combined map-side and
    moves one row per review. (Testing membership inside each row with a
    higher-order filter measured about four times slower.)
    """
    lex = bounded_broadcast(lexicon.select(F.col("term").alias("_tok"), "polarity"))
    exploded = prepared.select("review_id", *keep,
                               F.explode_outer(split_tokens(text_col)).alias("_tok"))
    hit_rows = exploded.join(lex, "_tok", "left")
    return hit_rows.groupBy("review_id", *keep).agg(
        F.count_if(F.col("polarity") == 1).cast("long").alias("pos"),
        F.count_if(F.col("polarity") == -1).cast("long").alias("neg"))


def contradiction_flag(score="score", pos="pos", neg="neg"):
    """'inflated' for 4-5 stars with pos < neg, 'deflated' for 1-3 stars with
    pos > neg, else null (ties, other scores and null scores)."""
    s, p, n = F.col(score), F.col(pos), F.col(neg)
    return (F.when(s.isin(4, 5) & (p < n), F.lit(INFLATED))
            .when(s.isin(1, 2, 3) & (p > n), F.lit(DEFLATED))
            .otherwise(F.lit(None).cast("string")))


def presence_flag(score="score", pos="pos", neg="neg"):
    """The rule as first planned: 4-5 stars with any negative word is inflated,
    1-2 stars with any positive word is deflated; three stars is exempt."""
    s, p, n = F.col(score), F.col(pos), F.col(neg)
    return (F.when(s.isin(4, 5) & (n > 0), F.lit(INFLATED))
            .when(s.isin(1, 2) & (p > 0), F.lit(DEFLATED))
            .otherwise(F.lit(None).cast("string")))


def flag_contradictions(counts: DataFrame) -> DataFrame:
    return counts.withColumn("flag", contradiction_flag())


def flag_by_presence(counts: DataFrame) -> DataFrame:
    return counts.withColumn("flag", presence_flag())


def remove_contradictions(flags: DataFrame) -> DataFrame:
    """Rows whose flag is null, null scores included."""
    return flags.where(F.col("flag").isNull())


def contradiction_examples(flags: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` flagged reviews with the smallest ``review_id`` per flag.

    The filter on ``rank <= n`` becomes a partial window group limit before
    the shuffle, so at most ``n`` rows per flag and partition move.
    """
    w = Window.partitionBy("flag").orderBy("review_id")
    return (flags.where(F.col("flag").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def with_all_apps(df: DataFrame, group: str, aggs: list) -> DataFrame:
    """Aggregate per ``group`` plus one row with ``group`` null for all rows.

    ``rollup`` computes both levels from one partial aggregation. The group
    column must not hold nulls of its own (app ids never do).
    """
    return df.rollup(group).agg(*aggs)


def rating_before_after(flags: DataFrame, group: str = "app_id",
                        flag_counts: str = "total") -> DataFrame:
    """Per ``group`` and overall: rows, flag counts and the mean non-null score
    before and after dropping flagged rows (null when nothing remains)."""
    return with_all_apps(flags, group, before_after(flag_counts))


def before_after(flag_counts: str = "total") -> list:
    """The aggregates of ``rating_before_after``, for any grouping of flagged rows."""
    kept_score = F.when(F.col("flag").isNull(), F.col("score"))
    aggs = [F.count("*").alias("n_reviews")]
    if flag_counts == "total":
        aggs.append(F.count_if(F.col("flag").isNotNull()).cast("long").alias("n_flagged"))
    else:
        aggs += [F.count_if(F.col("flag") == INFLATED).cast("long").alias("n_inflated"),
                 F.count_if(F.col("flag") == DEFLATED).cast("long").alias("n_deflated")]
    aggs += [F.avg("score").alias("mean_before"), F.avg(kept_score).alias("mean_after")]
    return aggs

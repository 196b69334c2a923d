"""Studies of reviews, releases, developers and the catalogue: one question each, answered from the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmart.functions import parse_review_time, price_from_text, round2, trim_spaces
from appmart.functions.text import distinct_words
from appmart.operators import history as history_ops
from appmart.operators import staging as stg
from appmart.operators.copies import find_copies
from appmart.operators.dedup import keep_first, keep_top_n
from appmart.operators.history import presence_changes, value_changes
from appmart.operators.similar_texts import most_similar, word_weights
from appmart.plans.common import inputs, store_table
from appmart.plans.serving import clean_reviews
from appmart.plans.warehouse import (
    WAREHOUSE, fact_reviews_full, land_review_batches, landing_catalog, snapshot_developers, stg_apps, stg_reviews,
)


def copied_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews whose words are nearly those of an earlier review, which points to bought or automated ratings.

    Texts of fewer than ten different words are left out, because they agree
    by chance. See :func:`appmart.operators.copies.find_copies`.
    """
    # The app goes with the id, so that staging is computed once.
    found = find_copies(stg_reviews(spark, data_dir).select(
        F.struct("review_id", "app_id").alias("id"), F.col("reviewed_at").alias("time"), F.col("review_text").alias("text")
    ))
    return found.select("id.review_id", "id.app_id", F.col("copy_of.review_id").alias("copy_of"),
                        F.col("copy_of.app_id").alias("copied_app_id"), "similarity")


def complaint_terms(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The words most typical of each app's low-rated reviews (two stars or less).

    A word's excess is the number of low-rated reviews with it beyond what an
    even spread over the app's reviews would give. Counts are per app and
    word, so an app with a large share of all reviews spreads over all tasks.
    """
    reviews = stg_reviews(spark, data_dir).select("app_id", (F.col("rating") <= 2).alias("low"), "review_text")
    totals = reviews.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("low").alias("l"))
    words = (
        reviews.select("app_id", "low", F.explode(distinct_words("review_text")).alias("word"))
        .groupBy("app_id", "word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("low").alias("n_low"))
        .where("n_low > 0")
        .join(totals, "app_id")
    )
    # Compared in whole numbers, so that equal words tie exactly.
    n_low, n, n_reviews, low = (F.col(c).cast("decimal(19,0)") for c in ("n_low", "n", "n_reviews", "l"))
    scored = words.withColumn("_beyond", n_low * n - n_reviews * low).where("_beyond > 0")
    return keep_top_n(scored, ["app_id"], [F.desc("_beyond"), F.desc("n_low"), "word"], most, "term_rank").select(
        "app_id", "term_rank", "word", "n_reviews", "n_low",
        (F.col("n_low") - F.col("n_reviews").cast("double") * F.col("l") / F.col("n")).alias("excess"),
    )


def release_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of every app release, and its change from the release before.

    The release is the one that the staged copy of a review names; batches
    don't name any. Releases follow each other by their first review.
    """
    (records,) = inputs(spark, data_dir, "review_records")
    files = records.select(F.col("source_file").alias("_source_file")).distinct()
    batches = land_review_batches(spark, data_dir).join(files, "_source_file", "left_anti")
    landed = records.withColumns({
        "_loaded_at": F.col("file_time"), "_source_file": F.col("source_file"), "_line_no": F.col("line_no"),
    }).select(*batches.columns, trim_spaces("reviewCreatedVersion").alias("version"))
    rows = landed.unionByName(batches, allowMissingColumns=True)
    valid = stg.valid_reviews(stg.typed_landing_reviews(rows, "version"))
    kept = keep_first(valid, ["review_id"], ["_loaded_at", "_source_file", "_line_no"]).where("version <> ''")
    releases = kept.groupBy("app_id", "version").agg(
        F.min("reviewed_at").alias("first_reviewed_at"), F.count(F.lit(1)).alias("n_reviews"),
        round2(F.avg("rating")).alias("avg_rating"),
    )
    order = Window.partitionBy("app_id").orderBy("first_reviewed_at", "version")
    return releases.withColumns({
        "previous_version": F.lag("version").over(order),
        "rating_change": round2(F.col("avg_rating") - F.lag("avg_rating").over(order)),
    })


def developer_reply_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, for answered and other reviews: how many, how fast the answers came, and how re-sent ratings changed.

    The first and the last copy of every review come from one aggregation.
    """
    (records,) = inputs(spark, data_dir, "review_records")
    typed = records.withColumns({"rating": stg.review_rating("score"), "reviewed_at": parse_review_time("at")})
    failure = stg.validity_failure(F.col("reviewId"), F.col("app_id"), F.col("rating"), F.col("reviewed_at"))
    place = ["file_time", "source_file", "line_no"]
    answered = F.coalesce(F.col("replyContent").rlike(r"[^\s\p{Z}]"), F.lit(False))
    hours = F.timestamp_diff("SECOND", "reviewed_at", parse_review_time("repliedAt")) / 3600
    reviews = typed.where(failure.isNull()).groupBy("reviewId").agg(
        F.min(F.struct(*place, "rating")).alias("first"),
        F.max(F.struct(*place, "rating", "app_id", answered.alias("answered"), F.when(answered, hours).alias("hours"))).alias("last"),
        (F.min("source_file") != F.max("source_file")).alias("resent"),
    )
    return reviews.groupBy(F.col("last.app_id").alias("app_id"), F.col("last.answered").alias("answered")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if("resent").alias("n_resent"),
        round2(F.avg(F.when(F.col("resent"), F.col("first.rating")))).alias("first_rating"),
        round2(F.avg(F.when(F.col("resent"), F.col("last.rating")))).alias("last_rating"),
        F.median("last.hours").alias("median_reply_hours"),
    )


def developer_rename_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating of a developer's apps before and after each change of the developer's name.

    A new name follows an old one if the history has it start in a run that
    lacks the old one, and some app bore the old name when it last had any.
    """
    (app_records,) = inputs(spark, data_dir, "app_records")
    borne = app_records.select(
        "scraped_at", trim_spaces("appId").alias("app_id"), trim_spaces("developer").alias("name")
    ).where("app_id is not null and name not in ('', 'Unknown')").distinct()
    runs = borne.select("app_id", "scraped_at").distinct().withColumn(
        "_before", F.lag("scraped_at").over(Window.partitionBy("app_id").orderBy("scraped_at"))
    )
    earlier = borne.select("app_id", F.col("scraped_at").alias("_before"), F.col("name").alias("from_name"))
    started = snapshot_developers(spark, data_dir).select(
        F.col("developer_name").alias("to_name"), F.col("valid_from").alias("renamed_at")
    )
    present = history_ops.developer_names_by_run(app_records).select(
        F.col("scraped_at").alias("renamed_at"), F.col("developer_name").alias("from_name")
    )
    renames = (
        borne.join(runs, ["app_id", "scraped_at"]).join(earlier, ["app_id", "_before"])
        .select("from_name", F.col("name").alias("to_name"), F.col("scraped_at").alias("renamed_at")).distinct()
        .join(started, ["to_name", "renamed_at"], "left_semi")
        .join(present, ["from_name", "renamed_at"], "left_anti")
    )
    key = ["from_name", "to_name", "renamed_at"]
    names = borne.select("app_id", "name").distinct()
    apps = renames.select(*key, F.explode(F.array("from_name", "to_name")).alias("name")).join(names, "name").select(
        *key, "app_id"
    ).distinct()
    reviews = stg_reviews(spark, data_dir).select("app_id", "reviewed_at", "rating")
    before = F.col("reviewed_at") < F.col("renamed_at")
    rated = apps.join(reviews, "app_id").groupBy(*key).agg(
        F.count_if(before).alias("reviews_before"), round2(F.avg(F.when(before, F.col("rating")))).alias("rating_before"),
        F.count_if(~before).alias("reviews_after"), round2(F.avg(F.when(~before, F.col("rating")))).alias("rating_after"),
    )
    return apps.groupBy(*key).agg(F.count(F.lit(1)).alias("n_apps")).join(rated, key, "left").fillna(
        0, ["reviews_before", "reviews_after"]
    ).select(*key, "n_apps", "reviews_before", "rating_before", "reviews_after", "rating_after")


def market_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps ranked within their category by how many store ratings they gain per day between catalogue runs.

    The first and the last run with a rating count are compared; apps that
    have left the catalogue stay in. Equal apps share a rank.
    """
    (app_records,) = inputs(spark, data_dir, "app_records")
    staged = stg.stg_apps_by_run(app_records).where("ratings_count is not null")
    apps = staged.groupBy("app_id").agg(
        F.min(F.struct("_loaded_at", "ratings_count")).alias("first"),
        F.max(F.struct("_loaded_at", "ratings_count", "category_name")).alias("last"),
    ).where("first._loaded_at < last._loaded_at")
    gained = F.col("last.ratings_count").cast("long") - F.col("first.ratings_count")
    days = F.timestamp_diff("MICROSECOND", "first._loaded_at", "last._loaded_at") / 86_400_000_000
    speed = apps.select(
        "app_id", "last.category_name", F.col("first._loaded_at").alias("first_run"), F.col("last._loaded_at").alias("last_run"),
        gained.alias("ratings_gained"), (gained / days).alias("gained_per_day"),
    )
    order = Window.partitionBy("category_name").orderBy(F.desc("gained_per_day"))
    return speed.withColumn("category_rank", F.rank().over(order).cast("long"))


def competing_apps(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Each app's closest competitors by the words of their store descriptions, with the competitors' ratings.

    See :func:`appmart.operators.similar_texts.most_similar`. Apps without a
    competitor that shares a telling word are absent.
    """
    apps = stg.stg_apps(landing_catalog(spark, data_dir), "description")
    weights = store_table(spark, data_dir, WAREHOUSE, "description_words",
                          word_weights(apps.select(F.col("app_id").alias("id"), F.col("description").alias("text"))))
    ratings = apps.select(F.col("app_id").alias("other"), F.col("catalog_rating").alias("competitor_rating"))
    return most_similar(weights, most).join(ratings, "other").select(
        F.col("id").alias("app_id"), F.col("rank").alias("competitor_rank"), F.col("other").alias("competitor_id"),
        "similarity", "competitor_rating",
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored log of what changed in the store catalogue from run to run.

    The field ``listing`` tells apps that are new, gone or back. The others
    compare an app's name, developer, category, install level and pricing with
    the last known value of an earlier run, so a value that a run lacks is no
    change.
    """
    (app_records,) = inputs(spark, data_dir, "app_records")
    staged = stg.stg_apps_by_run(app_records.withColumn("price_text", F.col("price")), "price_text").withColumnRenamed(
        "_loaded_at", "scraped_at"
    )

    def known(column: str) -> Column:
        return F.when(F.col(column).rlike(r"[^\s\p{Z}]") & (trim_spaces(column) != "Unknown"), F.col(column))

    values = {name: known(name) for name in ("app_name", "developer_name", "category_name")} | {
        "installs": F.col("installs").cast("string"),
        "pricing": F.when(F.col("price_text").isNotNull(), F.when(price_from_text("price_text") > 0, "paid").otherwise("free")),
    }
    listing = presence_changes(staged, "app_id", "scraped_at").withColumn("field", F.lit("listing"))
    changes = value_changes(staged, "app_id", "scraped_at", values).unionByName(listing)
    return store_table(spark, data_dir, WAREHOUSE, "catalog_changes", changes)


def reconcile_serving_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the dashboard's reviews and the warehouse's facts disagree: reviews per app and finding.

    Clean reviews, staged reviews and facts each have one row per review id,
    so one aggregation by that id brings them together, with one shuffle.
    """
    (records,) = inputs(spark, data_dir, "review_records")
    review_files = records.select(F.col("source_file").alias("_source_file"), F.lit(False).alias("from_batch")).distinct()
    facts = fact_reviews_full(spark, data_dir).select("review_id", "rating", "_source_file").join(
        review_files, "_source_file", "left"
    )
    sides = (
        clean_reviews(spark, data_dir).select(F.col("reviewId").alias("review_id"), F.struct("app_id", "score").alias("served"))
        .unionByName(stg_reviews(spark, data_dir).select("review_id", F.struct("app_id").alias("staged")), allowMissingColumns=True)
        .unionByName(facts.select(
            "review_id", F.struct("rating", F.coalesce("from_batch", F.lit(True)).alias("from_batch")).alias("fact")
        ), allowMissingColumns=True)
    )
    reviews = sides.groupBy("review_id").agg(*[F.max(side).alias(side) for side in ("served", "staged", "fact")])
    known = stg_apps(spark, data_dir).select(F.col("app_id").alias("known_app"))
    served, fact = F.col("served").isNotNull(), F.col("fact").isNotNull()
    finding = (
        F.when(served & fact, F.when(F.col("served.score") == F.col("fact.rating"), "same").otherwise("rating_differs"))
        .when(fact, F.when(F.col("fact.from_batch"), "from_batch").otherwise("first_copy_rejected"))
        .when(F.col("review_id").isNull(), "no_id")
        .when(F.col("staged").isNull(), "not_staged")
        .when(F.col("known_app").isNull(), "unknown_app")
        .otherwise("outside_calendar")
    )
    return (
        reviews.where(served | fact).join(known, F.col("staged.app_id") == F.col("known_app"), "left")
        .groupBy(F.when(served, F.col("served.app_id")).otherwise(F.col("staged.app_id")).alias("app_id"), finding.alias("finding"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )

"""Model-reply operators: parsing the JSON reply log, wide and long score
tables, top-k ranking, predicted category and reply accuracy.

A reply body is ``{"predictions": [{"product_id": "...", "<category id>": "<percent>", ...}]}``
with percentages as strings. Bodies are parsed once into a
``map<string,string>`` per prediction, so any set of category ids is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import json_object
from vitrine.operators.ranking import lookup_join

REPLY_SCHEMA = "predictions array<map<string,string>>"


def category_list(category_codes: DataFrame) -> list[tuple[int, int, str]]:
    """``(category_index, category_id, category_name)`` in class-index order (one row per class)."""
    rows = category_codes.select("category_index", "category_id", "category_name").collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def parse_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)``: usable replies carry ``predictions``; the rest carry a reason."""
    parsed = replies.withColumn("_parsed", json_object(F.col("body"), REPLY_SCHEMA))
    no_objects = F.exists("_parsed.predictions", lambda p: p.isNull())
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(F.col("_parsed.predictions").isNull() | no_objects, "unparseable")
    )
    tagged = parsed.withColumn("reason", reason)
    usable = tagged.where(F.col("reason").isNull()).select(
        "reply_id", "request_id", "model_version", "replied_at", F.col("_parsed.predictions").alias("predictions")
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "reply_id", "request_id", "model_version", "status", "reason", "body"
    )
    return usable, rejected


def percent_of(prediction: Column, category_id: int) -> Column:
    """The prediction's percentage for ``category_id``; '' or a missing key gives NULL."""
    return F.try_element_at(prediction, F.lit(str(category_id))).try_cast("double")


def wide_percentages(usable: DataFrame, categories: list[tuple[int, int, str]]) -> DataFrame:
    """One row per prediction object, one double column per category id."""
    exploded = usable.select(
        "reply_id", "request_id", "model_version", F.posexplode("predictions").alias("_pos", "_pred")
    )
    return exploded.select(
        "reply_id", "request_id", "model_version",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.try_element_at(F.col("_pred"), F.lit("product_id")).alias("product_id"),
        *[percent_of(F.col("_pred"), cid).alias(str(cid)) for _, cid, _ in categories],
    )


def first_predictions(usable: DataFrame) -> DataFrame:
    """Per request: the usable reply with the smallest reply_id and its first prediction.

    ``min_by`` is a partial aggregation, so a request replied many times costs
    one combined row per task before the shuffle.
    """
    chosen = usable.groupBy("request_id").agg(
        F.min_by(F.struct("reply_id", "model_version", "replied_at", "predictions"), F.col("reply_id")).alias("_r")
    )
    return chosen.select(
        "request_id",
        F.col("_r.reply_id").alias("reply_id"),
        F.col("_r.model_version").alias("model_version"),
        F.col("_r.replied_at").alias("replied_at"),
        F.try_element_at(F.col("_r.predictions"), F.lit(1)).alias("prediction"),
    )


def scores_array(prediction: Column, categories: list[tuple[int, int, str]]) -> Column:
    """Percentages in class-index order (NULL where missing)."""
    return F.array(*[percent_of(prediction, cid) for _, cid, _ in categories])


def long_scores(first: DataFrame, categories: list[tuple[int, int, str]]) -> DataFrame:
    """One row per request and category with its percentage."""
    cats = F.array(*[F.struct(F.lit(idx).alias("category_index"), F.lit(cid).alias("category_id"))
                     for idx, cid, _ in categories])
    exploded = first.select("request_id", "prediction", F.explode(cats).alias("_c"))
    return exploded.select(
        "request_id",
        F.col("_c.category_id").alias("category_id"),
        F.col("_c.category_index").alias("category_index"),
        F.try_element_at(F.col("prediction"), F.col("_c.category_id").cast("string")).try_cast("double").alias("percent"),
    )


def with_ranked_categories(
    df: DataFrame, scores: str, categories: list[tuple[int, int, str]], limit: Column, out: str
) -> DataFrame:
    """Add ``out``: array of ``(idx, category_id, percent)`` ordered by percent
    desc, class index asc, NULL percentages left out, cut to ``limit`` (all
    when NULL, none when <= 0). ``scores`` names an array column in class order.

    Ranking is done inside each row (a 27-element sort), so no shuffle or
    window is needed; the sorted array is materialised once per row.
    """
    s = F.col(scores)
    # sort keys first: negated percent (descending), then class index (ascending)
    pairs = F.array(*[
        F.struct((-s[idx]).alias("neg"), F.lit(idx).alias("idx"), F.lit(cid).alias("category_id"),
                 s[idx].alias("percent"))
        for idx, cid, _ in categories
    ])
    ordered = F.transform(
        F.sort_array(F.filter(pairs, lambda p: p["percent"].isNotNull())),
        lambda p: F.struct(p["idx"].alias("idx"), p["category_id"].alias("category_id"), p["percent"].alias("percent")),
    )
    staged = df.withColumn("_ordered", ordered)
    n = F.size("_ordered")
    k = F.when(limit.isNull(), n).when(limit <= 0, F.lit(0)).otherwise(F.least(limit, n))
    cut = F.when(k > 0, F.slice(F.col("_ordered"), F.lit(1), k)).otherwise(
        F.filter(F.col("_ordered"), lambda p: F.lit(False)))
    return staged.withColumn(out, cut).drop("_ordered")


def top_k(first: DataFrame, requests: DataFrame, categories: list[tuple[int, int, str]]) -> DataFrame:
    """Ranks 1..k per request from its reply, k from the request's limit."""
    limits = requests.select("request_id", "limit").dropDuplicates(["request_id"])
    # the score array is built once per row, then indexed by the ranking
    joined = first.join(limits, "request_id", "left").select(
        "request_id", "limit", scores_array(F.col("prediction"), categories).alias("_scores"))
    ranked = with_ranked_categories(joined, "_scores", categories, F.col("limit"), "_ranked").select(
        "request_id", F.posexplode("_ranked").alias("_pos", "_c"))
    return ranked.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.category_id").alias("category_id"), F.col("_c.percent").alias("percent"),
    )


def predicted(first: DataFrame, categories: list[tuple[int, int, str]]) -> DataFrame:
    """First maximum percentage in class-index order (NULLs ignored), decoded to id and name."""
    with_scores = first.withColumn("_scores", scores_array(F.col("prediction"), categories))
    with_best = with_scores.withColumn("_best", F.array_max("_scores"))
    best = F.col("_best")
    idx = (F.array_position(F.col("_scores"), best) - 1).cast("int")
    ids = F.array(*[F.lit(cid) for _, cid, _ in categories])
    names = F.array(*[F.lit(name) for _, _, name in categories])
    return with_best.where(best.isNotNull()).select(
        "request_id", "model_version", "replied_at",
        idx.alias("category_index"),
        F.try_element_at(ids, idx + 1).alias("category_id"),
        F.try_element_at(names, idx + 1).alias("category_name"),
        best.alias("percent"),
    )


def judged_predictions(predictions: DataFrame, requests: DataFrame, product_truth: DataFrame) -> DataFrame:
    """``model_version, percent, correct`` of every predicted request whose product has a known category.

    ``product_truth`` is ``product_key string, truth int``. One product may take a large share of the requests.
    """
    req = requests.select("request_id", F.col("product_id").alias("product_key")).dropDuplicates(["request_id"])
    judged = lookup_join(
        predictions.select("request_id", "model_version", "category_id", "percent").join(req, "request_id"),
        product_truth, "product_key",
    )
    return judged.select("model_version", "percent", (F.col("category_id") == F.col("truth")).alias("correct"))


def reply_accuracy(judged: DataFrame) -> DataFrame:
    """Judged requests, correct ones and accuracy per model version."""
    return judged.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if("correct").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("judged"))


def calibration(judged: DataFrame) -> DataFrame:
    """Per model version and tenth of the percent scale: judged requests, their mean percent and the share of correct ones."""
    reached = F.filter(F.array(*[F.lit(10.0 * tenth) for tenth in range(1, 10)]), lambda start: start <= F.col("percent"))
    return judged.groupBy("model_version", F.size(reached).alias("band")).agg(
        F.count(F.lit(1)).alias("judged"), F.avg("percent").alias("mean_percent"),
        F.avg(F.col("correct").cast("int")).alias("accuracy"))


def wide_scores(scores: DataFrame, key: str, categories: list[tuple[int, int, str]]) -> DataFrame:
    """``key`` and one percentage column per category id (in class-index order)
    from a ``probability`` array: probability x 100, rounded half to even to
    two decimals. More probabilities than categories is an error."""
    n = len(categories)
    checked = scores.withColumn(
        "_p", F.when(F.size("probability") <= n, F.col("probability")).otherwise(
            F.raise_error(F.lit(f"more class probabilities than the {n} categories"))))
    return checked.select(
        key, *[(F.rint(F.col("_p")[idx] * 10000) / 100).alias(str(cid)) for idx, cid, _ in categories]
    )


def reply_bodies(wide: DataFrame, key: str, product_col: str, categories: list[tuple[int, int, str]]) -> DataFrame:
    """``key, body``: the reply document ``{"predictions": [{"product_id": ..., "<id>": "<percent>", ...}]}``
    for each row of a wide score table, percentages as strings."""
    entries = [F.struct(F.lit("product_id").alias("k"), F.col(product_col).cast("string").alias("v"))]
    entries += [F.struct(F.lit(str(cid)).alias("k"), F.col(str(cid)).cast("string").alias("v"))
                for _, cid, _ in categories]
    prediction = F.map_from_entries(F.array(*entries))
    body = F.to_json(F.struct(F.array(prediction).alias("predictions")))
    return wide.select(key, body.alias("body"))


def drift_by_version(predictions: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Per day and model version, the share of predictions in every category, zeros included."""
    day = predictions.select(F.to_date("replied_at").alias("day"), "model_version", "category_id")
    counts = day.groupBy("day", "model_version", "category_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("day", "model_version").agg(
        F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("category_id", "n"))).alias("found"))
    ids = F.array(*[F.lit(category) for _, category, _ in category_list(category_codes)])
    every = totals.select("day", "model_version", "all", "found", F.explode(ids).alias("category_id"))
    n = F.coalesce(F.try_element_at("found", F.col("category_id")), F.lit(0))
    return every.select("day", "model_version", "category_id", n.alias("predictions"), (n / F.col("all")).alias("share"))


def service_health(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Per day and model version: replies, failed, unreadable and repeated ones, and the waits of half and of 95%."""
    _, rejected = parse_replies(replies)
    unreadable = rejected.where("reason = 'unparseable'").select("reply_id", F.lit(1).alias("unreadable"))
    first = replies.groupBy("request_id").agg(F.min("reply_id").alias("first_reply"))
    received = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    seconds = lambda at: F.unix_micros(F.col(at).cast("timestamp"))
    joined = (
        replies.select("reply_id", "request_id", "replied_at", "model_version", "status")
        .join(first.join(received, "request_id", "left"), "request_id").join(unreadable, "reply_id", "left")
        .withColumn("wait", (seconds("replied_at") - seconds("received_at")) / 1_000_000))
    quantile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY wait)")
    return joined.groupBy(F.to_date("replied_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("status") != 200, 1)).alias("failed"),
        F.count("unreadable").alias("unreadable"),
        F.count(F.when(F.col("reply_id") != F.col("first_reply"), 1)).alias("repeated"),
        quantile(0.5).alias("median_seconds"), quantile(0.95).alias("p95_seconds"))


def stale_predictions(usable: DataFrame) -> DataFrame:
    """Requests whose latest usable reply came from an older model version than the newest one that answered that day.

    Only versions of whole numbers joined by dots count; they compare number by number.
    """
    # Without leading zeros, a number is larger if it has more digits.
    number = F.transform(F.split("model_version", r"\."), lambda n: F.struct(F.length(n).alias("digits"), n.alias("number")))
    numbered = usable.where(F.col("model_version").rlike(r"\A(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))*\z")).select(
        "request_id", "reply_id", "replied_at", F.to_date("replied_at").alias("day"), F.struct(number.alias("order"), "model_version").alias("version"))
    latest = numbered.groupBy("request_id").agg(F.max(F.struct("replied_at", "reply_id", "day", "version")).alias("r")).select("request_id", "r.*")
    newest = numbered.groupBy("day").agg(F.max("version").alias("newest"))
    return lookup_join(latest, newest, "day").where(F.col("version.order") < F.col("newest.order")).select(
        "request_id", "reply_id", "day", F.col("version.model_version").alias("model_version"), F.col("newest.model_version").alias("newest_version"))

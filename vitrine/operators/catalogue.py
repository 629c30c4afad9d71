"""Catalogue and label operators: de-duplication, label resolution, category
encoding, image file names, alignment and dataset audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import lookup_join

DEFAULT_IMAGE_DIR = "file:/data/catalogue/images/"
DEFAULT_PREPARED_DIR = "file:/data/datasets/prepared/"


def distinct_listings(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue ``row_id``; the feed repeats whole rows under the same key."""
    return catalogue.dropDuplicates(["row_id"])


def categories_dim(category_codes: DataFrame) -> DataFrame:
    """The category dimension, marked for broadcast.

    One row per class: its size is the number of categories, not the data.
    """
    return F.broadcast(category_codes)


def resolved_labels(labels: DataFrame, category_codes: DataFrame) -> DataFrame:
    """``row_id, prdtypecode, category_index`` for rows with exactly one distinct
    non-null label that is a category id. min/max keep the aggregation partial
    (map-side) even for heavily repeated keys."""
    single = (
        labels.where(F.col("prdtypecode").isNotNull())
        .groupBy("row_id")
        .agg(F.min("prdtypecode").alias("prdtypecode"), F.max("prdtypecode").alias("_max"))
        .where(F.col("prdtypecode") == F.col("_max"))
        .drop("_max")
    )
    cats = categories_dim(category_codes).select(
        F.col("category_id").alias("prdtypecode"), "category_index"
    )
    return single.join(cats, "prdtypecode").select("row_id", "prdtypecode", "category_index")


def eligible_listings(
    catalogue: DataFrame, labels: DataFrame, category_codes: DataFrame
) -> DataFrame:
    """Distinct listings whose single label is a known category, with that label."""
    return distinct_listings(catalogue).join(resolved_labels(labels, category_codes), "row_id")


def align_features_labels(catalogue: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer equi-join of catalogue and label rows on ``row_id``, tables as they are."""
    return catalogue.join(labels, "row_id", "full").select(
        "row_id", "designation", "description", "productid", "imageid", "prdtypecode"
    )


def encode_categories(labels: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Each label row with its dense class index; unknown or NULL codes get ``known = false``."""
    cats = categories_dim(category_codes).select(
        F.col("category_id").alias("prdtypecode"), "category_index"
    )
    return labels.join(cats, "prdtypecode", "left").select(
        "row_id",
        "prdtypecode",
        "category_index",
        F.col("category_index").isNotNull().alias("known"),
    )


def decode_categories(df: DataFrame, category_codes: DataFrame, index_col: str = "category_index") -> DataFrame:
    """Attach ``category_id`` and ``category_name`` for a class index column."""
    cats = categories_dim(category_codes).select(
        F.col("category_index").alias(index_col), "category_id", "category_name"
    )
    return df.join(cats, index_col, "left")


def image_name(imageid: Column, productid: Column, extension: str = "jpg") -> Column:
    """``image_{imageid}_product_{productid}.jpg``; NULL when either id is NULL."""
    return F.concat(
        F.lit("image_"), imageid.cast("string"), F.lit("_product_"), productid.cast("string"),
        F.lit("." + extension),
    )


def image_file_names(listings: DataFrame, image_dir: str = DEFAULT_IMAGE_DIR) -> DataFrame:
    name = image_name(F.col("imageid"), F.col("productid"))
    return listings.select(
        "row_id", "productid", "imageid",
        name.alias("image_name"),
        F.concat(F.lit(image_dir), name).alias("image_path"),
    )


_NAME_PATTERN = r"^image_([0-9]+)_product_([0-9]+)\.([^./]+)$"


def parse_image_paths(images: DataFrame) -> DataFrame:
    """Split image paths into folder, file name, ids and extension.

    Names that do not follow ``image_{digits}_product_{digits}.{ext}`` get NULL
    ids and ``matches = false``. Ids too long for a long become NULL as well.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    matches = name.rlike(_NAME_PATTERN)
    folder = F.when(
        F.instr(F.col("path"), "/") > 0,
        F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)"),
    )

    def part(i: int) -> Column:
        return F.when(matches, F.regexp_extract(name, _NAME_PATTERN, i))

    return images.select(
        "path",
        folder.alias("folder"),
        name.alias("image_name"),
        F.expr(f"try_cast(regexp_extract(substring_index(path, '/', -1), '{_NAME_PATTERN}', 1) AS BIGINT)")
        .alias("_imageid"),
        F.expr(f"try_cast(regexp_extract(substring_index(path, '/', -1), '{_NAME_PATTERN}', 2) AS BIGINT)")
        .alias("_productid"),
        part(3).alias("_extension"),
        matches.alias("matches"),
    ).select(
        "path", "folder", "image_name",
        F.when(F.col("matches"), F.col("_imageid")).alias("imageid"),
        F.when(F.col("matches"), F.col("_productid")).alias("productid"),
        F.col("_extension").alias("extension"),
        "matches",
    )


def original_images(images: DataFrame, image_dir: str = DEFAULT_IMAGE_DIR) -> DataFrame:
    """Files directly in ``image_dir`` (not in a subfolder)."""
    rest = F.substring(F.col("path"), len(image_dir) + 1, 1 << 30)
    return images.where(F.col("path").startswith(image_dir) & ~rest.contains("/") & (rest != ""))


def prepared_images(images: DataFrame, prepared_dir: str = DEFAULT_PREPARED_DIR) -> DataFrame:
    """Files at any depth under ``prepared_dir``."""
    return images.where(F.col("path").startswith(prepared_dir))


def attach_images(listings: DataFrame, images: DataFrame, image_dir: str = DEFAULT_IMAGE_DIR) -> DataFrame:
    """Left-join each listing to the file named after it in ``image_dir``.

    One image per listing: the join is a shuffle on the path, with no broadcast
    since the image table grows with the catalogue.
    """
    expected = F.concat(F.lit(image_dir), image_name(F.col("imageid"), F.col("productid")))
    files = images.select("path", "image")
    return listings.withColumn("_expected", expected).join(
        files, F.col("_expected") == files["path"], "left"
    ).drop("_expected")


def pending_images(
    images: DataFrame,
    image_dir: str = DEFAULT_IMAGE_DIR,
    prepared_dir: str = DEFAULT_PREPARED_DIR,
) -> DataFrame:
    """Original files whose name has no prepared copy anywhere under ``prepared_dir``."""
    name = F.substring_index(F.col("path"), "/", -1)
    originals = original_images(images.select("path"), image_dir).select("path", name.alias("image_name"))
    done = prepared_images(images.select("path"), prepared_dir).select(name.alias("image_name")).distinct()
    return originals.join(done, "image_name", "left_anti").select("path", "image_name")


def dataset_audit(
    catalogue: DataFrame,
    labels: DataFrame,
    images: DataFrame,
    image_dir: str = DEFAULT_IMAGE_DIR,
) -> DataFrame:
    """Listings without label or image, labels without listing, orphan image files."""
    listings = distinct_listings(catalogue).select("row_id", "productid", "imageid")
    expected = listings.select(
        "row_id", F.concat(F.lit(image_dir), image_name(F.col("imageid"), F.col("productid"))).alias("path")
    )
    originals = original_images(images.select("path"), image_dir).select("path").distinct()
    labelled = labels.where(F.col("prdtypecode").isNotNull()).select("row_id").distinct()
    label_keys = labels.select("row_id").distinct()

    missing_label = listings.select("row_id").join(labelled, "row_id", "left_anti").select(
        F.lit("missing_label").alias("issue"), "row_id", F.lit(None).cast("string").alias("path")
    )
    missing_image = expected.join(originals, "path", "left_anti").select(
        F.lit("missing_image").alias("issue"),
        "row_id",
        F.when(F.col("path").isNotNull(), F.col("path")).alias("path"),
    )
    orphan_label = label_keys.join(listings.select("row_id"), "row_id", "left_anti").select(
        F.lit("orphan_label").alias("issue"), "row_id", F.lit(None).cast("string").alias("path")
    )
    orphan_image = originals.join(
        expected.where(F.col("path").isNotNull()).select("path"), "path", "left_anti"
    ).select(F.lit("orphan_image").alias("issue"), F.lit(None).cast("long").alias("row_id"), "path")
    return missing_label.unionByName(missing_image).unionByName(orphan_label).unionByName(orphan_image)


def label_distribution(catalogue: DataFrame, labels: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Eligible listings per category with their share, and the count of rejected listings."""
    listings = distinct_listings(catalogue).select("row_id")
    eligible = listings.join(resolved_labels(labels, category_codes), "row_id")
    per_class = eligible.groupBy(F.col("prdtypecode").alias("category_id")).agg(F.count(F.lit(1)).alias("listings"))
    totals = (
        listings.join(eligible.select("row_id", F.lit(1).alias("_ok")), "row_id", "left")
        .agg(
            F.count(F.lit(1)).alias("_all"),
            F.count("_ok").alias("_eligible"),
        )
    )
    total_row = totals.first()
    n_all, n_eligible = total_row["_all"], total_row["_eligible"]
    return (
        categories_dim(category_codes)
        .join(per_class, "category_id", "left")
        .select(
            "category_id",
            "category_index",
            "category_name",
            F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
            F.try_divide(F.coalesce(F.col("listings"), F.lit(0)).cast("double"), F.lit(float(n_eligible))).alias("share"),
            F.lit(n_all - n_eligible).cast("long").alias("rejected_labels"),
        )
    )


def combined_text(designation: Column, description: Column) -> Column:
    """Title, one space, description; missing parts become empty text."""
    return F.concat(F.coalesce(designation, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def image_coverage_by_category(
    catalogue: DataFrame,
    labels: DataFrame,
    category_codes: DataFrame,
    images: DataFrame,
    image_dir: str = DEFAULT_IMAGE_DIR,
) -> DataFrame:
    """Share of eligible listings per category with a decodable three-channel original image."""
    eligible = eligible_listings(catalogue, labels, category_codes)
    usable = images.where(F.col("image.nChannels") == 3).select("path").distinct()
    with_path = eligible.select(
        "row_id", "prdtypecode",
        F.concat(F.lit(image_dir), image_name(F.col("imageid"), F.col("productid"))).alias("path"),
    )
    flagged = with_path.join(usable.withColumn("_usable", F.lit(1)), "path", "left")
    return flagged.groupBy(F.col("prdtypecode").alias("category_id")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("_usable").alias("with_image"),
    ).withColumn("share", F.col("with_image") / F.col("listings"))


LISTING_COLUMNS = ["designation", "description", "productid", "imageid"]


def changed_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings that one delivery of the feed adds, changes or withdraws against an earlier one.

    Values are compared exactly, NULL being equal to NULL only. Texts are compared by 128 bits of hashes, so that no text is shuffled.
    """
    def marks(rows: DataFrame, name: str) -> DataFrame:
        mark = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.xxhash64(c), F.xxhash64(F.lit(1), c)))
        columns = F.array(*[mark(c) for c in LISTING_COLUMNS]).alias(name)
        return rows.select("row_id", columns).groupBy("row_id").agg(F.first(name).alias(name))

    both = marks(before, "old").join(marks(after, "new"), "row_id", "full")
    differing = F.filter(F.array(*[F.when(~F.col("old")[k].eqNullSafe(F.col("new")[k]), F.lit(c)) for k, c in enumerate(LISTING_COLUMNS)]),
                         lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    none = F.array().cast("array<string>")
    return both.select("row_id", change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns")).where(
        (F.col("change") != "changed") | (F.size("changed_columns") > 0))


def relabelled(catalogue: DataFrame, labels: DataFrame, category_codes: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each listing's label, replaced by the category that more than half of its product's feedback names.

    Votes are counted per product before they meet the listings, so a product with most of the feedback is no burden.
    """
    categories = categories_dim(category_codes).select(F.col("category_id").alias("real_category_id"))
    counted = feedback.join(categories, "real_category_id").groupBy("product_id", "real_category_id").agg(F.count(F.lit(1)).alias("n"))
    votes = counted.groupBy("product_id").agg(F.sum("n").alias("votes"), F.max(F.struct("n", "real_category_id")).alias("most"))
    chosen = F.when(2 * F.col("most.n") > F.col("votes"), F.col("most.real_category_id"))
    old = resolved_labels(labels, category_codes).select("row_id", F.col("prdtypecode").alias("old_category_id"))
    listings = distinct_listings(catalogue.select("row_id", F.col("productid").alias("product_id")))
    voted = lookup_join(listings, votes.select("product_id", "votes", chosen.alias("chosen")), "product_id", "left")
    return voted.join(old, "row_id", "left").select(
        "row_id", "old_category_id", F.coalesce("chosen", "old_category_id").alias("category_id"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
    ).withColumn("changed", ~F.col("category_id").eqNullSafe(F.col("old_category_id")))

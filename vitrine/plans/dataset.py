"""Dataset jobs over a folder of catalogue tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
write (the split table) write to a fresh folder under the session's work
folder and return the table as read back from it.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import combined_text as combined_text_col
from vitrine.operators import catalogue as cat
from vitrine.operators.sampling import split_quotas, stratified_split
from vitrine.session import new_output_path
from vitrine.sources.files import read_csv, write_csv
from vitrine.sources.tables import Tables

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ["row_id", "designation", "description", "productid", "imageid", "prdtypecode", "split"]


def align_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer alignment of catalogue and label rows on the feed row key."""
    t = Tables(spark, tables_dir)
    return cat.align_features_labels(t.catalogue, t.product_labels)


ALIGN_FEATURES_LABELS_SQL = """
SELECT coalesce(c.row_id, l.row_id) AS row_id, c.designation, c.description, c.productid, c.imageid,
       l.prdtypecode
FROM catalogue c FULL OUTER JOIN product_labels l ON c.row_id = l.row_id
"""


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label row with its dense class index; logs how many codes are not categories."""
    t = Tables(spark, tables_dir)
    encoded = cat.encode_categories(t.product_labels, t.category_codes)
    unknown = encoded.where(~F.col("known")).count()
    log.warning("encode_categories: %d label rows carry a code that is not a category id", unknown)
    return encoded


ENCODE_CATEGORIES_SQL = """
SELECT l.row_id, l.prdtypecode, c.category_index, c.category_index IS NOT NULL AS known
FROM product_labels l LEFT JOIN category_codes c ON l.prdtypecode = c.category_id
"""


def smoothed_targets(spark: SparkSession, tables_dir: str, smoothing: float = 0.1) -> DataFrame:
    """One-hot targets with label smoothing: (1 - e) + e/K at the class, e/K elsewhere."""
    t = Tables(spark, tables_dir)
    k = t.category_codes.count()
    eligible = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes)
    base = smoothing / k
    target = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.when(i == F.col("category_index"), F.lit(1.0 - smoothing + base)).otherwise(F.lit(base)),
    )
    return eligible.select("row_id", "category_index", target.alias("target"))


def image_file_names(spark: SparkSession, tables_dir: str, image_dir: str = cat.DEFAULT_IMAGE_DIR) -> DataFrame:
    """Each distinct listing's image file name and full path."""
    t = Tables(spark, tables_dir)
    return cat.image_file_names(cat.distinct_listings(t.catalogue), image_dir)


IMAGE_FILE_NAMES_SQL = """
SELECT DISTINCT row_id, productid, imageid,
       'image_' || imageid || '_product_' || productid || '.jpg' AS image_name,
       'file:/data/catalogue/images/' || 'image_' || imageid || '_product_' || productid || '.jpg' AS image_path
FROM catalogue
"""


def parse_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and extension recovered from every image path, with a convention flag."""
    return cat.parse_image_paths(Tables(spark, tables_dir).product_images)


PARSE_IMAGE_PATHS_SQL = r"""
WITH n AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS image_name,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) END AS folder
  FROM product_images)
SELECT path, folder, image_name,
  CASE WHEN regexp_full_match(image_name, 'image_[0-9]+_product_[0-9]+\.[^./]+')
       THEN TRY_CAST(regexp_extract(image_name, '^image_([0-9]+)_', 1) AS BIGINT) END AS imageid,
  CASE WHEN regexp_full_match(image_name, 'image_[0-9]+_product_[0-9]+\.[^./]+')
       THEN TRY_CAST(regexp_extract(image_name, '_product_([0-9]+)\.', 1) AS BIGINT) END AS productid,
  CASE WHEN regexp_full_match(image_name, 'image_[0-9]+_product_[0-9]+\.[^./]+')
       THEN regexp_extract(image_name, '\.([^./]+)$', 1) END AS extension,
  regexp_full_match(image_name, 'image_[0-9]+_product_[0-9]+\.[^./]+') AS matches
FROM n
"""


def attach_images(spark: SparkSession, tables_dir: str, image_dir: str = cat.DEFAULT_IMAGE_DIR) -> DataFrame:
    """Every distinct listing with the shape of the image file named after it, if any."""
    t = Tables(spark, tables_dir)
    joined = cat.attach_images(cat.distinct_listings(t.catalogue), t.product_images, image_dir)
    return joined.select(
        "row_id", "productid", "imageid", "path",
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
    )


ATTACH_IMAGES_SQL = """
WITH l AS (SELECT DISTINCT row_id, productid, imageid FROM catalogue)
SELECT l.row_id, l.productid, l.imageid, i.path, i.image.height AS height, i.image.width AS width,
       i.image.nChannels AS n_channels
FROM l LEFT JOIN product_images i
  ON i.path = 'file:/data/catalogue/images/image_' || l.imageid || '_product_' || l.productid || '.jpg'
"""


def pending_images(
    spark: SparkSession,
    tables_dir: str,
    image_dir: str = cat.DEFAULT_IMAGE_DIR,
    prepared_dir: str = cat.DEFAULT_PREPARED_DIR,
) -> DataFrame:
    """Original image files without a prepared copy of the same name."""
    return cat.pending_images(Tables(spark, tables_dir).product_images, image_dir, prepared_dir)


PENDING_IMAGES_SQL = """
WITH o AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS image_name FROM product_images
  WHERE starts_with(path, 'file:/data/catalogue/images/')
    AND strpos(substr(path, length('file:/data/catalogue/images/') + 1), '/') = 0
    AND length(path) > length('file:/data/catalogue/images/')),
p AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS image_name FROM product_images
  WHERE starts_with(path, 'file:/data/datasets/prepared/'))
SELECT path, image_name FROM o WHERE image_name NOT IN (SELECT image_name FROM p)
"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible listings and share per category, with the count of rejected listings."""
    t = Tables(spark, tables_dir)
    return cat.label_distribution(t.catalogue, t.product_labels, t.category_codes)


ELIGIBLE_CTE = """
labels1 AS (
  SELECT row_id, min(prdtypecode) AS prdtypecode FROM product_labels
  WHERE prdtypecode IS NOT NULL GROUP BY row_id HAVING count(DISTINCT prdtypecode) = 1),
eligible AS (
  SELECT c.*, l.prdtypecode, k.category_index
  FROM (SELECT DISTINCT * FROM catalogue) c
  JOIN labels1 l USING (row_id) JOIN category_codes k ON k.category_id = l.prdtypecode)
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {ELIGIBLE_CTE},
per AS (SELECT prdtypecode AS category_id, count(*) AS listings FROM eligible GROUP BY 1)
SELECT k.category_id, k.category_index, k.category_name, coalesce(p.listings, 0) AS listings,
       coalesce(p.listings, 0) / (SELECT count(*) FROM eligible) AS share,
       (SELECT count(DISTINCT row_id) FROM catalogue) - (SELECT count(*) FROM eligible) AS rejected_labels
FROM category_codes k LEFT JOIN per p USING (category_id)
"""


def dataset_audit(spark: SparkSession, tables_dir: str, image_dir: str = cat.DEFAULT_IMAGE_DIR) -> DataFrame:
    """Listings without label or image, labels without listing, orphan image files."""
    t = Tables(spark, tables_dir)
    return cat.dataset_audit(t.catalogue, t.product_labels, t.product_images, image_dir)


DATASET_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT row_id, productid, imageid FROM catalogue),
e AS (SELECT row_id, 'file:/data/catalogue/images/image_' || imageid || '_product_' || productid || '.jpg' AS path FROM l),
o AS (SELECT DISTINCT path FROM product_images
      WHERE starts_with(path, 'file:/data/catalogue/images/')
        AND strpos(substr(path, length('file:/data/catalogue/images/') + 1), '/') = 0
        AND length(path) > length('file:/data/catalogue/images/'))
SELECT 'missing_label' AS issue, row_id, NULL::VARCHAR AS path FROM l
  WHERE row_id NOT IN (SELECT row_id FROM product_labels WHERE prdtypecode IS NOT NULL)
UNION ALL
SELECT 'missing_image', row_id, path FROM e WHERE path IS NULL OR path NOT IN (SELECT path FROM o)
UNION ALL
SELECT DISTINCT 'orphan_label', row_id, NULL FROM product_labels WHERE row_id NOT IN (SELECT row_id FROM l)
UNION ALL
SELECT 'orphan_image', NULL, path FROM o WHERE path NOT IN (SELECT path FROM e WHERE path IS NOT NULL)
"""


def _class_counts(eligible: DataFrame) -> dict[int, int]:
    rows = eligible.groupBy("prdtypecode").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["prdtypecode"]: r["n"] for r in rows}


def split_class_counts(
    spark: SparkSession, tables_dir: str, train_size: float | int = 0.8, test_size: float | int = 0.2
) -> DataFrame:
    """Rows per category and split under the stratified quotas (classes with a zero quota omitted)."""
    t = Tables(spark, tables_dir)
    eligible = cat.eligible_listings(t.catalogue, t.product_labels, t.category_codes)
    quotas = split_quotas(_class_counts(eligible), train_size, test_size)
    rows = [(k, s, q) for k, (tr, te) in sorted(quotas.items()) for s, q in (("train", tr), ("test", te)) if q > 0]
    return spark.createDataFrame(rows, "category_id int, split string, row_count long")


SPLIT_CLASS_COUNTS_SQL = f"""
WITH {ELIGIBLE_CTE},
c AS (SELECT prdtypecode AS k, count(*) AS n FROM eligible GROUP BY 1),
tot AS (SELECT sum(n) AS n, floor(0.8 * sum(n))::BIGINT AS n_train, ceil(0.2 * sum(n))::BIGINT AS n_test FROM c),
tr0 AS (SELECT c.k, c.n, (tot.n_train * c.n) // tot.n AS q, (tot.n_train * c.n) % tot.n AS r, tot.n_train FROM c, tot),
tr AS (SELECT k, n, q + CASE WHEN row_number() OVER (ORDER BY r DESC, k) <= n_train - sum(q) OVER () THEN 1 ELSE 0 END AS q
       FROM tr0),
left_ AS (SELECT k, n - q AS m, q AS q_train FROM tr),
te0 AS (SELECT l.k, l.q_train, (tot.n_test * l.m) // (tot.n - tot.n_train) AS q,
               (tot.n_test * l.m) % (tot.n - tot.n_train) AS r, tot.n_test FROM left_ l, tot),
te AS (SELECT k, q_train, q + CASE WHEN row_number() OVER (ORDER BY r DESC, k) <= n_test - sum(q) OVER () THEN 1 ELSE 0 END AS q
       FROM te0)
SELECT k AS category_id, 'train' AS split, q_train AS row_count FROM te WHERE q_train > 0
UNION ALL
SELECT k, 'test', q FROM te WHERE q > 0
"""


def split_dataset(
    catalogue: DataFrame,
    labels: DataFrame,
    category_codes: DataFrame,
    train_size: float | int = 0.8,
    test_size: float | int = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Eligible listings with their label and a ``split`` column, by exact class quotas."""
    eligible = cat.eligible_listings(catalogue, labels, category_codes)
    return stratified_split(eligible, "prdtypecode", "row_id", train_size, test_size, seed).select(*SPLIT_COLUMNS)


def write_split_dataset(split: DataFrame, path: str) -> DataFrame:
    """Write the split table partitioned by ``split`` (replacing ``path``) and read it back."""
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    return split.sparkSession.read.parquet(path).select(*SPLIT_COLUMNS)


def create_split_dataset(
    spark: SparkSession,
    tables_dir: str,
    train_size: float | int = 0.8,
    test_size: float | int = 0.2,
    seed: int = 42,
    output_path: str | None = None,
) -> DataFrame:
    """Align catalogue and labels, split each class by exact quotas, write the split table."""
    t = Tables(spark, tables_dir)
    split = split_dataset(t.catalogue, t.product_labels, t.category_codes, train_size, test_size, seed)
    return write_split_dataset(split, output_path or new_output_path(spark, "split-dataset"))


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and an order-free 64-bit fingerprint of each written split.

    The fingerprint hashes every row (NULL markers included), sums the two
    32-bit halves of the row hashes as decimals (no overflow, order-free,
    multiset-sensitive) and hashes the sums with the row count.
    """
    table = create_split_dataset(spark, tables_dir)
    cols = [c for c in table.columns]
    parts = []
    for c in cols:
        parts += [F.col(c), F.isnull(F.col(c))]
    h = F.xxhash64(*parts)
    lo = h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(20,0)")
    hi = F.shiftrightunsigned(h, 32).cast("decimal(20,0)")
    agg = table.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(lo).alias("_lo"), F.sum(hi).alias("_hi")
    )
    return agg.select("split", "row_count", F.xxhash64("_lo", "_hi", "row_count").alias("fingerprint"))


def combined_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single text the text model reads: title, one space, description."""
    listings = cat.distinct_listings(Tables(spark, tables_dir).catalogue)
    return listings.select("row_id", combined_text_col(F.col("designation"), F.col("description")).alias("text"))


COMBINED_TEXT_SQL = """
SELECT DISTINCT row_id, coalesce(designation, '') || ' ' || coalesce(description, '') AS text FROM catalogue
"""


def image_coverage_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of eligible listings per category with a usable three-channel original image."""
    t = Tables(spark, tables_dir)
    return cat.image_coverage_by_category(t.catalogue, t.product_labels, t.category_codes, t.product_images)


IMAGE_COVERAGE_BY_CATEGORY_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT prdtypecode AS category_id, count(*) AS listings,
       count(*) FILTER (WHERE 'file:/data/catalogue/images/image_' || imageid || '_product_' || productid || '.jpg'
                        IN (SELECT path FROM product_images WHERE image.nChannels = 3)) AS with_image,
       with_image / listings AS share
FROM eligible GROUP BY 1
"""


FEATURES_CSV = "row_id long, designation string, description string, productid long, imageid long"
LABELS_CSV = "row_id long, prdtypecode int"


def csv_dataset_round_trip(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the split dataset as the CSV files that model training reads, and return what they hold."""
    split = create_split_dataset(spark, tables_dir)
    base = output_path or new_output_path(spark, "csv-dataset")
    parts = []
    for name in ("train", "test"):
        rows = split.where(F.col("split") == name)
        write_csv(rows.select("row_id", "designation", "description", "productid", "imageid"), f"{base}/X_{name}")
        write_csv(rows.select("row_id", "prdtypecode"), f"{base}/y_{name}")
        back = read_csv(spark, f"{base}/X_{name}", FEATURES_CSV).join(read_csv(spark, f"{base}/y_{name}", LABELS_CSV), "row_id")
        parts.append(back.withColumn("split", F.lit(name)))
    return parts[0].unionByName(parts[1]).fillna("", ["designation", "description"])


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that the next feed delivery adds, changes or withdraws, so that only these are prepared and scored again."""
    t = Tables(spark, tables_dir)
    return cat.changed_listings(t.catalogue, t.catalogue_next)


CATALOGUE_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT * FROM catalogue), n AS (SELECT DISTINCT * FROM catalogue_next),
j AS (
  SELECT coalesce(o.row_id, n.row_id) AS row_id,
         CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
         list_filter([CASE WHEN o.designation IS DISTINCT FROM n.designation THEN 'designation' END,
                      CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
                      CASE WHEN o.productid IS DISTINCT FROM n.productid THEN 'productid' END,
                      CASE WHEN o.imageid IS DISTINCT FROM n.imageid THEN 'imageid' END], lambda c: c IS NOT NULL) AS cols
  FROM o FULL JOIN n ON o.row_id = n.row_id)
SELECT row_id, change, CASE WHEN change = 'changed' THEN cols ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE len(cols) > 0 OR change <> 'changed'
"""


def relabel_from_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels corrected by the sellers' majority, written as a new label table for the next training; the old one stays."""
    t = Tables(spark, tables_dir)
    path = new_output_path(spark, "relabelled")
    cat.relabelled(t.catalogue, t.product_labels, t.category_codes, t.feedback).write.parquet(path + "/report")
    report = spark.read.parquet(path + "/report")
    report.where("category_id is not null").select("row_id", F.col("category_id").alias("prdtypecode")).write.parquet(path + "/product_labels")
    return report


RELABEL_FROM_FEEDBACK_SQL = """
WITH old AS (
  SELECT row_id, min(prdtypecode) AS old_category_id FROM product_labels WHERE prdtypecode IS NOT NULL
  GROUP BY row_id HAVING count(DISTINCT prdtypecode) = 1 AND min(prdtypecode) IN (SELECT category_id FROM category_codes)),
v AS (SELECT product_id, real_category_id AS c, count(*) AS n FROM feedback
      WHERE real_category_id IN (SELECT category_id FROM category_codes) GROUP BY ALL),
p AS (SELECT product_id, sum(n)::BIGINT AS votes, max(n) AS most, arg_max(c, n) AS c FROM v GROUP BY product_id),
r AS (
  SELECT row_id, old_category_id, CASE WHEN 2 * most > votes THEN c ELSE old_category_id END AS category_id, coalesce(votes, 0) AS votes
  FROM (SELECT DISTINCT row_id, productid FROM catalogue) LEFT JOIN old USING (row_id) LEFT JOIN p ON product_id = productid)
SELECT *, category_id IS DISTINCT FROM old_category_id AS changed FROM r
"""

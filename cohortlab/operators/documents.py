"""Post listing, category counts, the search index and weighted site search.

Listing pages and search results are top-k reports: ``orderBy().limit(k)``
plans as a per-partition top-k followed by a merge of k rows per partition, so
no step sorts the whole table in one task. Positions are then numbered over at
most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_SIZE = 50
SEARCH_LIMIT = 50
# Field weights of the site search.
TITLE_WEIGHT, SECTION_WEIGHT, TEXT_WEIGHT = 20, 20, 10
HREF_PATTERN = r"^posts/p(\d+)/index\.html(#.*)?$"


def document_listing(posts: DataFrame, category: str = "", page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of posts, newest first (undated last, then by id), optionally in one exact category."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    rows = posts
    if category.strip():
        rows = rows.filter(F.array_contains(F.col("categories"), F.lit(category)))
    order = [F.col("post_date").desc_nulls_last(), F.col("post_id").asc()]
    top = rows.orderBy(*order).limit(page * page_size)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("long"))
    first = (page - 1) * page_size
    out = ranked.filter(F.col("position") > first)
    return out.select("position", "post_id", "title", "post_date", "author", "categories")


def category_counts(posts: DataFrame) -> DataFrame:
    """Posts per exact category (a post counts once per category), plus a null-category total."""
    cats = posts.select("post_id", F.explode(F.array_distinct(F.col("categories"))).alias("category"))
    per = cats.groupBy("category").agg(F.count_distinct("post_id").alias("n"))
    total = posts.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("string").alias("category"), "n")
    return per.unionByName(total).select("category", F.col("n").cast("long"))


def section_index(records: DataFrame, posts: DataFrame, *carry: str) -> DataFrame:
    """Per search record: its post, anchor, page flag, word count, whether the post is listed,
    and the post's number of section records; then the columns ``carry`` of the record."""
    pid = F.regexp_extract(F.col("href"), HREF_PATTERN, 1)
    base = records.select(
        "object_id",
        F.when(pid != "", pid.cast("long")).alias("post_id"),
        F.when(F.col("object_id").contains("#"), F.substring_index(F.col("object_id"), "#", -1)).alias("anchor"),
        (F.col("section") == "").alias("is_page"),
        F.regexp_count(F.col("text"), F.lit(r"(?U)\S+")).cast("long").alias("n_words"),
        *carry,
    )
    listed = posts.select("post_id").distinct().withColumn("listed", F.lit(True))
    sections = base.filter(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.count_if(~F.col("is_page")).alias("n_sections"))
    out = base.join(listed, "post_id", "left").join(sections, "post_id", "left")
    return out.select(
        "object_id",
        "post_id",
        "anchor",
        "is_page",
        "n_words",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.col("n_sections").cast("long"),
        *carry,
    )


def _clean_query(query: str) -> F.Column:
    return F.lower(F.regexp_replace(F.lit(query), r"(?U)^\s+|\s+$", ""))


def weighted_search(records: DataFrame, query: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Records containing the query (case-insensitive) in title, section or text, scored 20/20/10; top ``limit``."""
    q = _clean_query(query)
    def hit(c: str) -> F.Column:
        return F.when(F.lower(F.col(c)).contains(q), 1).otherwise(0)

    score = hit("title") * TITLE_WEIGHT + hit("section") * SECTION_WEIGHT + hit("text") * TEXT_WEIGHT
    scored = records.select("object_id", "href", score.cast("int").alias("score")).filter((F.length(q) > 0) & (F.col("score") > 0))
    order = [F.col("score").desc(), F.col("object_id").asc()]
    top = scored.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "object_id", "href", "score")


def grouped_hits(hits: DataFrame, shown: int = 3) -> DataFrame:
    """Hits grouped by page in best-rank order; the page record first, then by rank; ``shown`` per page."""
    h = hits.withColumn("page", F.substring_index(F.col("href"), "#", 1))
    per_page = Window.partitionBy("page")
    h = h.withColumn("best", F.min("rank").over(per_page)).withColumn("n_hits", F.count(F.lit(1)).over(per_page))
    h = h.withColumn("page_ord", F.dense_rank().over(Window.orderBy("best")).cast("long"))
    within = Window.partitionBy("page").orderBy((F.col("object_id") != F.col("page")).cast("int"), "rank")
    h = h.withColumn("hit_ord", F.row_number().over(within).cast("int"))
    out = h.filter(F.col("hit_ord") <= shown)
    return out.select("page_ord", "page", "hit_ord", "object_id", F.greatest(F.col("n_hits") - shown, F.lit(0)).cast("long").alias("n_more"))

"""The published search index: built from posts and search records, refreshed where they changed, and searched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import documents, search
from cohortlab.session import materialize
from cohortlab.sources.published import Publication, read_published
from cohortlab.sources.tables import read_table

KEYS = ["segment"]
SEGMENTS = 16
RECORDS = """object_id string, post_id long, anchor string, is_page boolean, n_words long, listed boolean, n_sections long,
href string, title string, section string, text string, segment int, number long"""
POSTINGS = "segment int, gram string, field string, owners array<bigint>"
# Part of each segment's digest: an index whose files are laid out in another way is written anew.
LAYOUT = 2
INDEX_COLUMNS = ["object_id", "post_id", "anchor", "is_page", "n_words", "listed", "n_sections"]


def build_search_index(spark: SparkSession, folder: str, out: str, segments: int = SEGMENTS) -> DataFrame:
    """Bring the search index under ``out`` up to date; return its records with their posts.

    Pages are dealt to ``segments`` by their address; a segment should come to about a gigabyte of text, and their number stays as it
    was first chosen. Only segments whose records or posts changed are written anew, all in one version: ``records``, ``postings``
    (sorted by trigram, so that a search reads few of them) and ``unlisted``, the records whose post is not listed.
    A rerun without changes writes nothing.
    """
    index = documents.section_index(read_table(spark, folder, "search_records"), read_table(spark, folder, "posts"), "href", *search.FIELDS)
    rows = index.withColumn("segment", F.pmod(F.xxhash64(F.substring_index("href", "#", 1)), F.lit(segments)).cast("int"))
    digest = F.sum(F.xxhash64(F.lit(LAYOUT), *rows.columns).cast("decimal(38,0)")).cast("string")
    states = materialize(rows.groupBy("segment").agg(F.count("*").alias("n"), digest.alias("digest")))
    before = read_published(states, out, "states", KEYS)
    gone = before.join(states, KEYS, "left_anti")
    changed = materialize(states.join(before, states.columns, "left_anti").unionByName(gone).select("segment"))
    if not changed.isEmpty():
        publication = Publication(spark, out, KEYS)
        publication.write("states", states.join(changed, KEYS, "left_semi"))
        held = rows.join(changed, KEYS, "left_semi").repartition("segment").sortWithinPartitions("segment", "object_id")
        # Trigrams refer to a record by the number that it is written with, far shorter than its id.
        held = publication.write("records", held.withColumn("number", F.monotonically_increasing_id()))
        postings = search.trigram_postings(held, "segment", owner="number")
        publication.write("postings", postings.repartition("segment").sortWithinPartitions("segment", "gram"))
        publication.write("unlisted", held.where(~F.col("listed")).select("segment", *INDEX_COLUMNS))
        publication.publish(changed)
    return read_published(spark.createDataFrame([], RECORDS), out, "records", KEYS).select(*INDEX_COLUMNS)


def search_site(spark: SparkSession, index: str, query: str) -> DataFrame:
    """The 50 records that match ``query`` best, nearly or exactly, each with a marked excerpt.

    Case and outer white space of the query do not count; an empty one finds nothing. A query of one or two characters has
    no trigram, so for it every text is read.
    """
    records = read_published(spark.createDataFrame([], RECORDS), index, "records", KEYS)
    wanted = search.clean_query(records, query)
    if len(wanted) < search.GRAM:
        candidates = records.where(F.lit(bool(wanted))).withColumn("fields", F.array(*map(F.lit, search.FIELDS)))
    else:
        postings = read_published(spark.createDataFrame([], POSTINGS), index, "postings", KEYS)
        found = materialize(search.candidate_fields(postings, wanted, "segment"))
        # One number for each segment with a candidate: the others are not opened.
        opened = [r.segment for r in found.select("segment").distinct().collect()]
        candidates = records.where(F.col("segment").isin(opened)).join(found.withColumnRenamed("owner", "number"), ["segment", "number"])
    return search.ranked_hits(search.matching_records(candidates, wanted), query.strip())

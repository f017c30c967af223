"""Near-exact site search over an index of character trigrams.

A field matches if some stretch of it is within a few edits of the query. One edit spoils at most three of
the query's trigrams, so a match still holds all but a known number of them. The index finds the fields that do; only
their texts are then read and compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.documents import SEARCH_LIMIT, SECTION_WEIGHT, TEXT_WEIGHT, TITLE_WEIGHT
from cohortlab.session import ship_kernels

FIELDS = {"title": TITLE_WEIGHT, "section": SECTION_WEIGHT, "text": TEXT_WEIGHT}
GRAM = 3
MARK_START, MARK_END = "<mark class='search-match'>", "</mark>"
BREAKS = " ,:"
CONTEXT_BEFORE, EXCERPT_LENGTH = 50, 200


def trigram_postings(records: DataFrame, *keys: str, owner: str = "object_id") -> DataFrame:
    """``(gram, field, owners)`` with ``keys``: a trigram in lower case and the ``owner`` of each record whose field holds it.

    A row lists the records of one batch, so there are far fewer rows to sort than trigrams of single records.
    """
    ship_kernels()

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = defaultdict(list)
            places = list(rows[[*keys]].itertuples(index=False, name=None)) if keys else [()] * len(rows)
            for field in FIELDS:
                for place, name, text in zip(places, rows["_owner"], rows[f"_{field}"], strict=True):
                    for gram in set(map("".join, zip(*[text[i:] for i in range(GRAM)], strict=False))):
                        found[(*place, gram, field)].append(name)
            yield pd.DataFrame([(*place, owners) for place, owners in found.items()], columns=[*keys, "gram", "field", "owners"])

    rows = records.select(*keys, F.col(owner).alias("_owner"), *_lowered())
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInPandas(collect, ", ".join([*[f"{k} {types[k]}" for k in keys], "gram string", "field string", f"owners array<{types['_owner']}>"]))


def _lowered() -> list[F.Column]:
    return [F.coalesce(F.lower(f), F.lit("")).alias(f"_{f}") for f in FIELDS]


def allowed_edits(query: str) -> int:
    """One edit for every ten characters of the query."""
    return len(query) // 10


def clean_query(records: DataFrame, query: str) -> str:
    """The query without outer white space, in lower case by the same rules as the fields."""
    return records.sparkSession.range(1).select(F.lower(F.lit(query.strip()))).first()[0]


def nearly_contains(text: str, query: str, edits: int) -> bool:
    """Whether some stretch of ``text`` is within ``edits`` insertions, deletions and substitutions of ``query``.

    Cut into one part more than there are edits, the query has a part that stands in the match unchanged. So only
    the surroundings of such parts are compared.
    """
    if edits == 0 or query in text:
        return query in text
    size, checked = len(query), 0
    cuts = [size * i // (edits + 1) for i in range(edits + 2)]
    spans = set()
    for low, high in zip(cuts, cuts[1:], strict=False):
        at = text.find(query[low:high])
        while at >= 0:
            spans.add((max(0, at - low - edits), at - low + size + edits))
            at = text.find(query[low:high], at + 1)
    for start, end in sorted(spans):
        # Spans that overlap are read once: the distances are carried on from where the last one ended.
        if start >= checked:
            row, checked = list(range(size + 1)), start
        for char in text[checked:end]:
            last, row[0] = row[0], 0
            for i, wanted in enumerate(query, 1):
                last, row[i] = row[i], min(last + (char != wanted), row[i] + 1, row[i - 1] + 1)
            if row[size] <= edits:
                return True
        checked = max(checked, end)
    return False


def excerpt(text: str, query: str) -> str:
    """``text`` around the first occurrence of ``query``, which is marked; all of it, unmarked, if it has none.

    It starts at the word of the occurrence if 50 characters or more come before, and ends at the first break after 200 characters.
    """
    lowered, wanted = text.lower(), query.lower()
    at = lowered.find(wanted)
    if at < 0:
        return text
    end = at + len(wanted)
    if len(lowered) != len(text):
        # A few letters turn into two in lower case: count them back.
        owner = [i for i, c in enumerate(text) for _ in c.lower()]
        at, end = owner[at], owner[end - 1] + 1
    start = 0 if at < CONTEXT_BEFORE else max(text.rfind(b, 0, at) for b in BREAKS) + 1
    stop = next((i for i in range(start + EXCERPT_LENGTH, len(text)) if text[i] in BREAKS), None)
    close = end if stop is None else min(end, stop)
    return text[start:at] + MARK_START + text[at:close] + MARK_END + text[close:stop] + ("" if stop is None else "…")


def candidate_fields(postings: DataFrame, query: str, *keys: str) -> DataFrame:
    """``owner`` and ``fields`` of records that hold enough trigrams of ``query``, which is in lower case, to match it."""
    grams = sorted({query[i : i + GRAM] for i in range(len(query) - GRAM + 1)})
    least = len(grams) - GRAM * allowed_edits(query)
    found = postings.where(F.col("gram").isin(grams)).select(*keys, "field", F.explode("owners").alias("owner"))
    found = found.groupBy(*keys, "owner", "field").agg(F.count("*").alias("n"))
    return found.where(F.col("n") >= least).groupBy(*keys, "owner").agg(F.collect_set("field").alias("fields"))


def matching_records(candidates: DataFrame, query: str) -> DataFrame:
    """``(object_id, href, text, score)`` of records of which a field listed in ``fields`` nearly contains ``query``."""
    ship_kernels()
    edits = allowed_edits(query)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            score = pd.Series(0, rows.index, "int32")
            for field, weight in FIELDS.items():
                score += [weight * (field in f and nearly_contains(v, query, edits)) for f, v in zip(rows["fields"], rows[f"_{field}"], strict=True)]
            yield rows.assign(score=score)[["object_id", "href", "text", "score"]]

    rows = candidates.select("object_id", "href", "text", "fields", *_lowered())
    return rows.mapInPandas(compare, "object_id string, href string, text string, score int").where("score > 0")


def ranked_hits(matches: DataFrame, query: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The best ``limit`` matches with their rank and an excerpt."""
    order = [F.col("score").desc(), F.col("object_id").asc()]
    top = matches.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    marked = F.udf(lambda text: None if text is None else excerpt(text, query), "string")
    return top.select("rank", "object_id", "href", "score", marked("text").alias("excerpt"))

"""Authors' careers, and comparisons of articles by the gender of their first author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.plans.authors import analysis_columns, first_authors
from citelens.plans.citations import clean_articles, clean_citations


# An author whose works have more authors than this together, repeats included,
# has co-authors counted in many tasks.
WIDELY_MET = 10_000_000


def author_careers(articles: DataFrame, authorships: DataFrame, widely_met: int = WIDELY_MET) -> DataFrame:
    """The career of every author over the delivered articles.

    A work is a DOI, whatever its case, in the year in which an article with it
    was first published. Returns for each ``cluster_id`` its ``works``, their
    ``first_year`` and ``last_year``, ``first_author_works`` and
    ``last_author_works`` (at the lowest and the highest place of the byline; a
    sole author has both), ``first_year_as_last`` and ``coauthors``, the number
    of different people among the other authors of its works.

    Author rows are reduced to one per work and person, and stored by work.
    Co-authors are the union of the author lists of an author's works, so pairs
    of people are no rows of their own, except for the few authors who met more
    than ``widely_met``.
    """
    works = clean_articles(articles).where("doi is not null").groupBy("doi").agg(
        F.year(F.min("publication_date")).alias("year")
    )
    rows = analysis_columns(authorships).where("doi_code is not null")
    people = rows.groupBy(F.lower("doi_code").alias("doi"), "cluster_id").agg(
        F.max(F.col("author_seq") == 1).alias("is_first"), F.max("author_seq").alias("place")
    )
    author = F.when(F.col("cluster_id").isNotNull(), F.struct("cluster_id", "is_first", "place"))
    teams = people.join(works, "doi").groupBy("doi", "year").agg(
        F.max("place").alias("end"), F.collect_list(author).alias("authors")
    ).checkpoint()
    last = F.col("place") == F.col("end")
    careers = teams.select("year", "end", F.size("authors").alias("size"), F.inline("authors")).groupBy("cluster_id").agg(
        F.count("*").alias("works"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if("is_first").alias("first_author_works"),
        F.count_if(last).alias("last_author_works"),
        F.min(F.when(last, F.col("year"))).alias("first_year_as_last"),
        F.sum("size").alias("met"),
    ).checkpoint()
    wide = F.broadcast(careers.where(F.col("met") > widely_met).select("cluster_id"))
    lists = teams.select(F.col("authors.cluster_id").alias("team"), F.explode("authors.cluster_id").alias("cluster_id"))
    # Lists of one author hardly ever meet before the shuffle, so they are only merged after it.
    union = F.array_distinct(F.flatten(F.collect_list("team")))
    few = lists.join(wide, "cluster_id", "left_anti").repartition("cluster_id").groupBy("cluster_id").agg(F.size(union).alias("people"))
    pairs = lists.join(wide, "cluster_id").select("cluster_id", F.explode("team").alias("other")).distinct()
    people = few.unionByName(pairs.groupBy("cluster_id").agg(F.count("*").alias("people")))
    return careers.drop("met").join(people.select("cluster_id", (F.col("people") - 1).alias("coauthors")), "cluster_id")


def time_to_first_citation(articles: DataFrame, citations: DataFrame, authorships: DataFrame) -> DataFrame:
    """How long preprints wait for their first citation, by ``gender`` of the
    first author (null if unknown or not one).

    All articles count, eligible or not. One without a citation is followed to
    the last day of the citation record and leaves the group then. Returns a row
    for each ``day`` after posting on which articles of a group are first cited:
    ``at_risk``, how many were uncited and still followed before it, ``events``,
    how many are cited on it, and ``uncited_share``, the Kaplan-Meier estimate
    after it. Days before posting count as day 0.

    Articles are counted per group and day first, so running totals go over
    days, not articles.
    """
    cited = clean_citations(citations).groupBy("arxiv_id").agg(
        F.min(F.when(F.col("cit") > 0, F.col("cit_day"))).alias("first_cited"), F.max("date").alias("latest")
    ).checkpoint()
    end = cited.agg(F.max("latest")).scalar()
    genders = first_authors(analysis_columns(authorships)).where("doi_code is not null").groupBy(
        F.lower("doi_code").alias("doi")
    ).agg(F.min("gender").alias("least"), F.max("gender").alias("most"))
    genders = genders.where("least = most").select("doi", F.col("least").alias("gender"))
    waits = clean_articles(articles).join(cited, "arxiv_id", "left").join(genders, "doi", "left")
    day = F.coalesce("first_cited", F.datediff(end, F.col("preprint_date")).cast("bigint"))
    days = waits.groupBy("gender", F.greatest(day, F.lit(0)).alias("day")).agg(
        F.count("first_cited").alias("events"), F.count("*").alias("leaving")
    )
    later = Window.partitionBy("gender").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    sooner = Window.partitionBy("gender").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = days.withColumn("at_risk", F.sum("leaving").over(later)).where("events > 0")
    share = F.product(1 - F.col("events") / F.col("at_risk")).over(sooner)
    return counted.select("gender", "day", "at_risk", "events", share.alias("uncited_share"))


def gender_matched_citations(study: DataFrame) -> DataFrame:
    """Each article of the study table led by a woman, next to the articles led
    by men that are most like it.

    These are all articles published in the same calendar year whose citations
    in the first preprint year are nearest to its own, above or below, ties
    included. Returns the article with its ``publication_year`` and totals, the
    ``distance`` to its matches, the number of ``matches`` and
    ``matched_postprint``, their mean citations after publication. Without a
    candidate ``matches`` is 0 and the other two are null.

    The search goes over the different numbers of citations in a year, each with
    how many men's articles have it, and not over pairs of articles. Reads
    ``study`` twice.
    """
    pre, post = F.col("preprint_citations_1styear"), F.col("postprint_citations_1styear")
    year = F.year("publication_date").alias("publication_year")
    men = F.col("first_gender") == "m"
    values = study.where(F.col("first_gender").isin("f", "m")).groupBy(year, pre).agg(
        F.count_if(men).alias("n"), F.sum(F.when(men, post)).alias("cited")
    )
    # The nearest number that men's articles have, from either side.
    candidate = F.when(F.col("n") > 0, F.struct(pre.alias("at"), "n", "cited"))
    by_year = Window.partitionBy("publication_year")

    def nearest(order: Column) -> Column:
        return F.last(candidate, ignorenulls=True).over(by_year.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    below, above = F.col("below"), F.col("above")
    distance = F.least(pre - below["at"], above["at"] - pre)
    sides = values.select("publication_year", pre, nearest(pre.asc()).alias("below"), nearest(pre.desc()).alias("above"))
    sides = sides.withColumn("distance", distance)
    # With distance 0 both sides are the same articles.
    use_below = F.coalesce(pre - below["at"] == F.col("distance"), F.lit(False))
    use_above = F.coalesce((above["at"] - pre == F.col("distance")) & (F.col("distance") > 0), F.lit(False))

    def both(field: str) -> Column:
        return F.when(use_below, below[field]).otherwise(0) + F.when(use_above, above[field]).otherwise(0)

    answers = sides.select("publication_year", pre, "distance", both("n").alias("matches"), both("cited").alias("cited"))
    women = study.where(F.col("first_gender") == "f").select("arxiv_id", year, pre, post)
    return women.join(answers, ["publication_year", "preprint_citations_1styear"]).select(
        "arxiv_id", "publication_year", "preprint_citations_1styear", "postprint_citations_1styear", "distance", "matches",
        F.when(F.col("matches") > 0, F.col("cited") / F.col("matches")).alias("matched_postprint"),
    )

"""Bibliometrics: cleaned publication records, citation counts by year, and an
h-index per first author.

Authors are matched to papers whose address text contains the author's name
(so ``Li, X`` also credits ``Li, XY``), or, in the exact variant, to papers
listing the name in a bracketed author block.

The substring match looks for all names at once in one pass over each address,
with an automaton of the names in every task. Names too many for that meet the
papers in a blocked join, not authors x papers: each name of at least ``K``
characters is keyed by its rarest ``K``-gram (frequencies counted over the
papers), papers emit their distinct ``K``-grams, the two meet in an equi-join and
``contains`` confirms each candidate. Shorter names meet the papers' substrings of
their own length. The h-index needs no per-author sort
of papers: matches are first counted per (author, citation count), and the
window runs over those few distinct counts, so a prolific author never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import bounded_broadcast
from ledgerflow.operators.patterns import bounded_patterns, patterns_in_texts
from ledgerflow.sources.tables import read_table

GRAM = 5
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
FIRST_YEAR, LAST_YEAR = 2006, 2016


def whole_number(col: str) -> Column:
    """The text as an int when it reads as a whole number (blanks around it
    allowed), else NULL: 'n/a', '', '12.0' and '20l4' fail."""
    c = F.col(col)
    return F.when(c.rlike(WHOLE_NUMBER), F.expr(f"try_cast(trim({col}) as int)"))


def first_author(c1: Column) -> Column:
    """Address text without its first character, cut before the first ']',
    then before the first '; '."""
    return F.substring_index(F.substring_index(F.substring(c1, 2, 1 << 30), "]", 1), "; ", 1)


def clean_publications(papers: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Records with whole-number citations and year, year in range, and an
    address text; repeated records stay repeated."""
    typed = papers.select("ti", "so", "c1", "ut", whole_number("tc").alias("citations"),
                          whole_number("py").alias("year"))
    kept = typed.where(F.col("citations").isNotNull() & F.col("year").between(first_year, last_year)
                       & F.col("c1").isNotNull() & (F.col("c1") != ""))
    return kept.select("ti", "so", "c1", first_author(F.col("c1")).alias("first_author"), "citations", "year", "ut")


def citations_by_year(clean: DataFrame) -> DataFrame:
    """Number of cleaned record occurrences per (year, citations)."""
    return clean.groupBy("year", "citations").agg(F.count(F.lit(1)).alias("papers"))


def _grams(text: Column, k: int) -> Column:
    """Distinct substrings of length ``k`` of ``text`` (one '' for k = 0)."""
    if k == 0:
        return F.array(F.lit(""))
    n = F.length(text) - F.lit(k) + 1
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(0))),
                                        lambda i: F.substring(text, i, k)))


def _safe_grams(text: Column, k: int) -> Column:
    return F.when(F.length(text) >= k, _grams(text, k)).otherwise(F.array().cast("array<string>"))


def author_paper_match(authors: DataFrame, papers: DataFrame) -> DataFrame:
    """All (author, paper occurrence) pairs where the paper's ``c1`` contains the
    author's name as a literal, case-sensitive substring.

    ``authors``: column ``first_author`` (distinct names). ``papers``: ``c1``
    plus any columns to carry. Returns the author column plus the paper columns.
    """
    names = bounded_patterns(authors.select("first_author").where(F.col("first_author").isNotNull()).distinct())
    if names is None:
        return blocked_match(authors, papers)
    return patterns_in_texts(papers, "c1", names, "first_author").select("first_author", *papers.columns)


def blocked_match(authors: DataFrame, papers: DataFrame, k: int = GRAM) -> DataFrame:
    """:func:`author_paper_match` as a join, for any number of authors."""
    names = authors.select("first_author").where(F.col("first_author").isNotNull()).distinct()
    pcols = papers.columns
    long_names = names.where(F.length("first_author") >= k)
    name_grams = long_names.select("first_author", F.explode(_grams(F.col("first_author"), k)).alias("_gram"))
    # Only grams that occur in some name can matter. When that set has a proven
    # size bound it is broadcast, so each paper's grams are filtered as they are
    # generated and the text-length blow-up never reaches a shuffle.
    wanted = bounded_broadcast(name_grams.select("_gram").distinct())
    paper_grams = (papers.select(*pcols, F.explode(_safe_grams(F.col("c1"), k)).alias("_gram"))
                   .join(wanted, "_gram", "left_semi"))
    freq = paper_grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (name_grams.join(freq, "_gram", "left")
              .groupBy("first_author")
              .agg(F.min_by("_gram", F.struct(F.coalesce("_n", F.lit(0)), F.col("_gram"))).alias("_gram")))
    parts = [paper_grams.join(rarest, "_gram").drop("_gram")]
    short_lengths = sorted(r[0] for r in names.where(F.length("first_author") < k)
                           .select(F.length("first_author")).distinct().collect())
    for n in short_lengths:
        short = bounded_broadcast(names.where(F.length("first_author") == n).withColumnRenamed("first_author", "_gram"))
        subs = papers.select(*pcols, F.explode(_safe_grams(F.col("c1"), n) if n else _grams(F.col("c1"), 0))
                             .alias("_gram"))
        parts.append(subs.join(short, "_gram").withColumn("first_author", F.col("_gram")).drop("_gram"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    return pairs.where(F.col("c1").contains(F.col("first_author"))).select("first_author", *pcols)


def listed_authors(c1: Column) -> Column:
    """Distinct names listed in the bracketed author blocks of ``c1`` ('; '-separated)."""
    blocks = F.regexp_extract_all(c1, F.lit(r"\[([^\]]*)\]"), 1)
    return F.array_distinct(F.flatten(F.transform(blocks, lambda b: F.split(b, "; "))))


def author_exact_match(authors: DataFrame, papers: DataFrame) -> DataFrame:
    """(author, paper occurrence) pairs where the paper lists the author exactly."""
    names = authors.select("first_author").distinct()
    listed = papers.select(*papers.columns, F.explode(listed_authors(F.col("c1"))).alias("first_author"))
    return listed.join(names, "first_author", "left_semi")


def h_indices(matches: DataFrame) -> DataFrame:
    """Per author: ``h_index`` (largest i with c_i >= i, 0 if none) and
    ``h_crossing`` (first rank i with i >= c_i, NULL if none), citations sorted
    descending. Computed over (author, citation count) groups: with N(c) the
    number of papers with at least c citations, the ranks of the papers with
    exactly c citations run from N(c) - count + 1 to N(c)."""
    per_c = matches.groupBy("first_author", "citations").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy("first_author").orderBy(F.col("citations").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = per_c.withColumn("_to", F.sum("_cnt").over(w)).withColumn("_from", F.col("_to") - F.col("_cnt") + 1)
    cross = F.greatest(F.col("_from"), F.col("citations").cast("bigint"))
    return ranked.groupBy("first_author").agg(
        F.greatest(F.max(F.least(F.col("citations").cast("bigint"), F.col("_to"))), F.lit(0)).cast("int")
        .alias("h_index"),
        F.min(F.when(cross <= F.col("_to"), cross)).cast("int").alias("h_crossing"))


def institutions(c1: Column) -> Column:
    """Distinct institutions of an address text: bracketed author blocks removed, then of each
    ';'-separated address what stands before its first comma."""
    parts = F.split(F.regexp_replace(c1, r"\[[^\]]*\]", ""), ";")
    return F.array_distinct(F.filter(F.transform(parts, lambda p: F.trim(F.substring_index(p, ",", 1))),
                                     lambda name: name != ""))


def institution_impact(clean: DataFrame) -> DataFrame:
    """Papers, citations and h-index of every institution, and its citations relative to the
    average paper of the same year (papers of years without citations are left out there).

    Records with the same ``ut`` count once, those without one each. As in :func:`h_indices`, papers are first
    counted per citation count, so a large institution never lands whole in one task."""
    papers = clean.select("ut", "c1", "citations", "year")
    once = papers.where("ut is not null").dropDuplicates(["ut"]).unionByName(papers.where("ut is null"))
    yearly = once.groupBy("year").agg(F.avg("citations").alias("_mean")).where(F.col("_mean") != 0)
    listed = (once.join(yearly, "year", "left")
              .select(F.explode(institutions(F.col("c1"))).alias("institution"), F.col("citations").cast("bigint"),
                      (F.col("citations") / F.col("_mean")).alias("_relative")))
    counted = listed.groupBy("institution", "citations").agg(
        F.count(F.lit(1)).alias("_papers"), F.sum("_relative").alias("_sum"), F.count("_relative").alias("_n"))
    most_cited = Window.partitionBy("institution").orderBy(F.col("citations").desc())
    return (counted.withColumn("_rank", F.sum("_papers").over(most_cited)).groupBy("institution").agg(
        F.sum("_papers").alias("papers"), F.sum(F.col("citations") * F.col("_papers")).alias("citations"),
        F.greatest(F.max(F.least("citations", "_rank")), F.lit(0)).cast("int").alias("h_index"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("relative_impact")))


def author_impact(clean: DataFrame, match: str = "substring") -> DataFrame:
    """h-index, crossing rank and latest year of every first author."""
    authors = clean.select("first_author").distinct()
    papers = clean.select("c1", "citations")
    if match == "exact":
        matches = author_exact_match(authors, papers)
    else:
        matches = author_paper_match(authors, papers)
    last = clean.groupBy("first_author").agg(F.max("year").alias("last_year"))
    return h_indices(matches).join(last, "first_author", "right").select(
        "first_author", F.coalesce("h_index", F.lit(0)).alias("h_index"), "h_crossing", "last_year")


# --------------------------------------------------------------------------- table-level jobs

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_publications(read_table(spark, tables_dir, "papers"))


def clean_publications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def citations_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations_by_year(_clean(spark, tables_dir))


def author_paper_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return author_paper_match(clean.select("first_author"), clean.select("c1", "ut", "citations")).select(
        "first_author", "ut", "citations")


def author_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_impact(_clean(spark, tables_dir))


def author_impact_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_impact(_clean(spark, tables_dir), match="exact")


# --------------------------------------------------------------------------- SQL statements the tests compare with

CLEAN_PUBLICATIONS_SQL = r"""
SELECT ti, so, c1, split_part(split_part(substr(c1, 2), ']', 1), '; ', 1) AS first_author,
       CAST(trim(tc) AS INTEGER) AS citations, CAST(trim(py) AS INTEGER) AS year, ut
FROM papers
WHERE regexp_full_match(tc, '\s*[+-]?[0-9]+\s*') AND regexp_full_match(py, '\s*[+-]?[0-9]+\s*')
  AND CAST(trim(py) AS INTEGER) BETWEEN 2006 AND 2016 AND c1 IS NOT NULL AND c1 <> ''
"""

CITATIONS_BY_YEAR_SQL = f"""
SELECT year, citations, count(*) AS papers FROM ({CLEAN_PUBLICATIONS_SQL}) GROUP BY 1, 2
"""

AUTHOR_PAPER_MATCH_SQL = f"""
WITH c AS ({CLEAN_PUBLICATIONS_SQL}), a AS (SELECT DISTINCT first_author FROM c)
SELECT a.first_author, c.ut, c.citations FROM a JOIN c ON contains(c.c1, a.first_author)
"""


def _impact_sql(match_sql: str) -> str:
    return f"""
WITH c AS ({CLEAN_PUBLICATIONS_SQL}),
m AS ({match_sql}),
r AS (SELECT first_author, citations,
             row_number() OVER (PARTITION BY first_author ORDER BY citations DESC) AS i FROM m),
h AS (SELECT first_author, CAST(max(CASE WHEN citations >= i THEN i ELSE 0 END) AS INTEGER) AS h_index,
             CAST(min(CASE WHEN i >= citations THEN i END) AS INTEGER) AS h_crossing FROM r GROUP BY 1),
y AS (SELECT first_author, max(year) AS last_year FROM c GROUP BY 1)
SELECT y.first_author, coalesce(h.h_index, 0) AS h_index, h.h_crossing, y.last_year
FROM y LEFT JOIN h USING (first_author)
"""


AUTHOR_IMPACT_SQL = _impact_sql("""
SELECT a.first_author, p.citations FROM (SELECT DISTINCT first_author FROM c) a
JOIN c p ON contains(p.c1, a.first_author)""")

AUTHOR_IMPACT_EXACT_SQL = _impact_sql(r"""
SELECT a.first_author, p.citations FROM (SELECT DISTINCT first_author FROM c) a
JOIN (SELECT citations, list_distinct(flatten(list_transform(regexp_extract_all(c1, '\[([^\]]*)\]', 1),
                                                              lambda b: string_split(b, '; ')))) AS names
      FROM c) p ON list_contains(p.names, a.first_author)""")


def institution_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return institution_impact(_clean(spark, tables_dir))


INSTITUTION_IMPACT_SQL = rf"""
WITH p AS (SELECT DISTINCT ut, c1, citations, year FROM ({CLEAN_PUBLICATIONS_SQL})),
y AS (SELECT year, avg(citations) AS m FROM p GROUP BY 1),
i AS (SELECT DISTINCT ut, citations, year, trim(split_part(part, ',', 1)) AS institution
      FROM (SELECT *, unnest(string_split(regexp_replace(c1, '\[[^\]]*\]', '', 'g'), ';')) AS part FROM p)),
r AS (SELECT i.*, CASE WHEN m <> 0 THEN citations / m END AS relative,
             row_number() OVER (PARTITION BY institution ORDER BY citations DESC) AS n
      FROM i JOIN y USING (year) WHERE institution <> '')
SELECT institution, count(*) AS papers, CAST(sum(citations) AS BIGINT) AS citations,
       CAST(count(*) FILTER (citations >= n) AS INTEGER) AS h_index, avg(relative) AS relative_impact
FROM r GROUP BY 1
"""

import pytest

from ledgerflow.plans import citations
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("job,sql", [
    (citations.clean_publications_job, citations.CLEAN_PUBLICATIONS_SQL),
    (citations.citations_by_year_job, citations.CITATIONS_BY_YEAR_SQL),
    (citations.author_paper_match_job, citations.AUTHOR_PAPER_MATCH_SQL),
    (citations.author_impact_job, citations.AUTHOR_IMPACT_SQL),
    (citations.author_impact_exact_job, citations.AUTHOR_IMPACT_EXACT_SQL),
])
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


SCHEMA = "ut string, ti string, so string, c1 string, tc string, py string"


def test_cleaning_and_first_author(spark):
    rows = [("1", "t", "s", "[Ng, A; Roe, B] Univ", " 12 ", "2010"), ("2", "t", "s", "Univ X", "3", "2011"),
            ("3", "t", "s", "[A] x", "12.0", "2010"), ("4", "t", "s", "[A] x", "n/a", "2010"),
            ("5", "t", "s", "[A] x", "1", "20l4"), ("6", "t", "s", "", "1", "2010"), ("7", "t", "s", None, "1", "2010"),
            ("8", "t", "s", "[A] x", "1", "2017")]
    out = citations.clean_publications(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.ut, r.first_author, r.citations) for r in out) == [("1", "Ng, A", 12), ("2", "niv X", 3)]


@pytest.mark.parametrize("cits,h,cross", [([10, 8, 1], 2, 3), ([10, 8], 2, None), ([0], 0, 1), ([3, 3, 3], 3, 3),
                                          ([5, 5, 1, 1], 2, 3)])
def test_h_index_examples(spark, cits, h, cross):
    m = spark.createDataFrame([("A", c) for c in cits], "first_author string, citations int")
    r = citations.h_indices(m).collect()[0]
    assert (r.h_index, r.h_crossing) == (h, cross)


MATCHES = [citations.author_paper_match, citations.blocked_match]


@pytest.mark.parametrize("match", MATCHES)
def test_match_equals_plain(spark, match):
    from pyspark.sql import functions as F
    # Invented names; short ones take the small-length path, '%' and '_' are literal.
    c1s = ["[Li, XY; Wu, A] Univ", "[Li, X] Inst", "[Al_%, B] Lab", "[Wu, A] Co", "[Q] Z", "[] empty"]
    papers = spark.createDataFrame([(c, i) for i, c in enumerate(c1s)], "c1 string, citations int")
    authors = spark.createDataFrame([("Li, X",), ("Wu, A",), ("Al_%, B",), ("Q",), ("",), ("Li, XY",)],
                                    "first_author string")
    got = sorted((r.first_author, r.citations) for r in match(authors, papers).collect())
    plain = sorted((r.first_author, r.citations) for r in
                   authors.crossJoin(papers).where(F.col("c1").contains(F.col("first_author"))).collect())
    assert got == plain and len(got) > 6


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

text = st.text(alphabet="ab ,;[]%_", max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(text, min_size=1, max_size=6), st.lists(text, min_size=1, max_size=5))
def test_match_property(spark, c1s, names):
    from pyspark.sql import functions as F
    papers = spark.createDataFrame([(c, i) for i, c in enumerate(c1s)], "c1 string, citations int")
    authors = spark.createDataFrame([(n,) for n in names], "first_author string")
    want = sorted((n, i) for n in set(names) for i, c in enumerate(c1s) if n in c)
    for found in (citations.author_paper_match(authors, papers), citations.blocked_match(authors, papers, k=3)):
        assert sorted((r.first_author, r.citations) for r in found.collect()) == want


def test_addresses_are_not_shuffled(spark, small_dir):
    plan = citations.author_paper_match_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_too_many_names_take_the_join(spark, small_dir, monkeypatch):
    few = citations.author_impact_job(spark, small_dir).collect()
    monkeypatch.setattr("ledgerflow.operators.patterns.MOST_PATTERNS", 10)
    assert sorted(citations.author_impact_job(spark, small_dir).collect()) == sorted(few)

"""Global ranking, pages and the paging summary."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from biblioflow.operators import paging
from tests.conftest import plan_text, rows


def _books(spark, n):
    # Made-up books whose first-seen positions are sparse and shuffled.
    data = [(f"isbn{i}", i * 7919 % 100003 * 1000 + i, i) for i in range(n)]
    return spark.createDataFrame(data, "isbn string, first_row_order bigint, k int").repartition(5)


@pytest.mark.parametrize("ranges", [1, 3, 50, None])
def test_global_rank_equals_a_full_sort(spark, ranges):
    books = _books(spark, 137)
    got = rows(paging.global_rank(books, "first_row_order", "rank", ranges), ["isbn", "rank"])
    expected = books.select("isbn", F.row_number().over(Window.orderBy("first_row_order")).alias("rank"))
    assert got == rows(expected)


@pytest.mark.parametrize("ranges", [1, 7])
def test_rank_within_groups(spark, ranges):
    books = _books(spark, 137).withColumn("part", F.col("k") % 3)
    got = rows(paging.global_rank(books, "first_row_order", "rank", ranges, "part"), ["isbn", "rank"])
    expected = books.select("isbn", F.row_number().over(Window.partitionBy("part").orderBy("first_row_order")).alias("rank"))
    assert got == rows(expected)


def test_rank_plan_does_not_grow_with_the_table(spark):
    sizes = {len(plan_text(paging.global_rank(_books(spark, n), "first_row_order", "rank", 40))) // 100 for n in (10, 1000)}
    assert len(sizes) == 1


def _view(spark, n):
    books = _books(spark, n)
    return books.select(
        "isbn",
        F.lit("t").alias("titre"),
        F.lit("a").alias("auteur"),
        F.lit("c").alias("categorie"),
        F.lit(None).cast("date").alias("date_publication"),
        F.lit(1).cast("bigint").alias("stock_initial"),
        F.lit(1).cast("bigint").alias("stock_actuel"),
        "first_row_order",
    )


def test_pages_partition_the_books(spark):
    view = _view(spark, 45)
    pages = paging.catalogue_pages(view, 8, ranges=4)
    got = sorted((r.page, r.position) for r in pages.collect())
    assert got == [((i // 8) + 1, (i % 8) + 1) for i in range(45)]
    ordered = [r.isbn for r in view.orderBy("first_row_order").collect()]
    by_rank = [r.isbn for r in pages.orderBy("page", "position").collect()]
    assert by_rank == ordered
    page2 = paging.catalogue_page(view, 2, 10)
    assert [r.rank for r in page2.orderBy("rank").collect()] == list(range(11, 21))
    assert [r.isbn for r in page2.orderBy("rank").collect()] == ordered[10:20]
    assert paging.catalogue_page(view, 6, 10).count() == 0
    with pytest.raises(ValueError):
        paging.catalogue_page(view, 0, 10)


def test_page_summary(spark):
    summary = {r.page: r for r in paging.page_summary(_view(spark, 19), 8).collect()}
    assert sorted(summary) == [1, 2, 3, 4]
    assert [summary[p].n_books for p in (1, 2, 3, 4)] == [8, 8, 3, 0]
    assert summary[1].has_prev is False and summary[3].has_next is False and summary[2].has_next is True
    assert summary[1].n_pages == 3 and summary[4].total == 19

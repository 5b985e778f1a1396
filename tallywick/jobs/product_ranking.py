"""Rank the products in review files by ratings centered on each user's mean."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tallywick.arguments import require_at_least
from tallywick.jobs.report import Report
from tallywick.operators.ratings import top_products
from tallywick.plans.side_tables import SideTable
from tallywick.sources.line_counts import LineCounter
from tallywick.sources.readers import read_reviews
from tallywick.sources.writers import format_ranking_line


def rank_products_in_files(
    spark: SparkSession,
    min_partitions: int,
    n: int,
    path: str,
    *,
    strict: bool = False,
    require_usable: bool = False,
) -> Report:
    """Report the best ``n`` products of the ``product,user,rating[,...]`` lines at ``path``."""
    require_at_least(1, min_partitions=min_partitions)
    require_at_least(0, n=n)
    counter = LineCounter()
    reviews = read_reviews(
        spark, path, strict=strict, counter=counter, min_partitions=min_partitions
    )
    ranking = SideTable(
        top_products(reviews, n).withColumn("line", format_ranking_line())
    )

    def format_report_lines() -> Iterator[str]:
        yield f"INPUT PARAMETERS: K={min_partitions} T={n} file={path}"
        yield ""
        yield "OUTPUT:"
        for product in ranking.sorted_rows("rank_no"):
            yield product.line

    return Report(
        ranking.frame.drop("line"), format_report_lines, counter.counts(require_usable)
    )

"""Published reports equal the reports on the raw tables, and a rerun replaces them."""

from marquee.plans.publish import STANDING_REPORTS, publish_reports
from tables import tiny


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_published_tables_are_replaced_on_a_rerun(spark, tmp_path, scratch):
    folder = tiny(spark, str(tmp_path))
    first = publish_reports(spark, folder, database="shop_reports", out_dir=scratch)
    again = publish_reports(spark, folder, database="shop_reports", out_dir=scratch)
    assert _rows(first) == _rows(again) and first.count() == 16
    counts = dict(tuple(r) for r in again.collect())
    for answer in STANDING_REPORTS:
        published = spark.table(f"shop_reports.{answer.__name__}")
        assert _rows(published) == _rows(answer(spark, folder))
        assert published.count() == counts[answer.__name__]

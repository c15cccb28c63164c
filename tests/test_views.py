"""A saved view is plain SQL, so it relies on adaptive query execution to handle join key skew."""

from martwright.plans.content.articles import published_articles_view
from martwright.sources.tables import table_path


def test_view_uses_aqe_skew_join_for_skewed_author_id(spark, tmp_path, configure):
    tables_dir = str(tmp_path)
    authors = spark.range(1_000).selectExpr("id", "string(id) AS name")
    articles = spark.range(30_000, numPartitions=6).selectExpr(
        "id",
        "md5(string(id)) AS title",
        "if(id % 3 = 0, 0, id % 1000) AS author_id",
        "true AS is_published",
        "timestamp_seconds(id) AS created_at",
    )
    authors.write.parquet(table_path(tables_dir, "authors"))
    articles.write.parquet(table_path(tables_dir, "articles"))
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    view = published_articles_view(spark, tables_dir)
    assert len(view.collect()) == 30_000
    assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()

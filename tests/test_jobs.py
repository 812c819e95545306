"""Jobs that store tables: reruns, filters and rendering."""

from pyspark.sql import functions as F

from cinespark.operators import features as FE


def test_export_renders_lists(spark):
    # Made-up feature rows: lists with names, an empty list, a NULL list and numbers.
    rows = [(1, ["Ann Lee", "O'Neil"], [0, 2], []), (2, None, None, ["kw"])]
    df = spark.createDataFrame(rows, "tmdbId long, actor_name array<string>, gender array<int>, keyword_name array<string>")
    for c in FE.FEATURE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("array<string>" if c in FE.LIST_COLUMNS else "string"))
    out = {r.tmdbId: r for r in FE.features_export(df.select(*FE.FEATURE_COLUMNS)).collect()}
    assert out[1].actor_name == "[Ann Lee, O'Neil]" and out[1].gender == "[0, 2]" and out[1].keyword_name == "[]"
    assert out[2].actor_name is None and out[2].keyword_name == "[kw]"

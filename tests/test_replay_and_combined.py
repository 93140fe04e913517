"""Second chances for quarantined rows, Silver from two deliveries, and the report's text check.

All survey answers here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from tierline.plans import  survey_queries
from tierline.sources import tables


def test_combined_silver_keeps_one_row_per_respondent(spark, data_root):
    small = str(data_root / "sf0.001")
    both = survey_queries.responses(spark, small).select("person_id").union(survey_queries.survey_csv_scan(spark, small).select("person_id"))
    combined = survey_queries.survey_combined_silver(spark, small)
    people = [r["person_id"] for r in combined.collect()]
    assert len(people) == len(set(people)) and set(people) <= {r[0] for r in both.distinct().collect()}
    assert combined.columns == survey_queries.valid_silver(spark, small).columns
    assert combined.select("file_name").distinct().count() > survey_queries.valid_silver(spark, small).select("file_name").distinct().count()


def test_changed_report_text_is_an_error(spark):
    report = spark.createDataFrame([("age", "None", 0.1)], "variable_1 string, variable_2 string, correlation double")
    tables.require_same_text(report, report)
    with pytest.raises(ValueError, match="None"):
        tables.require_same_text(report, report.withColumn("variable_2", F.lit(None).cast("string")))

import os
import tempfile

from tests.compare import rows_of_spark
from tidemark.__main__ import main
from tidemark.catalog import side_outputs


def test_cli_writes_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "pv")
    main(["page_views_hourly", sf_small, "--output", out])
    assert spark.read.parquet(out).columns == ["window_end", "views"]


def test_cli_writes_side_outputs(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rows")
    for job, side in (("login_lines_parse", "rejects"), ("ad_province_runs", "warnings"), ("order_pay_outcomes", "timeouts")):
        main([job, sf_small, "--output", f"{out}-{job}"])
        written = spark.read.parquet(f"{out}-{job}-{side}")
        assert written.count() == side_outputs()[job][side](spark, sf_small).count()
    timeouts = spark.read.parquet(f"{out}-order_pay_outcomes").where("result = 'timeout'")
    assert rows_of_spark(spark.read.parquet(f"{out}-order_pay_outcomes-timeouts")) == rows_of_spark(timeouts) != []
    lines = spark.read.parquet(os.path.join(sf_small, "topic_lines.parquet")).where("topic = 'login'").count()
    assert spark.read.parquet(f"{out}-login_lines_parse").count() + spark.read.parquet(f"{out}-login_lines_parse-rejects").count() == lines

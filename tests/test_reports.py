"""Report tables: absent survey versions, and metrics that average the folds."""

from crowdlens.plans import jobs


def test_reports_carry_a_survey_version_without_responses(spark, sf_tiny, tmp_path):
    rows = spark.read.parquet(f"{sf_tiny}/judgments.parquet").where("SurveyVersion <> 4")
    rows.write.parquet(str(tmp_path / "judgments.parquet"))
    wide = jobs.metrics_wide_filled(spark, str(tmp_path)).collect()
    assert wide and all(r["ver4_accuracy"] == "" and r["ver3_accuracy"] != "" for r in wide)
    assert jobs.best_report(spark, str(tmp_path)).first()["ver4_accuracy"] is None
    scopes = {r[0] for r in jobs.best_report_long(spark, str(tmp_path)).collect()}
    assert "top10_ver4" in scopes and "3" in scopes and "4" not in scopes


def test_reports_read_written_predictions_and_not_the_log(spark, sf_tiny):
    for report in (jobs.best_report, jobs.best_report_long, jobs.ablation_table):
        assert report(spark, sf_tiny).inputFiles() == []

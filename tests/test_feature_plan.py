"""The feature table reads each raw JSON cell once, however many features need it."""

from folders import data_dir

from marquee.plans import features


def test_no_raw_cell_is_parsed_again_by_the_final_plan(spark, capsys):
    features.feature_table(spark, data_dir("sf0.001")).explain(True)
    plan = capsys.readouterr().out
    assert "monthly_franchise_density" in plan
    assert "from_json" not in plan

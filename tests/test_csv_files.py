"""Sales CSV files: large ones are split among tasks, and values with line breaks stay whole."""

import pytest

from demandtree.sources.csv_files import read_sales_csv


@pytest.mark.parametrize("model, splits", [('"a, ""b"""', True), ('5" lift', False), ('"a\nb"', False)])
def test_files_are_split_when_records_lie_on_one_line(spark, tmp_path, model, splits):
    path = tmp_path / "sales.csv"
    path.write_text("Model,Price ($)\n" + f"{model},1.50\n" * 2000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        sales = read_sales_csv(spark, str(path), ["Model", "Price ($)"])
        rows = sales.collect()
        assert (sales.rdd.getNumPartitions() > 1) == splits
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {'"a, ""b"""': 'a, "b"', '"a\nb"': "a\nb"}.get(model, model)
    assert len(rows) == 2000 and {row.model for row in rows} == {expected}

"""The command-line entry point runs a job end to end."""

from keelson import cli
from keelson.workspace import run_folder


def test_merge_dimension_command(spark, data_root, capsys):
    tables = f"{data_root}/sf0.01"
    out = f"{run_folder(spark, 'cli-test')}/dimension"
    assert cli.main(["merge-dimension", "--target", f"{tables}/customer_dim.parquet",
                     "--updates", f"{tables}/customer_updates.parquet", "--output", out, "--batch", "1"]) == 0
    printed = capsys.readouterr().out
    assert '"final"' in printed
    assert spark.read.parquet(out).count() > 0


def test_toll_revenue_command(spark, data_root):
    out = f"{run_folder(spark, 'cli-test')}/daily"
    assert cli.main(["toll-revenue", "--tables", f"{data_root}/sf0.01", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 31


def test_other_commands(spark, data_root, capsys):
    tables = f"{data_root}/sf0.01"
    root = run_folder(spark, "cli-test")
    assert cli.main(["replay-batches", "--target", f"{tables}/customer_dim.parquet",
                     "--updates", f"{tables}/customer_updates.parquet", "--work", f"{root}/replay"]) == 0
    final = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(final).count() > 0
    assert cli.main(["normalize-documents", "--documents", f"{tables}/order_docs.parquet", "--output", f"{root}/docs"]) == 0
    assert "order_items" in capsys.readouterr().out
    spark.read.parquet(f"{tables}/order_docs.parquet").write.json(f"{root}/lines")
    assert cli.main(["normalize-documents", "--documents", f"{root}/lines", "--format", "json", "--output", f"{root}/from-json"]) == 0
    assert spark.read.parquet(f"{root}/from-json/order_items").count() == spark.read.parquet(f"{root}/docs/order_items").count()
    assert cli.main(["ingest-envelopes", "--envelopes", f"{tables}/name_envelopes.parquet", "--output", f"{root}/env"]) == 0
    assert spark.read.parquet(f"{root}/env/rows").count() > 0

import pytest

from meterline import cli, schemas
from meterline.sources.csv_export import read_export
from tests.builders import create_df, make_payload, make_reading, make_record
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, topic, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing small input tables."""
    topic.deliver(
        [
            make_record(0, make_payload(100, 52), arrival=100),
            make_record(1, make_payload(120, 99), arrival=120),
        ]
    )
    upload_json = f"[{make_payload(110, 7)}]"
    input_tables = {
        "history": create_df(spark, [make_reading(90, 50)]),
        "rules": create_df(
            spark,
            [("device1", schemas.EXPORT_SIGNAL, 0, 100, None)],
            schemas.RANGE_RULES_SCHEMA,
        ),
        "uploads": create_df(
            spark, [(1, "json", 0, upload_json)], schemas.UPLOADS_SCHEMA
        ),
    }
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1.json").write_text(upload_json)

    def run_command(command: str) -> None:
        for name, df in input_tables.items():
            if f"@/{name}" in command:
                df.coalesce(1).write.parquet(str(tmp_path / name), mode="ignore")
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])

    return run_command


def test_export_and_preview(spark, run, out, capsys):
    run("export-csv --readings @/history --output @/csv")
    assert collect_sorted_rows(read_export(spark, out / "csv")) == [
        make_reading(90, 50)
    ]
    run("show --table @/history")
    stdout = capsys.readouterr().out
    assert "value: float" in stdout and "90.0000000" in stdout


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__.splitlines()[0] in stdout
        for name, query in cli.QUERIES.items()
    )

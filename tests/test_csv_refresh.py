"""CSV deliveries keep every value, and dashboards are a snapshot of the stored marts."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same_rows, duck
from pitwall.plans import dashboards
from pitwall.sources import Layer, fresh_folder, fresh_name, read_quoted_csv, write_quoted_csv

# Made-up texts with everything that CSV gives a meaning.
TEXTS = ['say "hi"', '"', '""', "a,b", "line\nbreak", "cr\rhere", "both\r\nof them", "back\\slash", 'end\\', '\\"', " outer ", "\t", "\\N", "", None, "é ß 漢", "#x", "'", "a;b", "\n"]


def layers(spark):
    return tuple(Layer(fresh_name(n), fresh_folder(spark, n)) for n in ("curated", "presentation"))


def test_every_value_survives(spark):
    numbers = [(1, 2.5, 0.1, dt.date(1950, 1, 2)), (None, None, None, None), (-7, 1e300, 3.4e38, dt.date(2026, 12, 31))]
    rows = [(i, t, *numbers[i % 3], TEXTS[-i]) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, a string, n int, d double, f float, day date, b string").repartition(2)
    path = fresh_folder(spark, "quoted")
    write_quoted_csv(df, path)
    got = read_quoted_csv(spark, path, df.schema)
    assert got.schema == df.schema and sorted(got.collect(), key=str) == sorted(df.collect(), key=str)


def test_other_writers_and_faults(spark, tmp_path):
    file = tmp_path / "races.csv"
    file.write_text('name,extra,raceId\n"The ""Grand"" one,\nat last",x,5\n\\N,,\\N\n', encoding="utf-8")
    schema = "raceId long, name string"
    got = read_quoted_csv(spark, str(file), spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in got.collect()] == [(5, 'The "Grand" one,\nat last'), (None, "\\N")]
    file.write_text("raceId,name\n5x,a\n", encoding="utf-8")
    with pytest.raises(Exception, match="raceId can't be read as bigint: 5x"):
        read_quoted_csv(spark, str(file), spark.createDataFrame([], schema).schema).collect()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_dashboards_match_reference_sql(spark, data_dir, name):
    raw = str(data_dir / name)
    assert_same_rows(dashboards.run_dashboards_from_marts(spark, raw), duck(raw), dashboards.DASHBOARDS_SQL)

"""Column types found from the values of CSV files."""

from sightline.plans.csv_state import adopt_unknown_csv
from sightline.sources.store import TableStore

# Made up for the test: each column's values and the type that keeps all of them.
COLUMNS = {
    "whole": (["0", "-12", None, "9223372036854775807"], "bigint"),
    "beyond whole": (["9223372036854775808", "1", None, "2"], "double"),
    "number": (["1.50", "-2e-7", "3", None], "double"),
    "endless": (["1e999", "1", "2", "3"], "string"),
    "code": (["007", "1", "2", "3"], "string"),
    "padded": ([" 1", "1", "2", "3"], "string"),
    "broken line": (["1\n", "1", "2", "3"], "string"),
    "other digits": (["١", "1", "2", "3"], "string"),
    "day": (["2024-02-29", None, "0001-01-01", "9999-12-31"], "date"),
    "no day": (["2023-02-29", "2024-01-01", None, None], "string"),
    "time": (["2024-02-29T23:59:59.000001", None, None, None], "timestamp_ntz"),
    "no time": (["2024-02-29T24:00:00.000000", None, None, None], "string"),
    "mixed": (["2024-02-29", "2024-02-29T00:00:00.000000", None, None], "string"),
    "empty text": (["", "1", "2", None], "string"),
    "nothing": ([None] * 4, "string"),
    "a.b`c": (["1", "2", "3", "4"], "bigint"),
}


def _field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_types_fit_all_values(spark, tmp_path):
    rows = list(zip(*[values for values, _ in COLUMNS.values()]))
    lines = [",".join(map(_field, row)) for row in [tuple(COLUMNS), *rows]]
    (tmp_path / "made.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "header.csv").write_text("a,b\n", encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "store"))
    files = {name: str(tmp_path / f"{name}.csv") for name in ("made", "header")}
    found = [tuple(r) for r in adopt_unknown_csv(store, files).collect()]
    assert found == [
        ("made", i, name, kind, values.count(None)) for i, (name, (values, kind)) in enumerate(COLUMNS.items(), 1)
    ] + [("header", 1, "a", "string", 0), ("header", 2, "b", "string", 0)]
    made = store.read("made")
    assert dict(made.dtypes) == {name: kind for name, (_, kind) in COLUMNS.items()}
    assert sorted(r["code"] for r in made.collect()) == ["007", "1", "2", "3"]
    assert store.read("header").count() == 0
